"""Forecasting many days ahead with a next-day model, by feeding each prediction back."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    transform,
    when,
)

from stationcast.functions.calendar import daily_calendar_features, month_day
from stationcast.functions.heat import ALERT_THRESHOLD
from stationcast.models.forest import Forest, feature_array, to_matrix
from stationcast.operators.features import LAG_DAYS, is_trainable

HORIZON_DAYS = 90

_NORMAL_COLUMN = "normale_climatologique"
_PER_STEP_FEATURES = ("doy_sin", "doy_cos", "month", _NORMAL_COLUMN)

# The forecast starts from the anchor with every lag moved on by one day.
_LAG_SOURCES = {
    "amplitude_lag1": "amplitude_thermique",
    **{
        f"{column}_lag{k}": f"{column}_lag{k - 1}" if k > 1 else column
        for column, days in LAG_DAYS.items()
        for k in days
    },
}


def _predict_recursively(
    forest: Forest, names: Sequence[str], anchors: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """The predictions by station and step. All stations of a batch advance together."""
    state = dict(zip(names, anchors.T))
    latest, predictions = state["temp_max"], []
    for step in steps.transpose(1, 2, 0):
        state.update(zip(_PER_STEP_FEATURES, step))
        normal = np.where(
            np.isnan(state[_NORMAL_COLUMN]), latest, state[_NORMAL_COLUMN]
        )
        state |= {
            "temp_max": latest,
            "temp_max_lag1": latest,
            "amplitude_thermique": latest - state["temp_min"],
            _NORMAL_COLUMN: normal,
            "ecart_normale": latest - normal,
        }
        latest = forest.predict(
            np.column_stack([state[name] for name in forest.features])
        )
        predictions.append(latest)
    return np.column_stack(predictions)


def _build_anchors(days: DataFrame, names: Sequence[str], horizon: int) -> DataFrame:
    """Per station: its last usable day as `anchor`, and what is known of the `steps` after it."""
    state = feature_array(_LAG_SOURCES.get(name, name) for name in names).alias("state")
    anchor = struct("date", "temp_max", "temp_min", state)
    normals = map_from_entries(collect_set(struct(month_day("date"), _NORMAL_COLUMN)))

    def known_ahead(step: Column) -> Column:
        day = date_add("anchor.date", step)
        known = {
            **daily_calendar_features(day),
            _NORMAL_COLUMN: col("normals")[month_day(day)],
        }
        return array(*[known[name] for name in _PER_STEP_FEATURES])

    return (
        days.groupBy("station_id")
        .agg(
            max_by(anchor, when(is_trainable(), col("date"))).alias("anchor"),
            normals.alias("normals"),
        )
        .where(col("anchor").isNotNull())
        .withColumn("steps", transform(sequence(lit(1), lit(horizon)), known_ahead))
    )


def forecast_recursive(
    days: DataFrame, forest: Forest, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict `horizon` days past each station's last usable day among feature `days`.

    Only the maximum, what derives from it and the calendar move; other features stay as on the
    anchor. A day without a normal takes the running maximum for one. Each row has the `step`, its
    `date`, `prediction`, `normale` and `amplitude`, and the station's `anchor_max`. A forest
    without trees gives no rows.
    """
    names = list(dict.fromkeys(("temp_max", "temp_min", *forest.features)))

    @arrow_udf("array<double>")
    def predict(state: pa.Array, steps: pa.Array) -> pa.Array:
        known = to_matrix(steps).reshape(len(steps), horizon, len(_PER_STEP_FEATURES))
        return pa.array(
            list(_predict_recursively(forest, names, to_matrix(state), known)),
            from_pandas=True,
        )

    anchors = forest.predictable(_build_anchors(days, names, horizon))
    return _explode_predictions(anchors, predict("anchor.state", flatten("steps")))


def forecast_mean_reversion(
    days: DataFrame, persistence: float = 0.7, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Like `roll_forward`, by a baseline rule that blends each day with the next one's normal."""

    def extend(path: Column, step: Column) -> Column:
        latest = element_at(path, -1)
        normal = coalesce(step[_PER_STEP_FEATURES.index(_NORMAL_COLUMN)], latest)
        return concat(path, array(persistence * latest + (1 - persistence) * normal))

    from_anchor = aggregate("steps", array("anchor.temp_max"), extend)
    return _explode_predictions(
        _build_anchors(days, (), horizon), F.slice(from_anchor, 2, horizon)
    )


def _explode_predictions(anchors: DataFrame, path: Column) -> DataFrame:
    """One row for each prediction in every anchor's `path`."""

    def describe(prediction: Column, index: Column) -> Column:
        before = when(index == 0, col("anchor.temp_max")).otherwise(
            get("path", index - 1)
        )
        return struct(
            (index + 1).alias("step"),
            date_add("anchor.date", index + 1).alias("date"),
            col("anchor.temp_max").alias("anchor_max"),
            prediction.alias("prediction"),
            coalesce(
                col("steps")[index][_PER_STEP_FEATURES.index(_NORMAL_COLUMN)], before
            ).alias("normale"),
            (before - col("anchor.temp_min")).alias("amplitude"),
        )

    # As a generator's output, the path is computed once and not again for each of its days.
    with_path = anchors.withColumn("path", explode(array(path)))
    return with_path.select("station_id", inline(transform("path", describe)))


def dashboard_fields() -> dict[str, Column]:
    """The dashboard's view of a rolled-forward day. `tempMin` is the maximum less the amplitude."""
    prediction = col("prediction")
    return {
        "tempMax": prediction,
        "tempMin": prediction - col("amplitude"),
        "normale": col("normale"),
        "seuilAlerte": lit(ALERT_THRESHOLD),
        "ecartNormale": prediction - col("normale"),
    }
