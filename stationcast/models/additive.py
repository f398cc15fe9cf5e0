"""Additive model of each station's daily maxima: trend plus yearly and weekly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend with
a Laplace prior on its slope changes, and Fourier series for seasonality. It is fitted by
iteratively reweighted ridge regression. Priors are in degrees, so a short history gives a
conservative forecast with a wide interval instead of an unstable extrapolation.

A station has one row per day, so the memory used by a fit is bounded by its date range. Fitting
produces a table of coefficients, and predictions are computed from it with column expressions.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.functions.calendar import DAYS_PER_YEAR
from stationcast.session import get_shuffle_partitions

INTERVAL_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Prior standard deviations, in degrees and degrees per year.
_LEVEL_PRIOR = 10.0
_SLOPE_PRIOR = 1.0
_YEARLY_PRIOR = 8.0
_WEEKLY_PRIOR = 0.5
_NOISE_PRIOR = 3.0

# Slope changes below this threshold, in degrees per year, are set to zero.
_MIN_SLOPE_CHANGE = 0.01
_REWEIGHTING_ITERATIONS = 30

# Days count from 1970-01-01. `margins[k]` is the interval half-width k days after `last_observed`.
_MODEL_SCHEMA = """
    station_id BIGINT, first_day INT, last_day INT, last_observed INT, train_days BIGINT,
    level DOUBLE, slope DOUBLE, changes ARRAY<STRUCT<day: INT, slope: DOUBLE>>,
    yearly ARRAY<STRUCT<harmonic: INT, sin: DOUBLE, cos: DOUBLE>>,
    weekly ARRAY<STRUCT<harmonic: INT, sin: DOUBLE, cos: DOUBLE>>,
    margins ARRAY<DOUBLE>
"""


@dataclass(frozen=True)
class AdditiveSettings:
    """Model hyperparameters. `change_scale` is the typical slope change in degrees per year."""

    horizon_days: int = 100
    interval: float = 0.8
    yearly_harmonics: int = 10
    weekly_harmonics: int = 3
    changepoints: int = 25
    changepoint_range: float = 0.8
    change_scale: float = 0.15


DEFAULT_ADDITIVE = AdditiveSettings()


def _select_changepoints(
    observed_days: np.ndarray, settings: AdditiveSettings
) -> np.ndarray:
    """Select evenly spaced observed days within `changepoint_range`, by both count and time."""
    fraction = settings.changepoint_range
    candidates = observed_days[: int(len(observed_days) * fraction)]
    candidates = candidates[
        candidates
        <= observed_days[0] + fraction * (observed_days[-1] - observed_days[0])
    ]
    indices = np.linspace(
        0, len(candidates) - 1, min(settings.changepoints + 1, len(candidates))
    )
    return candidates[indices.round().astype(int)[1:]]


def _fourier_features(days: np.ndarray, period: float, harmonics: int) -> np.ndarray:
    angle = np.outer(days % period, np.arange(1, harmonics + 1)) * (
        2 * math.pi / period
    )
    return np.stack([np.sin(angle), np.cos(angle)], axis=2).reshape(len(days), -1)


def _build_design_matrix(
    days: np.ndarray,
    mean_day: float,
    changepoints: np.ndarray,
    settings: AdditiveSettings,
) -> np.ndarray:
    return np.column_stack(
        [
            np.maximum(days[:, None] - changepoints, 0) / DAYS_PER_YEAR,
            np.ones(len(days)),
            (days - mean_day) / DAYS_PER_YEAR,
            _fourier_features(days, DAYS_PER_YEAR, settings.yearly_harmonics),
            _fourier_features(days, 7, settings.weekly_harmonics),
        ]
    )


def _estimate_coefficients(
    design: np.ndarray, y: np.ndarray, num_changepoints: int, settings: AdditiveSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP coefficients and their covariance. The first `num_changepoints` are sparse."""
    prior_std = np.concatenate(
        [
            np.full(num_changepoints, settings.change_scale * math.sqrt(2)),
            [_LEVEL_PRIOR, _SLOPE_PRIOR],
            np.repeat(
                _YEARLY_PRIOR / np.arange(1, settings.yearly_harmonics + 1) ** 2, 2
            ),
            np.full(2 * settings.weekly_harmonics, _WEEKLY_PRIOR),
        ]
    )
    gram = design.T @ design
    moment = design.T @ y
    noise_var = _NOISE_PRIOR**2
    for remaining in reversed(range(_REWEIGHTING_ITERATIONS)):
        scale = np.outer(prior_std, prior_std)
        covariance = (
            np.linalg.inv(gram * scale / noise_var + np.eye(len(prior_std))) * scale
        )
        coefficients = covariance @ moment / noise_var
        rss = y @ y - coefficients @ (2 * moment - gram @ coefficients)
        noise_var = (rss + (gram * covariance).sum()) / len(y) + (
            _NOISE_PRIOR / len(y)
        ) ** 2
        magnitudes = np.abs(coefficients[:num_changepoints])
        if remaining == 1:
            magnitudes[magnitudes < _MIN_SLOPE_CHANGE] = 0
        prior_std[:num_changepoints] = np.sqrt(settings.change_scale * magnitudes)
    return coefficients, covariance


def _unpack_harmonics(coefficients: np.ndarray) -> list[tuple[int, float, float]]:
    return [
        (k, sin, cos) for k, (sin, cos) in enumerate(coefficients.reshape(-1, 2), 1)
    ]


def _fit_station(
    days: np.ndarray, maxima: np.ndarray, settings: AdditiveSettings
) -> dict:
    observed_days = days[~np.isnan(maxima)]
    y = maxima[~np.isnan(maxima)]
    mean_day = observed_days.mean()
    mean_y = y.mean()
    changepoints = _select_changepoints(observed_days, settings)
    design = _build_design_matrix(observed_days, mean_day, changepoints, settings)
    coefficients, covariance = _estimate_coefficients(
        design, y - mean_y, len(changepoints), settings
    )
    block_sizes = [len(changepoints), 2, 2 * settings.yearly_harmonics]
    slope_changes, (level, slope), yearly, weekly = np.split(
        coefficients, np.cumsum(block_sizes)
    )

    # The base margin covers the requested fraction of residuals. Beyond the observed data, it
    # widens with coefficient uncertainty and with future slope changes, which are assumed to match
    # past ones in frequency and magnitude.
    base_margin = np.quantile(
        np.abs(y - mean_y - design @ coefficients), settings.interval
    )
    future_days = np.arange(observed_days[-1] + 1, days[-1] + settings.horizon_days + 1)
    future_design = _build_design_matrix(future_days, mean_day, changepoints, settings)
    years_ahead = (future_days - observed_days[-1]) / DAYS_PER_YEAR
    history_years = np.ptp(observed_days) / DAYS_PER_YEAR
    estimation_var = (
        ((future_design @ covariance) * future_design).sum(axis=1).clip(min=0)
    )
    trend_var = slope_changes @ slope_changes / history_years * years_ahead**3 / 3
    z = NormalDist().inv_cdf((1 + settings.interval) / 2)
    return {
        "first_day": days[0],
        "last_day": days[-1],
        "last_observed": observed_days[-1],
        "train_days": len(y),
        "level": mean_y + level + slope * (days[0] - mean_day) / DAYS_PER_YEAR,
        "slope": slope,
        "changes": [
            (day, change) for day, change in zip(changepoints, slope_changes) if change
        ],
        "yearly": _unpack_harmonics(yearly),
        "weekly": _unpack_harmonics(weekly),
        "margins": [
            base_margin,
            *np.sqrt(base_margin**2 + z**2 * (estimation_var + trend_var)),
        ],
    }


def fit_additive(
    daily_df: DataFrame, settings: AdditiveSettings = DEFAULT_ADDITIVE
) -> DataFrame:
    """Return one row of fitted coefficients per station with `temp_max` on at least two days."""
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        if len(table) - table["temp_max"].null_count < 2:
            return arrow_schema.empty_table()
        model = _fit_station(
            table["day"].to_numpy(), table["temp_max"].to_numpy(), settings
        )
        return pa.Table.from_pylist(
            [{"station_id": table["station_id"][0], **model}], arrow_schema
        )

    return (
        daily_df.select("station_id", unix_date("date").alias("day"), "temp_max")
        .repartition(get_shuffle_partitions(daily_df.sparkSession), "station_id")
        .groupBy("station_id")
        .applyInArrow(fit_group, schema)
    )


def _seasonal_component(harmonics_col: str, day: Column, period: float) -> Column:
    def add_harmonic(acc: Column, term: Column) -> Column:
        angle = pmod(day, lit(period)) * term.harmonic * (2 * math.pi / period)
        return acc + term.sin * F.sin(angle) + term.cos * F.cos(angle)

    return aggregate(harmonics_col, lit(0.0), add_harmonic)


def predict_additive(models_df: DataFrame, from_lead: int | None = None) -> DataFrame:
    """Predict `trend`, `yearly`, `weekly`, their sum `yhat` and its interval per station and date.

    Predictions start on the station's first day, or `from_lead` days after its last day, and run
    to the end of the fitted horizon. `lead_days` is relative to the station's last day.
    """
    day = col("day")
    last_observed = col("last_observed")
    start_day = col("first_day") if from_lead is None else col("last_day") + from_lead
    end_day = last_observed + array_size("margins") - 1
    trend_delta = aggregate(
        "changes",
        col("slope") * (day - col("first_day")),
        lambda acc, change: acc + change.slope * greatest(day - change.day, lit(0)),
    )
    yhat = col("trend") + col("yearly") + col("weekly")
    margin = col("margin")
    return (
        models_df.withColumn("day", explode(sequence(start_day, end_day, lit(1))))
        .select(
            "station_id",
            date_from_unix_date(day).alias("date"),
            (day - col("last_day")).alias("lead_days"),
            "train_days",
            (col("level") + trend_delta / DAYS_PER_YEAR).alias("trend"),
            _seasonal_component("yearly", day, DAYS_PER_YEAR).alias("yearly"),
            _seasonal_component("weekly", day, 7).alias("weekly"),
            col("margins")[greatest(day - last_observed, lit(0))].alias("margin"),
        )
        .withColumns(
            {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
        )
        .drop("margin")
    )


def trend_changes(models_df: DataFrame) -> DataFrame:
    """Return one row per station and trend changepoint, with slopes in degrees per year."""
    previous_changes = F.slice("changes", 1, col("index"))
    slope_before = aggregate(
        previous_changes, col("slope"), lambda acc, change: acc + change.slope
    )
    return models_df.select("*", posexplode("changes").alias("index", "change")).select(
        "station_id",
        (col("index") + 1).alias("change_no"),
        date_from_unix_date("change.day").alias("date"),
        slope_before.alias("slope_before"),
        (slope_before + col("change.slope")).alias("slope_after"),
    )
