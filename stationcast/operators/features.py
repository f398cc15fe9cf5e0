"""Daily features for predicting the next day's maximum, and a chronological train/test split."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, max_by, when

from stationcast.functions.calendar import daily_calendar_features, month_day
from stationcast.functions.heat import is_hot_day, thermal_amplitude
from stationcast.functions.missing import all_not_null
from stationcast.operators.daily import (
    SUMMARY_MEASURES,
    fill_missing_dates,
    get_aggregated_measures,
)
from stationcast.operators.heatwaves import with_streak
from stationcast.operators.imputation import impute_medians
from stationcast.operators.normals import with_anomaly
from stationcast.operators.windows import (
    date_ordered_window,
    lag_by_days,
    lead_one_day,
    rolling_mean,
    has_complete_window,
    series_window,
)
from stationcast.schema import OPTIONAL_MEASURES

# Lag offsets, in days, for the daily maximum and minimum.
LAG_DAYS = {"temp_max": range(1, 8), "temp_min": range(1, 4)}

# Trailing means, as (column, window size in days).
ROLLING_DAYS = (("temp_max", 3), ("temp_max", 7), ("temp_min", 3))

HISTORY_FEATURES = (
    *(f"{column}_lag{k}" for column, lags in LAG_DAYS.items() for k in lags),
    *(f"{column}_rolling{window_days}" for column, window_days in ROLLING_DAYS),
    "amplitude_thermique",
    "amplitude_lag1",
)

OPTIONAL_DAILY_MEASURES = tuple(
    measure for measure in SUMMARY_MEASURES if measure.source in OPTIONAL_MEASURES
)

# Features whose nulls are imputed. Sums are 0 on days without values, so they are never null.
IMPUTED_COLUMNS = tuple(
    measure.name for measure in OPTIONAL_DAILY_MEASURES if measure.how == "mean"
)

# The forest's inputs, in table order. A store that was never migrated lacks the last five.
FEATURES = (
    "temp_max",
    "temp_min",
    "temp_mean",
    *HISTORY_FEATURES,
    "humidity_mean",
    "wind_mean",
    "cloud_mean",
    "rain_sum",
    "doy_sin",
    "doy_cos",
    "month",
    "normale_climatologique",
    "ecart_normale",
    "flag_canicule",
    "jours_canicule_consecutifs",
    *(measure.name for measure in OPTIONAL_DAILY_MEASURES),
)

TRAIN_FRACTION = 0.8


def get_available_features(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the features present in `columns`, in `FEATURES` order."""
    return tuple(name for name in FEATURES if name in columns)


def with_history_features(gap_filled_df: DataFrame) -> DataFrame:
    """Add `target` (the next day's maximum) and the lag, trailing mean and amplitude features."""
    window_cols = {"target": lead_one_day("temp_max")}
    for column, days in LAG_DAYS.items():
        window_cols |= {f"{column}_lag{k}": lag_by_days(column, k) for k in days}
    for column, days in ROLLING_DAYS:
        window_cols[f"{column}_rolling{days}"] = rolling_mean(column, days)
    amplitude_cols = {
        "amplitude_thermique": thermal_amplitude(),
        "amplitude_lag1": thermal_amplitude("temp_max_lag1", "temp_min_lag1"),
    }
    return gap_filled_df.withColumns(window_cols).withColumns(amplitude_cols)


def build_daily_features(daily_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Build the target and features for every calendar day from the daily summary measures.

    All windows are partitioned by station, so the whole table needs only one shuffle. Normals and
    medians are computed over all days, unless `cutoff` is set to exclude a test period.
    """
    imputed_df = impute_medians(
        fill_missing_dates(daily_df, get_aggregated_measures(daily_df)),
        _get_columns_to_impute(daily_df),
        cutoff,
    )
    features_df = _with_features(imputed_df, cutoff)
    return features_df.selectExpr(
        "station_id", "date", "target", *get_available_features(features_df.columns)
    )


def build_latest_features(daily_df: DataFrame) -> DataFrame:
    """Build the same features as `build_daily_features` for each station's last scorable day.

    They depend only on the preceding week, the hot-day streak and the same date in other years.
    The station's full history is needed only if that day has a null that requires median imputation.
    """
    measures = get_aggregated_measures(daily_df)
    impute_cols = _get_columns_to_impute(daily_df)
    window_sizes = {column: max(lags) + 1 for column, lags in LAG_DAYS.items()}
    has_history = reduce(
        and_,
        (has_complete_window(column, size) for column, size in window_sizes.items()),
    )
    is_feature_input = (
        datediff("last_day", "date").between(0, max(window_sizes.values()) - 1)
        | (month_day("date") == month_day("last_day"))
        | is_hot_day()
    )
    station_cols = {
        "last_day": F.max("scorable").over(series_window()),
        "needs_medians": max_by(~all_not_null(["date", *impute_cols]), "scorable").over(
            series_window()
        ),
    }
    # Unless medians are needed, give each day its own `stretch` key so that no gaps are filled.
    filtered_df = (
        daily_df.withColumn("scorable", when(has_history, col("date")))
        .withColumns(station_cols)
        .filter(col("needs_medians") | is_feature_input)
        .withColumn("stretch", when(~col("needs_medians"), col("date")))
    )
    gap_filled_df = fill_missing_dates(
        filtered_df, measures, ["station_id", "last_day", "stretch"]
    )
    latest_df = _with_features(
        impute_medians(gap_filled_df, impute_cols).filter(is_feature_input)
    ).filter("date = last_day")
    return latest_df.select(
        "station_id", "date", *get_available_features(latest_df.columns)
    )


def _get_columns_to_impute(daily_df: DataFrame) -> list[str]:
    return [name for name in IMPUTED_COLUMNS if name in daily_df.columns]


def _with_features(imputed_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    return (
        with_history_features(with_streak(with_anomaly(imputed_df, cutoff)))
        .withColumnRenamed("normale", "normale_climatologique")
        .withColumns(
            {
                **daily_calendar_features("date"),
                "flag_canicule": is_hot_day().cast("int"),
            }
        )
    )


def has_history_features() -> Column:
    """Return whether a day is scorable, meaning that all its history features are non-null."""
    return all_not_null(HISTORY_FEATURES)


def is_trainable() -> Column:
    """Return whether a day can be used for training: it is scorable and has a non-null target."""
    return all_not_null([*HISTORY_FEATURES, "target"])


def split_by_time(
    features_df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign each station's trainable days to a `split`: earlier days to train, later to test.

    `day_no` numbers the trainable days and `usable_days` is their count per station. Other days
    get a null `day_no` and `split`.
    """
    day_no = col("day_no")
    train_size = col("usable_days") * train_fraction
    return (
        features_df.withColumn("usable", is_trainable())
        .withColumn(
            "day_no",
            when(col("usable"), count_if("usable").over(date_ordered_window())),
        )
        .withColumn("usable_days", count_if("usable").over(series_window()))
        .withColumns(
            {
                "day_no": day_no.cast("int"),
                "split": when(day_no <= train_size, "train").when(
                    day_no.isNotNull(), "test"
                ),
            }
        )
        .drop("usable")
    )
