"""Feature tables for training the next-day forecast models."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import daily, features, windows
from stationcast.operators.imputation import impute_medians
from stationcast.sources import datasets


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-day target, lags, rolling means and temperature range for each day."""
    daily_df = daily.resample_daily(
        datasets.read_hourly(spark, data_dir), daily.TEMP_EXTREMES
    )
    return features.with_history_features(daily_df)


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the optional daily measures with monthly medians, falling back to overall medians."""
    daily_df = daily.resample_daily(
        datasets.read_hourly(spark, data_dir), features.OPTIONAL_DAILY_MEASURES
    )
    return impute_medians(daily_df, features.IMPUTED_COLUMNS)


def forest_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's 34 features and next-day target for each trainable day."""
    daily_df = daily.aggregate_daily(
        datasets.read_hourly(spark, data_dir), daily.SUMMARY_MEASURES
    )
    return features.build_daily_features(daily_df).filter(features.is_trainable())


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's usable days into train (earliest 80%) and test (latest 20%) sets."""
    return (
        features.split_by_time(lag_rolling_features(spark, data_dir))
        .filter("split IS NOT NULL")
        .select("station_id", "date", "day_no", "split", "target")
    )


def event_series_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates, the next-day target, and lag and rolling features per event type.

    Reuses the weather operators with different key, timestamp and measure columns.
    """
    keys = ["event_type"]
    events = datasets.read_events(spark, data_dir).dropna(subset=keys)
    measures = [
        daily.DailyMeasure(f"value_{stat}", "value", stat)
        for stat in ("max", "min", "mean", "sum")
    ]
    return daily.resample_daily(events, measures, keys, time="ts").withColumns(
        {
            "target": windows.lead_one_day("value_max", keys),
            "max_lag1": windows.lag_by_days("value_max", 1, keys),
            "max_rolling7": windows.rolling_mean("value_max", 7, keys),
        }
    )
