"""Climate normals: the unsmoothed mean daily maximum temperature per station and day of year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, count, when

from stationcast.functions.calendar import month_day, month_day_label
from stationcast.operators.windows import STATION_KEY


def _day_of_year_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, month_day("date"))


def compute_normals(
    daily_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute `normale` and its sample size `years` per series and `month_day` with data."""
    return (
        daily_df.filter(col("temp_max").isNotNull())
        .groupBy(*keys, month_day("date").alias("month_day"))
        .agg(count("*").alias("years"), avg("temp_max").alias("normale"))
    )


def compute_labelled_normals(
    daily_df: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute normals with the day of year formatted as MM-DD in `day_month`."""
    day_month = month_day_label(col("month_day")).alias("day_month")
    return compute_normals(daily_df, keys).select(*keys, day_month, "years", "normale")


def attach_normal(
    df: DataFrame, history: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Join `normale` from `history` to rows on any `date`, such as forecasts; null if unmatched."""
    return (
        df.withColumn("month_day", month_day("date"))
        .join(compute_normals(history, keys), [*keys, "month_day"], "left")
        .drop("month_day", "years")
    )


def _temp_max_before(cutoff: date | None) -> Column:
    return when(col("date") < cutoff, col("temp_max")) if cutoff else col("temp_max")


def with_anomaly(
    daily_df: DataFrame, cutoff: date | None = None, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Add `normale`, using only days before `cutoff` if given, and the anomaly `ecart_normale`."""
    normal = avg(_temp_max_before(cutoff)).over(_day_of_year_window(keys))
    return daily_df.withColumn("normale", normal).selectExpr(
        "*", "temp_max - normale AS ecart_normale"
    )


def compute_anomalies_since(
    daily_df: DataFrame, cutoff: date, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute anomalies for observed days on or after `cutoff` against pre-cutoff normals."""
    year_count = count(_temp_max_before(cutoff)).over(_day_of_year_window(keys))
    observed = daily_df.filter(col("temp_max").isNotNull()).withColumn(
        "years", year_count
    )
    return with_anomaly(observed, cutoff, keys).filter(col("date") >= cutoff)
