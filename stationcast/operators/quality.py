"""Data quality checks for missing and duplicate data in the archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    timestamp_add,
    to_date,
    when,
    year,
)

from stationcast.operators.daily import READING_COUNT, TEMP_MAX, resample_daily
from stationcast.operators.selection import get_measure_columns
from stationcast.operators.windows import date_ordered_window, aggregate_runs
from stationcast.schema import READING_KEY, TEMPERATURE

# Lookback period for requests to the archive service.
REQUEST_DAYS = 3650


def count_missing_values(daily_counts: DataFrame) -> DataFrame:
    """Count total `readings` and `missing` values per station and `column_name`.

    `daily_counts` is the output of `compute_daily_counts`.
    """
    columns = [
        name.removesuffix("_values")
        for name in daily_counts.columns
        if name.endswith("_values")
    ]
    non_null_counts = [F.sum(f"{name}_values").alias(name) for name in columns]
    return (
        daily_counts.groupBy("station_id")
        .agg(F.sum("readings").alias("readings"), *non_null_counts)
        .unpivot(["station_id", "readings"], columns, "column_name", "present")
        .selectExpr(
            "station_id", "column_name", "readings", "readings - present AS missing"
        )
    )


def summarize_coverage(readings: DataFrame) -> DataFrame:
    """Return each station's row count, date range, and number of days and years with data."""
    day = col("day")
    span_days = coalesce(datediff(F.max(day), F.min(day)) + 1, lit(0))
    return (
        readings.groupBy("station_id", to_date("date").alias("day"))
        .agg(count("*").alias("rows"))
        .groupBy("station_id")
        .agg(
            F.sum("rows").alias("readings"),
            F.sum(when(day.isNull(), col("rows")).otherwise(0)).alias("undated"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count(day).alias("days_with_data"),
            (span_days - count(day)).alias("empty_days"),
            count_distinct(year(day)).alias("years"),
        )
    )


def coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return `summarize_coverage` for every station that is registered, has readings, or both."""
    registered = stations.select("station_id", lit(True).alias("registered"), "commune")
    count_columns = ["readings", "undated", "days_with_data", "empty_days", "years"]
    return registered.join(summarize_coverage(readings), "station_id", "full").fillna(
        {"registered": False, **dict.fromkeys(count_columns, 0)}
    )


def find_temperature_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per run of days without temperature data, with its count of stored rows."""
    daily_df = resample_daily(readings, [TEMP_MAX, READING_COUNT])
    gaps = aggregate_runs(
        daily_df, col("temp_max").isNull(), F.sum("readings").alias("stored_rows")
    )
    return gaps.withColumnsRenamed(
        {"first_day": "gap_start", "last_day": "gap_end", "days": "gap_days"}
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return duplicate (station, time) keys with their row count, versions and temperature range."""
    return (
        readings.filter(col("date").isNotNull())
        .groupBy(*READING_KEY, *get_measure_columns(readings))
        .agg(count("*").alias("copies"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min(TEMPERATURE).alias("temp_low"),
            F.max(TEMPERATURE).alias("temp_high"),
        )
        .filter("copies > 1")
    )


def split_by_coordinate_validity(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stations into (valid, invalid); null or out-of-range coordinates are invalid."""
    is_valid = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return stations.filter(is_valid), stations.filter(~is_valid.eqNullSafe(True))


def plan_archive_requests(
    stations: DataFrame, readings: DataFrame, today: date, days_back: int = REQUEST_DAYS
) -> DataFrame:
    """Plan each station's request up to `today`, with its missing hour count and first missing hour.

    Only on-the-hour readings count. To avoid enumerating the expected hours, each stored day is
    encoded as a 24-bit mask. The first missing hour is where the contiguous run from the start of
    the request ends.
    """
    start_date = today - timedelta(days=days_back)
    is_on_the_hour = expr("minute(date) = 0 AND extract(SECOND FROM date) = 0")
    hour_masks = (
        readings.filter(to_date("date").between(start_date, today) & is_on_the_hour)
        .groupBy("station_id", to_date("date").alias("date"))
        .agg(expr("bit_or(shiftleft(1, hour(date)))").alias("mask"))
        .withColumn("hours", bit_count("mask"))
        .withColumn(
            "hours_before", F.sum("hours").over(date_ordered_window()) - col("hours")
        )
    )
    is_contiguous = col("hours_before") == datediff("date", lit(start_date)) * 24
    hours_from_midnight = expr("bit_count(mask & ~(mask + 1))")
    stored_hours = hour_masks.groupBy("station_id").agg(
        F.sum("hours").alias("hours"),
        F.max(when(is_contiguous, col("hours_before") + hours_from_midnight)).alias(
            "run"
        ),
    )
    missing_hours = (days_back + 1) * 24 - col("hours")
    first_missing = timestamp_add("HOUR", "run", lit(start_date).cast("timestamp_ntz"))
    return (
        stations.join(stored_hours, "station_id", "left")
        .fillna(0, ["hours", "run"])
        .select(
            "station_id",
            "latitude",
            "longitude",
            lit(start_date).alias("start_date"),
            lit(today).alias("end_date"),
            missing_hours.alias("missing_hours"),
            when(missing_hours > 0, first_missing).alias("first_missing"),
        )
    )


def with_commune(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's `commune` to each row; null for unregistered stations."""
    other_columns = [name for name in df.columns if name != "station_id"]
    joined = df.join(stations.select("station_id", "commune"), "station_id", "left")
    return joined.select("station_id", "commune", *other_columns)
