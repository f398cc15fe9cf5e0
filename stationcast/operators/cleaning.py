"""Resample irregular readings to exactly one row per series and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, when

from stationcast.functions.calendar import from_epoch
from stationcast.operators.selection import get_measure_columns
from stationcast.operators.windows import STATION_KEY
from stationcast.sources.scratch import materialize

MAX_INTERPOLATION_GAP_HOURS = 6
# Categorical values and hourly totals cannot be inferred from the values on either side of a gap.
NON_INTERPOLATED_COLUMNS = ("weather_code", "rain", "precipitation")

# Skew threshold: series with more readings are pre-aggregated by hour before repartitioning.
CROWDED_READINGS = 500_000

_EPOCH_HOUR_EXPR = "24L * unix_date(to_date(date)) + hour(date) AS hour"


def _aggregate_by_hour(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `readings` and take each measure's earliest non-null value per series and `hour`."""
    earliest_template = "min(if({0} IS NULL, NULL, struct(date, {0}))).{0} AS {0}"
    measure_aggs = [
        expr(earliest_template.format(name)) for name in get_measure_columns(df)
    ]
    reading_count = coalesce(F.sum("readings"), lit(0)).alias("readings")
    return df.groupBy(*keys, expr(_EPOCH_HOUR_EXPR)).agg(reading_count, *measure_aggs)


def _partition_by_series(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition the dated rows by series, with each row's source row count in `readings`.

    A partial hourly aggregate stores a timestamp per measure and is twice as wide as a reading, so
    only skewed series are pre-aggregated. Each has many rows, so their keys are few enough to
    broadcast.
    """
    dated_df = readings.filter("date IS NOT NULL").select(
        *keys, "date", *get_measure_columns(readings)
    )
    series_key = struct(*keys)
    skewed_counts_df = (
        dated_df.groupBy(*keys).count().filter(col("count") > CROWDED_READINGS)
    )
    skewed_keys_df = broadcast(
        materialize(
            skewed_counts_df.select(series_key.alias("series")), "crowded-series"
        )
    )
    skewed_df, non_skewed_df = (
        dated_df.join(skewed_keys_df, series_key == col("series"), how).withColumn(
            "readings", lit(1)
        )
        for how in ("left_semi", "left_anti")
    )
    preaggregated_df = _aggregate_by_hour(skewed_df, keys).withColumn(
        "date", from_epoch(col("hour") * 3600)
    )
    return non_skewed_df.unionByName(preaggregated_df.drop("hour")).repartitionByRange(
        *keys
    )


def resample_hourly(
    readings: DataFrame,
    max_gap_hours: int = MAX_INTERPOLATION_GAP_HOURS,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return one row per hour from each series' first dated reading to its last.

    Each measure takes the hour's earliest non-null value, breaking ties by the smallest value.
    Missing values, except in `NON_INTERPOLATED_COLUMNS`, are linearly interpolated between the
    nearest hours with a value if those are at most `max_gap_hours` apart. `readings` counts the
    hour's input rows, and `interpolated` counts its interpolated measures.

    The hourly aggregation and the window share one shuffle, and the window size is bounded by the
    date range. Output rows are ordered by `keys` and time.
    """
    measures = get_measure_columns(readings)
    continuous_measures = [
        name for name in measures if name not in NON_INTERPOLATED_COLUMNS
    ]
    hourly_df = _aggregate_by_hour(_partition_by_series(readings, keys), keys)

    # Find the interpolation endpoints for each observed hour, then explode the gap that follows it.
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY hour)"
    points = {
        m: f"if({m} IS NULL, NULL, struct(hour, {m} AS value))"
        for m in continuous_measures
    }
    grid_df = hourly_df.selectExpr(
        "*",
        f"coalesce(lead(hour) {over_clause} - 1, hour) AS gap_end",
        *[
            f"coalesce({p}, lag({p}) IGNORE NULLS {over_clause}) AS {m}_from"
            for m, p in points.items()
        ],
        *[f"lead({p}) IGNORE NULLS {over_clause} AS {m}_to" for m, p in points.items()],
    ).selectExpr("*", "explode(sequence(hour, gap_end)) AS at")

    is_observed = col("at") == col("hour")
    values = {m: when(is_observed, col(m)) for m in measures}
    interpolated_count = lit(0)
    for name in continuous_measures:
        start = col(f"{name}_from")
        end = col(f"{name}_to")
        gap_hours = end["hour"] - start["hour"]
        elapsed = col("at") - start["hour"]
        interpolated_value = (
            start["value"] + (end["value"] - start["value"]) * elapsed / gap_hours
        )
        should_interpolate = values[name].isNull() & (gap_hours <= max_gap_hours)
        values[name] = when(should_interpolate, interpolated_value).otherwise(
            values[name]
        )
        interpolated_count += when(should_interpolate, 1).otherwise(0)
    return grid_df.select(
        *keys,
        from_epoch(col("at") * 3600).alias("date"),
        *[value.alias(name) for name, value in values.items()],
        when(is_observed, col("readings")).otherwise(0).alias("readings"),
        interpolated_count.alias("interpolated"),
    )
