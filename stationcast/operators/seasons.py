"""Mean temperatures by astronomical season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    lit,
    make_date,
    sequence,
    try_divide,
)

from stationcast.functions.calendar import astronomical_season, season_year
from stationcast.functions.statistics import clamp
from stationcast.operators.daily import compute_daily_counts
from stationcast.schema import SEASONAL_MEAN, TEMPERATURE
from stationcast.sources.scratch import materialize

SEASON_KEY = ["station_id", "season_year", "season"]


def with_season(readings: DataFrame) -> DataFrame:
    """Add `season_year` and `season`; both are null where `date` is null."""
    return readings.withColumns(
        {"season_year": season_year("date"), "season": astronomical_season("date")}
    )


def compute_seasonal_means(daily_counts: DataFrame) -> DataFrame:
    """Compute the mean temperature per station and season.

    `daily_counts` is the output of `compute_daily_counts`.
    """
    value_count = col(f"{TEMPERATURE}_values")
    weighted_mean = try_divide(
        F.sum(col("temp_mean") * value_count), F.sum(value_count)
    )
    # Clamp to the observed range so a stuck sensor's mean equals its value exactly in every season.
    mean = clamp(weighted_mean, F.min("temp_min"), F.max("temp_max"))
    return (
        with_season(daily_counts.filter(col("date").isNotNull()))
        .groupBy(SEASON_KEY)
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.sum(value_count).alias("readings"),
            mean.alias(SEASONAL_MEAN),
        )
    )


def attach_seasonal_means(readings: DataFrame, means: DataFrame) -> DataFrame:
    """Join seasonal `means` to `readings`. Unmatched rows keep their existing value, if any."""
    existing_mean = SEASONAL_MEAN if SEASONAL_MEAN in readings.columns else "NULL"
    other_columns = [f"`{name}`" for name in readings.columns if name != SEASONAL_MEAN]
    updates = means.selectExpr(
        *SEASON_KEY, f"{SEASONAL_MEAN} AS fresh_mean", "true AS is_fresh"
    )
    return (
        with_season(readings)
        .join(updates, SEASON_KEY, "left")
        .selectExpr(
            *other_columns,
            f"if(is_fresh, fresh_mean, {existing_mean}) AS {SEASONAL_MEAN}",
        )
    )


def with_seasonal_mean(readings: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Compute seasonal means, limited to the seasons in `only` if given, and add them to readings.

    The means are materialized to shared storage first so that Spark knows their size. It broadcasts
    them if they are small; otherwise it shuffles both sides and can split a skewed season. A window
    would process each season in a single task, regardless of size.
    """
    means = compute_seasonal_means(compute_daily_counts(readings))
    if only is not None:
        means = means.join(only, SEASON_KEY, "left_semi")
    return attach_seasonal_means(readings, materialize(means, "seasonal-means"))


def explode_season_dates(seasons: DataFrame) -> DataFrame:
    """Explode each season, identified by `SEASON_KEY`, into daily (`station_id`, `date`) rows."""
    year_start = make_date("season_year", lit(1), lit(1))
    candidate_dates = sequence(date_sub(year_start, 31), date_add(year_start, 365))
    return (
        seasons.withColumn("date", explode(candidate_dates))
        .filter(season_year("date") == col("season_year"))
        .filter(astronomical_season("date") == col("season"))
        .select("station_id", "date")
    )
