"""Diurnal profiles: statistics by UTC hour of day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    expr,
    hour,
    lit,
    when,
    year,
)

from stationcast.functions.statistics import RELATIVE_TOLERANCE
from stationcast.operators.distribution import count_values, compute_exact_quantiles
from stationcast.operators.windows import STATION_KEY, series_window
from stationcast.schema import TEMPERATURE

# Maps the dashboard name of each hourly profile measure to its source column.
PROFILE_MEASURES = {
    "temp": TEMPERATURE,
    "humidite": "relative_humidity_2m",
    "vent": "wind_speed_10m",
}

_MEDIAN = {"median": 0.5}
_ALL_HOURS = -1


def compute_hourly_profile(
    readings: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the reading count and the means of `PROFILE_MEASURES` per series and `heure`.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    return (
        readings.filter(col("date").isNotNull())
        .groupBy(*keys, hour("date").alias("heure"))
        .agg(
            count("*").alias("readings"),
            *[avg(source).alias(name) for name, source in PROFILE_MEASURES.items()],
        )
    )


def compute_year_hour_totals(
    readings: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Sum and count each of `PROFILE_MEASURES` per series, calendar year and hour."""
    agg_exprs = [
        expr(f"{agg_func}({source}) AS {name}_{agg_func}")
        for name, source in PROFILE_MEASURES.items()
        for agg_func in ("sum", "count")
    ]
    return (
        readings.filter(col("date").isNotNull())
        .groupBy(*keys, year("date").alias("annee"), hour("date").alias("heure"))
        .agg(*agg_exprs)
    )


def min_max_scale(
    profile: DataFrame, columns: Sequence[str], keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Scale each column to [0, 1] within each series; constant columns become null."""
    scaled = {}
    for name in columns:
        low = F.min(name).over(series_window(keys))
        high = F.max(name).over(series_window(keys))
        scaled[name] = when(
            high - low >= RELATIVE_TOLERANCE, (col(name) - low) / (high - low)
        )
    return profile.withColumns(scaled)


def compute_scaled_profile(
    totals: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute min-max scaled hourly means so that profile shapes are comparable across measures.

    `totals` is the output of `compute_year_hour_totals`.
    """
    means = [
        expr(f"try_divide(sum({m}_sum), sum({m}_count)) AS {m}")
        for m in PROFILE_MEASURES
    ]
    return min_max_scale(
        totals.groupBy(*keys, "heure").agg(*means), list(PROFILE_MEASURES), keys
    )


def compute_yearly_profiles(
    totals: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the mean temperature and its sample size per series, year and hour.

    `totals` is the output of `compute_year_hour_totals`.
    """
    mean_expr = "try_divide(temp_sum, temp_count) AS temp_mean"
    return totals.selectExpr(
        *keys, "annee", "heure", "temp_count AS readings", mean_expr
    )


def sample_yearly_profiles(
    totals: DataFrame, step: int = 2, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Return the hourly profile of every `step`-th year in each series, starting with the first.

    `totals` is the output of `compute_year_hour_totals`.
    """
    return (
        compute_yearly_profiles(totals, keys)
        .withColumn("year_no", dense_rank().over(series_window(keys).orderBy("annee")))
        .filter((col("year_no") - 1) % step == 0)
        .select(*keys, "annee", "heure", "year_no", "temp_mean")
    )


def count_temperatures_by_hour(
    readings: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Count each temperature value per series and hour; rows with a null date get a null hour."""
    return count_values(
        readings.withColumn("heure", hour("date")), [*keys, "heure"], TEMPERATURE
    )


def compute_overall_mean_median(
    hourly_counts: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the mean and exact median temperature of each series with temperature data.

    `hourly_counts` is the output of `count_temperatures_by_hour`.
    """
    return compute_exact_quantiles(hourly_counts, list(keys), _MEDIAN).selectExpr(
        *keys, "mean AS moyenne_globale", "median AS mediane_globale"
    )


def compute_hourly_mean_median(
    hourly_counts: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the hourly and overall mean and exact median temperature of each series.

    `hourly_counts` is the output of `count_temperatures_by_hour`. Each count is included in both
    its own hour and an extra all-hours group, so a single pass computes both levels.
    """
    group_keys = [*keys, "heure"]
    counts = hourly_counts.union(hourly_counts.withColumn("heure", lit(_ALL_HOURS)))
    stats = compute_exact_quantiles(counts, group_keys, _MEDIAN)

    def get_overall_stat(name: str) -> Column:
        return F.max(when(col("heure") == _ALL_HOURS, col(name))).over(
            series_window(keys)
        )

    return (
        counts.select(group_keys)
        .distinct()
        .join(stats, group_keys, "left")
        .select(
            *group_keys,
            col("mean").alias("temp_mean"),
            col("median").alias("temp_median"),
            (col("mean") - col("median")).alias("mean_minus_median"),
            get_overall_stat("mean").alias("moyenne_globale"),
            get_overall_stat("median").alias("mediane_globale"),
        )
        .filter(col("heure") != _ALL_HOURS)
    )
