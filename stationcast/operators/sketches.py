"""Approximate aggregations using fixed-size sketches.

Each needs a single scan, and its shuffle size does not grow with the number of rows in a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
    year,
)

from stationcast.functions.calendar import meteorological_season
from stationcast.schema import TEMPERATURE

SEASON_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def _filter_dated_temperatures(readings: DataFrame) -> DataFrame:
    return readings.filter(col("date").isNotNull() & col(TEMPERATURE).isNotNull())


def _estimate_distinct_count(*columns: Column | str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION))


def estimate_hourly_medians(readings: DataFrame) -> DataFrame:
    """Estimate median temperature per station and hour of day, with the exact count and mean."""
    return (
        _filter_dated_temperatures(readings)
        .groupBy("station_id", hour("date").alias("heure"))
        .agg(
            count("*").alias("readings"),
            avg(TEMPERATURE).alias("temp_mean"),
            percentile_approx(TEMPERATURE, 0.5, _RANK_ACCURACY).alias("temp_median"),
        )
    )


def estimate_network_season_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate temperature quantiles per calendar year and season across all stations.

    The count, minimum and maximum are exact.
    """
    quantiles = percentile_approx(
        TEMPERATURE, list(SEASON_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        _filter_dated_temperatures(readings)
        .groupBy(
            year("date").alias("annee"), meteorological_season("date").alias("season")
        )
        .agg(
            count("*").alias("readings"),
            F.min(TEMPERATURE).alias("temp_low"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SEASON_QUANTILES)
            ],
            F.max(TEMPERATURE).alias("temp_high"),
        )
    )


def estimate_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations, station-days and station-hours per month.

    The row count is exact.
    """
    day = to_date("date")
    return (
        readings.filter(col("date").isNotNull())
        .groupBy(trunc(day, "month").alias("month_start"))
        .agg(
            count("*").alias("readings"),
            _estimate_distinct_count("station_id").alias("reporting_stations"),
            _estimate_distinct_count("station_id", day).alias("station_days"),
            _estimate_distinct_count("station_id", day, hour("date")).alias(
                "station_hours"
            ),
        )
    )
