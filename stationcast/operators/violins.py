"""Temperature distributions by meteorological season, for violin plots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationcast.functions.calendar import meteorological_season, season_name
from stationcast.operators.distribution import (
    compute_box_plot_stats,
    count_values,
    estimate_kernel_density,
)
from stationcast.operators.selection import filter_complete_readings
from stationcast.schema import TEMPERATURE

_STATION_SEASON_KEY = ("station_id", "season")

# Merging values within this many bandwidths changes a kernel by less than 0.02% of its peak.
_MERGE_TOLERANCE = 1 / 32


def _prepare_seasonal_readings(readings: DataFrame) -> DataFrame:
    return filter_complete_readings(readings).withColumn(
        "season", meteorological_season("date")
    )


def count_temperatures_by_season(readings: DataFrame) -> DataFrame:
    """Count occurrences of each temperature per station and season, using complete readings."""
    return count_values(
        _prepare_seasonal_readings(readings), _STATION_SEASON_KEY, TEMPERATURE
    )


def compute_season_box_plots(counts: DataFrame) -> DataFrame:
    """Compute exact quartiles and whiskers per station and season.

    `counts` is the output of `count_temperatures_by_season`.
    """
    stats = compute_box_plot_stats(counts, _STATION_SEASON_KEY)
    label = season_name(col("season")).alias("season_name")
    return stats.select(
        *_STATION_SEASON_KEY, label, *stats.drop(*_STATION_SEASON_KEY).columns
    )


def estimate_season_density(counts: DataFrame) -> DataFrame:
    """Compute the kernel density estimate per station and season, without binning.

    `counts` is the output of `count_temperatures_by_season`.
    """
    return estimate_kernel_density(counts, _STATION_SEASON_KEY).selectExpr(
        *_STATION_SEASON_KEY, "grid_no", "bandwidth", "point AS temperature", "density"
    )


def estimate_network_density(readings: DataFrame) -> DataFrame:
    """Compute a binned kernel density estimate per season across all stations.

    Readings are binned directly, so the shuffle stays small regardless of value cardinality.
    """
    values = _prepare_seasonal_readings(readings).selectExpr(
        "season", f"{TEMPERATURE} AS value", "1L AS n"
    )
    density = estimate_kernel_density(values, ["season"], merge_within=_MERGE_TOLERANCE)
    return density.selectExpr(
        "season", "grid_no", "readings", "point AS temperature", "density"
    )
