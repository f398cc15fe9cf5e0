"""Data quality checks for archive completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators import (
    daily,
    geography,
    quality,
    selection,
    sensors,
    sketches,
)
from stationcast.sources import datasets


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per station and column."""
    return quality.count_missing_values(
        daily.compute_daily_counts(datasets.read_hourly(spark, data_dir))
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per station, including unregistered stations and those without readings."""
    return quality.coverage(
        datasets.read_hourly(spark, data_dir), datasets.read_stations(spark, data_dir)
    )


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with usable readings for each registered location."""
    stations_df = datasets.read_stations(spark, data_dir)
    readings_df = datasets.read_hourly(spark, data_dir)
    return geography.find_nearest_reporting_stations(stations_df, readings_df)


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days with no temperature, which break lag features and need refetching."""
    return quality.find_temperature_gaps(datasets.read_hourly(spark, data_dir))


def repeated_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per station and report whether their values conflict."""
    return quality.find_duplicate_keys(datasets.read_hourly(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days on which a measure stayed constant, suggesting a stuck sensor."""
    return sensors.find_stuck_runs(datasets.read_hourly(spark, data_dir))


def implausible_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that violate each physical range or consistency rule, per station."""
    return sensors.count_implausible_values(datasets.read_hourly(spark, data_dir))


def first_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each station's earliest `count` readings as a preview."""
    readings_df = datasets.read_hourly(spark, data_dir)
    return selection.take_first_n_per_key(
        readings_df, ["station_id"], selection.get_sort_columns(readings_df), count
    )


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that have no missing values."""
    return selection.filter_complete_readings(datasets.read_hourly(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations, station-days and station-hours in each month."""
    return sketches.estimate_monthly_coverage(datasets.read_hourly(spark, data_dir))
