"""Queries for daily summaries, normals, and heat, rain and frost metrics for municipal planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs.readings import open_readings
from stationcast.jobs.regions import write_regional_report
from stationcast.operators import daily, heatwaves, normals, precipitation
from stationcast.operators.quality import with_commune
from stationcast.plans.trial import ScratchWorkspace
from stationcast.sources import datasets
from stationcast.sources.table import read_table


def _load_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.aggregate_daily(
        datasets.read_hourly(spark, data_dir), daily.TEMP_EXTREMES
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary table, with no missing dates, that feeds both forecasts."""
    return daily.summarize_days(datasets.read_hourly(spark, data_dir))


def legacy_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary of an unmigrated legacy table, using its available measures."""
    readings = open_readings(spark, datasets.location(data_dir, datasets.LEGACY))
    return daily.summarize_days(readings.rows)


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normal maximum temperature per station and day of the year."""
    return normals.compute_labelled_normals(
        daily.compute_daily_maxima(datasets.read_hourly(spark, data_dir))
    )


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each daily maximum temperature from the station's normal."""
    daily_df = daily.resample_daily(
        datasets.read_hourly(spark, data_dir), [daily.TEMP_MAX]
    )
    return normals.with_anomaly(daily_df)


def holdout_anomalies(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Return anomalies on or after `cutoff`, using normals from earlier data to avoid leakage."""
    return normals.compute_anomalies_since(
        daily.compute_daily_maxima(datasets.read_hourly(spark, data_dir)), cutoff
    )


def heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's heatwave days, with the running streak length and anomaly."""
    return heatwaves.get_hot_days(_load_daily_extremes(spark, data_dir)).drop(
        "streak_start"
    )


def heatwave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatwave episode with its commune, duration, peak and mean anomaly."""
    episodes = heatwaves.summarize_episodes(_load_daily_extremes(spark, data_dir))
    return with_commune(episodes, datasets.read_stations(spark, data_dir))


def network_heat_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily extent of hot weather across all stations."""
    return heatwaves.compute_network_extent(_load_daily_extremes(spark, data_dir))


def yearly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, anomalies, hot days and rainfall per station and year."""
    measures = (*daily.TEMP_EXTREMES, daily.TEMP_MEAN, daily.RAIN_SUM)
    return heatwaves.summarize_years(
        daily.aggregate_daily(datasets.read_hourly(spark, data_dir), measures)
    )


def wettest_three_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wettest three-day window per station and year, for flood prevention."""
    return precipitation.find_wettest_spans(datasets.read_hourly(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's dry spells and their mean daily high, for irrigation planning."""
    return precipitation.find_dry_spells(datasets.read_hourly(spark, data_dir))


def fair_weather_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of dry, mild and calm days, for scheduling outdoor events."""
    return precipitation.compute_monthly_fair_day_share(
        datasets.read_hourly(spark, data_dir)
    )


def winter_snow_and_frost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frost days and solid precipitation per winter, for planning snow removal."""
    return precipitation.summarize_winters(datasets.read_hourly(spark, data_dir))


def regional_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a climate report pooling stations by one-degree grid cell, and return its summary."""
    output_dir = ScratchWorkspace(spark).output
    table_paths = [
        datasets.location(data_dir, name)
        for name in (datasets.HOURLY, datasets.STATIONS)
    ]
    write_regional_report(spark, *table_paths, output_dir)
    return read_table(spark, f"{output_dir}/headline_figures")
