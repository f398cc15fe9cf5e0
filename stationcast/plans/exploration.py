"""Queries for the exploratory charts: time series, daily cycles, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs.exports import export_hourly_profile
from stationcast.jobs.report import write_report
from stationcast.operators import (
    correlation,
    daily,
    lagged,
    profiles,
    selection,
    sketches,
    violins,
)
from stationcast.operators.seasons import compute_seasonal_means, with_seasonal_mean
from stationcast.plans.trial import ScratchWorkspace
from stationcast.schema import READING_KEY, TEMPERATURE
from stationcast.sources import datasets
from stationcast.sources.exports import HOURLY_PROFILE
from stationcast.sources.table import read_table


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory report and return summary statistics per station."""
    output_dir = ScratchWorkspace(spark).output
    write_report(spark, datasets.location(data_dir, datasets.HOURLY), output_dir)
    return read_table(spark, f"{output_dir}/headline_figures")


def chart_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week and one day of temperature, wind, rain, precipitation and humidity."""
    return selection.select_time_slices(datasets.read_hourly(spark, data_dir))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean of every measure, with no missing dates."""
    return daily.resample_daily(
        datasets.read_hourly(spark, data_dir), daily.MEAN_MEASURES
    )


def temperature_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean temperature and its 30-day rolling mean."""
    daily_df = daily.aggregate_daily(
        datasets.read_hourly(spark, data_dir), [daily.TEMP_MEAN]
    )
    return daily.compute_rolling_temperature(daily_df)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features for each reading, with cyclical encodings of hour and month."""
    readings = datasets.read_hourly(spark, data_dir).select(*READING_KEY, TEMPERATURE)
    return selection.with_calendar_features(readings)


def seasonal_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per station, season year and astronomical season."""
    return compute_seasonal_means(
        daily.compute_daily_counts(datasets.read_hourly(spark, data_dir))
    )


def hourly_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station's mean hourly profile for the dashboard and read the records back."""
    output_dir = ScratchWorkspace(spark).output
    export_hourly_profile(
        spark, datasets.location(data_dir, datasets.HOURLY), output_dir
    )
    return HOURLY_PROFILE.read(spark, output_dir)


def hourly_profile_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean hourly profiles of temperature, humidity and wind, min-max scaled to [0, 1]."""
    return profiles.compute_scaled_profile(
        profiles.compute_year_hour_totals(datasets.read_hourly(spark, data_dir))
    )


def hourly_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean and exact median temperature, by hour of day and overall."""
    return profiles.compute_hourly_mean_median(
        profiles.count_temperatures_by_hour(datasets.read_hourly(spark, data_dir))
    )


def approx_hourly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median temperature by hour of day in a single shuffle."""
    return sketches.estimate_hourly_medians(datasets.read_hourly(spark, data_dir))


def year_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly temperature profile per station and year."""
    return profiles.compute_yearly_profiles(
        profiles.compute_year_hour_totals(datasets.read_hourly(spark, data_dir))
    )


def alternate_year_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly temperature profile for every other year of each station's data."""
    return profiles.sample_yearly_profiles(
        profiles.compute_year_hour_totals(datasets.read_hourly(spark, data_dir))
    )


def season_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature quartiles and whiskers per station and meteorological season."""
    return violins.compute_season_box_plots(
        violins.count_temperatures_by_season(datasets.read_hourly(spark, data_dir))
    )


def season_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature kernel density estimate per station and meteorological season."""
    return violins.estimate_season_density(
        violins.count_temperatures_by_season(datasets.read_hourly(spark, data_dir))
    )


def approx_season_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the temperature kernel density per season across all stations, to within 1%."""
    return violins.estimate_network_density(datasets.read_hourly(spark, data_dir))


def approx_network_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per year and season across all stations."""
    return sketches.estimate_network_season_quantiles(
        datasets.read_hourly(spark, data_dir)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's correlation matrix of all measures and the seasonal mean."""
    return correlation.full_matrix(
        with_seasonal_mean(datasets.read_hourly(spark, data_dir))
    )


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 pairwise correlations of the seven main measures, for per-station heatmaps."""
    return correlation.correlate_lower_triangle(datasets.read_hourly(spark, data_dir))


def lead_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the current temperature with each column 1 and 24 readings ahead."""
    return lagged.correlate_ahead(
        with_seasonal_mean(datasets.read_hourly(spark, data_dir))
    )


def pressure_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate surface pressure with temperature at lags 0 to 96."""
    return lagged.cross_correlate_pressure(datasets.read_hourly(spark, data_dir))


def cross_correlation_screen(
    spark: SparkSession, data_dir: str, max_lag: int = 48
) -> DataFrame:
    """Cross-correlate temperature with all other measures at lags -`max_lag` to `max_lag`."""
    readings = datasets.read_hourly(spark, data_dir)
    other_measures = selection.get_numeric_columns(readings, exclude=[TEMPERATURE])
    return lagged.cross_correlate(
        readings, other_measures, range(-max_lag, max_lag + 1)
    ).drop("readings")
