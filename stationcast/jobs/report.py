"""Exploratory analysis report with chart datasets and summary metrics for every station."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from stationcast.jobs.readings import open_readings
from stationcast.operators import correlation, lagged, profiles, quality, violins
from stationcast.operators.daily import (
    compute_rolling_temperature,
    compute_daily_counts,
)
from stationcast.operators.merging import align_to_schema
from stationcast.operators.seasons import attach_seasonal_means, compute_seasonal_means
from stationcast.operators.selection import CHART_SLICES, select_time_slices
from stationcast.schema import HOURLY_SCHEMA, MEASURES
from stationcast.session import run_concurrently
from stationcast.sources.scratch import materialize
from stationcast.sources.table import DayRange, write_table

log = logging.getLogger(__name__)


def summarize_stations(daily_counts: DataFrame, hour_counts: DataFrame) -> DataFrame:
    """Return each station's reading, missing value and day counts, and mean and median temperature."""
    missing_count = sum(
        col("readings") - col(f"{name}_values") for name in ("date", *MEASURES)
    )
    span_days = datediff(F.max("date"), F.min("date")) + 1
    totals = daily_counts.groupBy("station_id").agg(
        F.sum("readings").alias("readings"),
        F.sum(missing_count).alias("missing_values"),
        F.sum("complete_readings").alias("complete_readings"),
        coalesce(span_days, lit(0)).cast("long").alias("days"),
    )
    return totals.join(
        profiles.compute_overall_mean_median(hour_counts), "station_id", "left"
    )


def build_report_datasets(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """Build all report datasets, keyed by name. Shared intermediate results are computed once."""

    def load_readings(day_range: DayRange | None = None) -> DataFrame:
        return align_to_schema(
            open_readings(spark, table, day_range).rows, HOURLY_SCHEMA
        )

    readings = load_readings()
    daily_counts, year_hour_totals, season_counts, hour_counts = run_concurrently(
        spark,
        [
            lambda: materialize(compute_daily_counts(readings), "day-tallies"),
            lambda: materialize(
                profiles.compute_year_hour_totals(readings), "year-hour-totals"
            ),
            lambda: violins.count_temperatures_by_season(readings),
            lambda: profiles.count_temperatures_by_hour(readings),
        ],
    )
    seasonal_means = materialize(compute_seasonal_means(daily_counts), "seasonal-means")
    enriched = attach_seasonal_means(readings, seasonal_means)
    corr_matrix = materialize(correlation.full_matrix(enriched), "correlations")
    chart_dates = [bound.date() for bounds in CHART_SLICES.values() for bound in bounds]
    return {
        "lead_correlations": lagged.correlate_ahead(enriched),
        "pressure_cross_correlation": lagged.cross_correlate_pressure(readings),
        "correlation_matrix": corr_matrix,
        "correlation_triangle": correlation.extract_lower_triangle(corr_matrix),
        "headline_figures": summarize_stations(daily_counts, hour_counts),
        "missing_value_counts": quality.count_missing_values(daily_counts),
        "temperature_rolling_30d": compute_rolling_temperature(daily_counts),
        "seasonal_mean_series": seasonal_means,
        "chart_time_slices": select_time_slices(
            load_readings((min(chart_dates), max(chart_dates)))
        ),
        "season_quartiles": violins.compute_season_box_plots(season_counts),
        "season_density": violins.estimate_season_density(season_counts),
        "hourly_profile_scaled": profiles.compute_scaled_profile(year_hour_totals),
        "hourly_mean_median": profiles.compute_hourly_mean_median(hour_counts),
        "alternate_year_profiles": profiles.sample_yearly_profiles(year_hour_totals),
    }


def write_report(spark: SparkSession, table: str, output: str) -> list[str]:
    """Write every dataset of the exploratory report as a table under `output`."""
    datasets = build_report_datasets(spark, table)
    writes = [
        partial(write_table, df, f"{output}/{name}") for name, df in datasets.items()
    ]
    locations = [dataset.location for dataset in run_concurrently(spark, writes)]
    log.info("Wrote %d datasets to %s", len(locations), output)
    return locations
