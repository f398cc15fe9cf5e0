"""Regional climate report that pools each region's station readings into one time series."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from stationcast.jobs.readings import open_readings
from stationcast.operators import correlation, daily, features, normals, profiles
from stationcast.operators.geography import REGION_KEY, assign_station_regions
from stationcast.operators.imputation import impute_medians
from stationcast.operators.merging import align_to_schema
from stationcast.schema import HOURLY_SCHEMA
from stationcast.session import run_concurrently
from stationcast.sources.scratch import materialize
from stationcast.sources.table import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegionalReport:
    """Output dataset paths and the number of stations with readings but no region."""

    datasets: list[str]
    stations_without_region: int


def write_regional_report(
    spark: SparkSession,
    table: str,
    stations: str,
    output: str,
    keys: Sequence[str] = REGION_KEY,
) -> RegionalReport:
    """Write normals, hourly profiles, imputed daily data, correlations and summary metrics by region.

    `keys` identify a region: either `cell_lat` and `cell_lon` (station coordinates in whole
    degrees) or other station registry columns. Stations without a region go to a separate dataset.
    """
    keys = list(keys)
    registry = read_table(spark, stations)
    regions = registry.join(assign_station_regions(registry), "station_id", "left")
    readings = align_to_schema(open_readings(spark, table).rows, HOURLY_SCHEMA)
    reading_counts = readings.groupBy("station_id").agg(count("date").alias("dated"))
    region_lookup = regions.select("station_id", *keys).dropna()
    reading_counts = materialize(
        reading_counts.join(region_lookup, "station_id", "left"), "regions"
    )
    station_regions = reading_counts.filter("dated > 0").dropna().drop("dated")
    unmatched_stations = reading_counts.filter(col(keys[0]).isNull()).select(
        "station_id"
    )

    regional_readings = readings.filter("date IS NOT NULL").join(
        station_regions, "station_id"
    )
    daily_stats = daily.aggregate_daily(
        regional_readings, (daily.TEMP_MAX, *features.OPTIONAL_DAILY_MEASURES), keys
    )
    daily_stats = materialize(daily_stats, "regional-days")
    gap_filled = daily.fill_missing_dates(
        daily_stats, features.OPTIONAL_DAILY_MEASURES, keys
    )
    datasets = {
        "climate_normals": normals.compute_labelled_normals(daily_stats, keys),
        "hourly_profile": profiles.compute_hourly_profile(regional_readings, keys).drop(
            "readings"
        ),
        "median_imputation": impute_medians(
            gap_filled, features.IMPUTED_COLUMNS, keys=keys
        ),
        "correlation_triangle": correlation.correlate_lower_triangle(
            regional_readings, keys=keys
        ),
        "stations_without_region": unmatched_stations,
    }
    writes = [
        partial(write_table, df, f"{output}/{name}") for name, df in datasets.items()
    ]
    written = run_concurrently(spark, writes)
    stored = {name: dataset.read() for name, dataset in zip(datasets, written)}
    written.append(
        write_table(
            _summarize_regions(station_regions, stored, keys),
            f"{output}/headline_figures",
        )
    )

    if unmatched_count := unmatched_stations.count():
        log.warning("%d stations have readings but no region", unmatched_count)
    return RegionalReport([dataset.location for dataset in written], unmatched_count)


def _summarize_regions(
    station_regions: DataFrame, datasets: Mapping[str, DataFrame], keys: list[str]
) -> DataFrame:
    """Return one summary row per region, computed from the written datasets for consistency."""

    def aggregate_by_region(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy(keys).agg(*map(expr, aggregates))

    humidity_filter = "x = 'relative_humidity_2m' AND y = 'temperature_2m'"
    summaries = [
        aggregate_by_region(station_regions, "count(*) AS stations"),
        aggregate_by_region(
            datasets["median_imputation"],
            "count(*) AS days",
            "sum(filled_monthly + filled_overall) AS filled_cells",
            "avg(pressure_mean) AS pressure_mean",
        ),
        aggregate_by_region(datasets["climate_normals"], "max(normale) AS normal_peak"),
        aggregate_by_region(
            datasets["hourly_profile"], "max(temp) - min(temp) AS daily_swing"
        ),
        aggregate_by_region(
            datasets["correlation_triangle"].filter(humidity_filter),
            "max(r) AS temp_humidity_r",
        ),
    ]
    return reduce(lambda left, right: left.join(right, keys, "left"), summaries)
