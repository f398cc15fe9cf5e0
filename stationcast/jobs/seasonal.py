"""Maintain the seasonal mean temperature column of the hourly table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stationcast.functions.missing import replace_nan_with_null
from stationcast.operators.seasons import (
    SEASON_KEY,
    explode_season_dates,
    with_season,
    with_seasonal_mean,
)
from stationcast.schema import SEASONAL_MEAN
from stationcast.sources.legacy import has_text_dates
from stationcast.sources.scratch import materialize
from stationcast.sources.station_days import StationDays
from stationcast.sources.table import Table

log = logging.getLogger(__name__)

# Table metadata key for the last version in which all seasonal means were up to date.
_MEANS_VERSION_KEY = "seasonal_means_version"


def store_seasonal_means(spark: SparkSession, table: str) -> None:
    """Compute the seasonal mean for every row and overwrite the table with the result."""
    target = Table.open(spark, table)
    if has_text_dates(target.schema):
        raise ValueError(f"{table} stores its dates as text; convert it first")
    enriched = with_seasonal_mean(
        replace_nan_with_null(target.read().drop(SEASONAL_MEAN))
    )
    target.replace(enriched, **{_MEANS_VERSION_KEY: target.version + 1})
    log.info("Stored the seasonal means of all rows in %s", table)


def refresh_seasonal_means(spark: SparkSession, table: str) -> DataFrame:
    """Incrementally recompute the means of seasons with rows added since the last update.

    Only partitions containing an affected season are read and rewritten. The last processed version
    is tracked in table metadata, so one refresh covers any number of loads. Returns one row per
    affected season with its `old_mean`, `new_mean` and `added_rows`; rows rewritten by a backfill
    or compaction count as added.
    """
    before = after = Table.open(spark, table)
    if _MEANS_VERSION_KEY not in before.notes:
        raise ValueError(f"{table} has no seasonal means yet; store them first")
    added = before.written_since(
        Table.open(spark, table, before.notes[_MEANS_VERSION_KEY])
    )
    affected_seasons = materialize(
        with_season(added.filter("date IS NOT NULL"))
        .groupBy(SEASON_KEY)
        .agg(count("*").alias("added_rows")),
        "touched-seasons",
    )
    affected_days = StationDays.of(explode_season_dates(affected_seasons))
    if partitions := before.partitions_of(affected_days.pairs):
        existing = replace_nan_with_null(
            affected_days.select_from(before.read(partitions))
        )
        updated = with_seasonal_mean(existing, only=affected_seasons)
        after = before.replace_days(
            affected_days, updated, **{_MEANS_VERSION_KEY: before.version + 1}
        )
    log.info(
        "Refreshed the seasonal means in %d partitions of %s", len(partitions), table
    )

    def read_means(snapshot: Table, alias: str) -> DataFrame:
        by_season = with_season(
            affected_days.select_from(snapshot.read(partitions))
        ).groupBy(SEASON_KEY)
        return by_season.agg(F.max(SEASONAL_MEAN).alias(alias))

    return affected_seasons.join(
        read_means(before, "old_mean"), SEASON_KEY, "left"
    ).join(read_means(after, "new_mean"), SEASON_KEY, "left")


def update_seasonal_means(spark: SparkSession, table: str) -> None:
    """Update the table's seasonal means incrementally, or compute them in full on the first run."""
    if _MEANS_VERSION_KEY in Table.open(spark, table).notes:
        refresh_seasonal_means(spark, table)
    else:
        store_seasonal_means(spark, table)
