"""Ingest fetched responses into the hourly table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.missing import replace_nan_with_null
from stationcast.jobs.quarantine import quarantine_rows
from stationcast.jobs.readings import open_readings
from stationcast.operators.merging import (
    align_to_schema,
    fill_from,
    first_per_instant,
    newest_values,
    unseen,
    upsert_changes,
)
from stationcast.operators.quality import (
    REQUEST_DAYS,
    plan_archive_requests,
    split_by_coordinate_validity,
)
from stationcast.schema import HOURLY_SCHEMA, MEASURES
from stationcast.session import cached, run_concurrently
from stationcast.sources.landed import validate_lines, read_lines
from stationcast.sources.responses import (
    ARRIVAL,
    check_responses,
    days_covered,
    expand_responses,
    read_responses,
    split_loadable,
    without_redeliveries,
)
from stationcast.sources.scratch import materialize
from stationcast.sources.station_days import StationDays
from stationcast.sources.table import Table, partition_by_time, read_table, write_table

log = logging.getLogger(__name__)

# Identifies a quarantined response, or a time range within one.
_RESPONSE_PART_KEY = ("response_id", "start_s")


@dataclass(frozen=True)
class RequestPlan:
    """Fetch requests per station, plus the stations skipped for invalid coordinates."""

    requests: DataFrame
    unusable: DataFrame
    unusable_stations: int


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. `added` reads the new rows back from the table."""

    added: DataFrame
    added_rows: int
    quarantined: int
    dropped_measures: list[str]


@dataclass(frozen=True)
class BackfillReport:
    """Result of a backfill. `changes` holds each changed row with `action` and `values_taken`."""

    changes: DataFrame
    filled_rows: int
    inserted_rows: int
    quarantined: int


def plan_requests(
    spark: SparkSession, stations: str, table: str, today: date
) -> RequestPlan:
    """Build each registered station's ten-year request and count the hours that it would add."""
    valid, invalid = split_by_coordinate_validity(read_table(spark, stations))
    if invalid_count := invalid.count():
        log.warning(
            "%d stations have unusable coordinates and get no request", invalid_count
        )
    readings = open_readings(
        spark, table, (today - timedelta(REQUEST_DAYS), today)
    ).rows
    return RequestPlan(
        plan_archive_requests(valid, readings, today), invalid, invalid_count
    )


def write_request_plan(
    spark: SparkSession, stations: str, table: str, today: date, output: str
) -> RequestPlan:
    """Write the planned requests for a fetcher, along with the skipped stations."""
    plan = plan_requests(spark, stations, table, today)
    write_table(plan.requests, f"{output}/requests")
    write_table(plan.unusable, f"{output}/unusable_stations")
    return plan


def load_batch(
    readings: DataFrame,
    station_days: DataFrame,
    order_by: Sequence[str],
    table: str,
    rejected: DataFrame,
    quarantine_keys: Sequence[str],
    quarantine: str,
) -> LoadReport:
    """Append readings with a new (station, timestamp) key and quarantine the `rejected` rows.

    Existing rows take precedence, so the load is idempotent. The batch is deduplicated by keeping
    the first row by `order_by`. `station_days` must cover every station and day in the batch. Only
    existing keys for those days are compared, so the cost scales with batch size, not table size.
    """
    spark = readings.sparkSession
    target = Table.open_or_new(spark, table, HOURLY_SCHEMA, partition_by_time())
    dropped = [m for m in MEASURES if m in readings.columns and m not in target.columns]
    if dropped:
        log.warning(
            "%s has no column for %s: a migration is due", table, ", ".join(dropped)
        )

    def append_new_rows() -> DataFrame:
        batch = align_to_schema(readings, target.schema, keep=order_by)
        new_rows = unseen(
            first_per_instant(batch, order_by), target.read_days_of(station_days)
        )
        return target.append(new_rows).written_since(target)

    added, quarantined = run_concurrently(
        spark,
        [
            append_new_rows,
            lambda: quarantine_rows(rejected, quarantine, quarantine_keys),
        ],
    )
    report = LoadReport(added, added.count(), quarantined, dropped)
    log.info("Added %d rows to %s", report.added_rows, table)
    return report


def load_responses(responses: DataFrame, table: str, quarantine: str) -> LoadReport:
    """Load a batch of decoded responses, keeping the earliest arrival where they overlap."""
    with cached(check_responses(responses)) as validated:
        valid, rejected = split_loadable(validated)
        readings = expand_responses(without_redeliveries(valid))
        station_days = days_covered(valid)
        return load_batch(
            readings,
            station_days,
            ARRIVAL,
            table,
            rejected,
            _RESPONSE_PART_KEY,
            quarantine,
        )


def ingest_responses(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> LoadReport:
    """Append new readings from decoded responses, creating the table if needed."""
    return load_responses(read_responses(spark, source), table, quarantine)


def ingest_landed(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> LoadReport:
    """Append new readings from a directory of JSON Lines responses, creating the table if needed."""
    with cached(
        validate_lines(read_lines(spark, source), accept_flagged=True)
    ) as lines:
        valid, rejected = split_loadable(lines)
        readings = expand_responses(valid, keep=["fetched_s"])
        station_days = days_covered(valid)
        quarantine_keys = ["file_name", "body", "start_s", "end_s"]
        invalid = rejected.select(*quarantine_keys, "reason")
        return load_batch(
            readings,
            station_days,
            ["fetched_s"],
            table,
            invalid,
            quarantine_keys,
            quarantine,
        )


def backfill(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> BackfillReport:
    """Upsert responses: fill missing values, preferring the latest response, and insert new rows.

    Existing values are never overwritten, and only partitions with changes are rewritten. Within
    those partitions, only the affected days are joined with the responses.
    """
    valid, rejected = split_loadable(check_responses(read_responses(spark, source)))
    target = Table.open(spark, table)
    readings = expand_responses(without_redeliveries(valid))
    batch = align_to_schema(readings, target.schema, keep=ARRIVAL)
    updates, quarantined = run_concurrently(
        spark,
        [
            lambda: materialize(newest_values(batch, ARRIVAL), "offers"),
            lambda: quarantine_rows(rejected, quarantine, _RESPONSE_PART_KEY),
        ],
    )
    merged = materialize(fill_from(target.read_days_of(updates), updates), "candidates")
    matched = merged.filter("values_taken IS NOT NULL")
    changes = materialize(upsert_changes(matched, updates), "changes")
    if not changes.isEmpty():
        changed_days = StationDays.of(changes)
        inserted = changes.filter("action = 'inserted'").drop("action")
        target.replace_days(
            changed_days, changed_days.select_from(merged).unionByName(inserted)
        )
    counts = dict(changes.groupBy("action").count().collect())
    report = BackfillReport(
        replace_nan_with_null(changes),
        counts.get("filled", 0),
        counts.get("inserted", 0),
        quarantined,
    )
    log.info(
        "%s: filled %d, inserted %d rows",
        table,
        report.filled_rows,
        report.inserted_rows,
    )
    return report
