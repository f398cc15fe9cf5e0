"""Import existing datasets as tables, migrate them to the current schema and consolidate them."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stationcast.jobs.ingest import LoadReport, load_batch
from stationcast.schema import HOURLY_SCHEMA, OPTIONAL_MEASURES
from stationcast.session import run_concurrently
from stationcast.sources.files import get_total_bytes
from stationcast.sources.legacy import convert_types, read_dump
from stationcast.sources.table import (
    DEFAULT_BUCKETS,
    DEFAULT_PERIOD,
    Layout,
    Table,
    partition_by_time,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

# Source bytes per bucket, used to derive the default bucket count for large sources.
BUCKET_BYTES = 8 << 30


@dataclass(frozen=True)
class MigrationReport:
    """The table's columns before and after a migration, and the columns added."""

    columns_before: list[str]
    added_columns: list[str]
    columns_after: list[str]


@dataclass(frozen=True)
class ConversionReport:
    """Counts of converted and quarantined rows."""

    typed_rows: int
    quarantined: int


def _choose_layout(
    spark: SparkSession, source: str, period: str, buckets: int | None
) -> Layout:
    buckets = buckets or max(
        DEFAULT_BUCKETS, get_total_bytes(spark, source) // BUCKET_BYTES
    )
    return partition_by_time(period, buckets)


def _create_target_table(
    spark: SparkSession, table: str, schema: StructType, layout: Layout
) -> Table:
    target = Table.open_or_new(spark, table, schema, layout)
    if target.version:
        raise FileExistsError(f"There is a table at {table} already")
    return target


def create_table(
    spark: SparkSession,
    table: str,
    period: str = DEFAULT_PERIOD,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Create an empty hourly table to set its partitioning before the first load."""
    Table.create_if_absent(
        spark, table, HOURLY_SCHEMA, partition_by_time(period, buckets)
    )


def import_table(
    spark: SparkSession,
    source: str,
    table: str,
    period: str = DEFAULT_PERIOD,
    buckets: int | None = None,
    in_place: bool = False,
) -> None:
    """Import Parquet readings into a new table without transforming them.

    An in-place import copies no data: the table references the source files, which must not change
    afterwards, and stores only later changes. Copying takes one pass over the source but enables
    file skipping in later loads.
    """
    df = spark.read.parquet(source)
    target = _create_target_table(
        spark, table, df.schema, _choose_layout(spark, source, period, buckets)
    )
    if in_place:
        target.adopt(source)
    else:
        target.append(df)


def import_dump(
    spark: SparkSession,
    source: str,
    table: str,
    station: int | None = None,
    period: str = DEFAULT_PERIOD,
    buckets: int | None = None,
) -> None:
    """Import a legacy database's CSV dump into a new table, keeping dates as strings."""
    df = read_dump(spark, source, station)
    _create_target_table(
        spark, table, df.schema, _choose_layout(spark, source, period, buckets)
    ).append(df)


def migrate(spark: SparkSession, table: str) -> MigrationReport:
    """Add missing optional measures to the table schema without reading or rewriting any rows."""
    before = Table.open(spark, table)
    after = before.add_columns(HOURLY_SCHEMA[name] for name in OPTIONAL_MEASURES)
    report = MigrationReport(
        before.columns, after.columns[len(before.columns) :], after.columns
    )
    log.info("Migrated %s: %s", table, report)
    return report


def convert_legacy(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    period: str = DEFAULT_PERIOD,
    buckets: int | None = None,
) -> ConversionReport:
    """Convert a legacy table to a typed table, quarantining rows with unparseable dates.

    Every input row is written to exactly one of the two outputs; a rerun overwrites both.
    """
    converted = convert_types(read_table(spark, source))
    typed = converted.filter("status != 'bad'").drop("date_text", "status")
    rejected = (
        converted.filter("status = 'bad'")
        .withColumnRenamed("status", "reason")
        .drop("date")
    )
    layout = _choose_layout(spark, source, period, buckets)
    writes = [
        lambda: write_table(typed, table, layout).read().count(),
        lambda: write_table(rejected, quarantine).read().count(),
    ]
    report = ConversionReport(*run_concurrently(spark, writes))
    log.info("Converted %s: %s", source, report)
    return report


def consolidate(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> LoadReport:
    """Append legacy readings missing from the current table. Existing rows take precedence."""
    converted = convert_types(read_table(spark, source))
    rejected = (
        converted.filter("status != 'ok'")
        .withColumnRenamed("status", "reason")
        .drop("date")
    )
    valid = converted.filter("status = 'ok'")
    return load_batch(valid, valid, (), table, rejected, rejected.columns, quarantine)
