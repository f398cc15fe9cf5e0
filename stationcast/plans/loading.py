"""Response validation, and ingestion, migration and enrichment of the hourly table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stationcast.functions.missing import replace_nan_with_null
from stationcast.jobs import cleaning, ingest, migration, seasonal
from stationcast.operators.merging import align_to_schema
from stationcast.operators.revisions import revision_audit
from stationcast.plans.trial import ScratchWorkspace
from stationcast.schema import HOURLY_SCHEMA
from stationcast.sources import datasets, responses
from stationcast.sources.datasets import HOURLY, LEGACY, RESPONSES, STATIONS, location
from stationcast.sources.landed import validate_lines, land_lines
from stationcast.sources.table import read_table


def fetch_request_plan(
    spark: SparkSession, data_dir: str, today: date = date(2026, 6, 15)
) -> DataFrame:
    """Plan a ten-year fetch request for each registered station and count its missing hours."""
    stations_path = location(data_dir, STATIONS)
    table_path = location(data_dir, HOURLY)
    return ingest.plan_requests(spark, stations_path, table_path, today).requests


def landed_line_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw landed line and report the rejection reason, if any."""
    return validate_lines(datasets.read_landed_lines(spark, data_dir)).selectExpr(
        "line_id",
        "file_name",
        "verdict",
        "if(verdict = 'ok', instants, NULL) AS instants",
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response's array lengths against its time axis and count missing values."""
    return responses.validation_report(datasets.read_responses(spark, data_dir))


def response_range_read(
    spark: SparkSession,
    data_dir: str,
    measures: tuple[str, ...] = ("temperature_2m", "rain", "surface_pressure"),
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 6, 7),
) -> DataFrame:
    """Read `measures` for a date range directly from each response, one row per timestamp."""
    return responses.read_range(
        datasets.read_responses(spark, data_dir), measures, first_day, last_day
    )


def response_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored values that responses would fill or revise but insert-only ingestion skips."""
    valid_df = responses.valid_responses(datasets.read_responses(spark, data_dir))
    incoming_df = responses.expand_responses(responses.without_redeliveries(valid_df))
    return revision_audit(
        align_to_schema(incoming_df, HOURLY_SCHEMA),
        datasets.read_hourly(spark, data_dir),
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses into the hourly table and return the inserted rows."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    source_path = location(data_dir, RESPONSES)
    return ingest.ingest_responses(
        spark, source_path, workspace.table, workspace.quarantine
    ).added


def landed_json_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after an initial load from landed JSON Lines files."""
    workspace = ScratchWorkspace(spark)
    land_lines(datasets.read_landed_lines(spark, data_dir), workspace.landing)
    ingest.ingest_landed(
        spark, workspace.landing, workspace.table, workspace.quarantine
    )
    return workspace.rows()


def archive_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing values and rows from the responses and return the upserted rows."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    source_path = location(data_dir, RESPONSES)
    return ingest.backfill(
        spark, source_path, workspace.table, workspace.quarantine
    ).changes


def legacy_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses into an unmigrated legacy table and return the inserted rows."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, LEGACY)
    source_path = location(data_dir, RESPONSES)
    return ingest.ingest_responses(
        spark, source_path, workspace.table, workspace.quarantine
    ).added


def legacy_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table twice to show idempotency: five columns added, rows preserved."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, LEGACY)
    migration.migrate(spark, workspace.table)
    migration.migrate(spark, workspace.table)
    return replace_nan_with_null(workspace.rows())


def migrate_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy table, then ingest responses. Only new rows have all eleven measures."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, LEGACY)
    migration.migrate(spark, workspace.table)
    ingest.ingest_responses(
        spark, location(data_dir, RESPONSES), workspace.table, workspace.quarantine
    )
    return replace_nan_with_null(workspace.rows())


def legacy_timestamp_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy timestamps and return both converted and quarantined rows."""
    workspace = ScratchWorkspace(spark)
    migration.convert_legacy(
        spark, location(data_dir, LEGACY), workspace.table, workspace.quarantine
    )
    table_df = workspace.rows()
    converted_df = table_df.select(
        "station_id",
        col("date").cast("string").alias("date_text"),
        when(col("date").isNull(), "undated").otherwise("ok").alias("status"),
        *table_df.drop("station_id").columns,
    )
    quarantined_df = read_table(spark, workspace.quarantine).withColumnRenamed(
        "reason", "status"
    )
    return converted_df.unionByName(quarantined_df, allowMissingColumns=True)


def archive_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy table into the hourly table and return the inserted rows."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    source_path = location(data_dir, LEGACY)
    return migration.consolidate(
        spark, source_path, workspace.table, workspace.quarantine
    ).added


def seasonal_mean_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after writing the seasonal mean temperature to every row."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    seasonal.store_seasonal_means(spark, workspace.table)
    return workspace.rows()


def seasonal_mean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the seasonal means after ingesting the responses and return the affected seasons."""
    workspace = ScratchWorkspace.on_copy(spark, data_dir, HOURLY)
    seasonal.store_seasonal_means(spark, workspace.table)
    ingest.ingest_responses(
        spark, location(data_dir, RESPONSES), workspace.table, workspace.quarantine
    )
    return seasonal.refresh_seasonal_means(spark, workspace.table)


def hourly_archive_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to exactly one row per station and hour, interpolating short gaps."""
    workspace = ScratchWorkspace(spark)
    cleaning.clean_archive(
        spark, location(data_dir, HOURLY), workspace.table, workspace.quarantine
    )
    return workspace.rows()
