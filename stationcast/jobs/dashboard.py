"""Daily dashboard refresh: ingest, enrich and publish."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit

from stationcast.jobs.exports import (
    ForestReport,
    export_additive_forecast,
    export_forest_forecast,
    export_hourly_profile,
)
from stationcast.jobs.ingest import LoadReport, ingest_responses
from stationcast.jobs.seasonal import update_seasonal_means
from stationcast.models.forest import DEFAULT_FOREST
from stationcast.models.trees import ForestSettings
from stationcast.schema import SEASONAL_MEAN
from stationcast.session import run_concurrently
from stationcast.sources.exports import (
    ADDITIVE_FORECAST,
    FOREST_FORECAST,
    HOURLY_PROFILE,
    ExportSpec,
)
from stationcast.sources.table import read_table


@dataclass(frozen=True)
class RefreshReport:
    """Load results and forest model metrics for one refresh."""

    load: LoadReport
    forest: ForestReport


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> RefreshReport:
    """Load new responses, update the seasonal means and publish all three exports.

    Each step is idempotent and writes each table or file atomically, so it is safe to rerun after
    an interruption.
    """
    load_report = ingest_responses(spark, source, table, quarantine)
    update_seasonal_means(spark, table)
    return RefreshReport(load_report, publish_dashboard(spark, table, output, settings))


def publish_dashboard(
    spark: SparkSession,
    table: str,
    output: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ForestReport:
    """Publish each station's profile and two forecasts as `<output>/<station_id>/<name>.json`."""
    forest_report, *_ = run_concurrently(
        spark,
        [
            lambda: export_forest_forecast(spark, table, output, settings),
            lambda: export_additive_forecast(spark, table, output),
            lambda: export_hourly_profile(spark, table, output),
        ],
    )
    return forest_report


def summarize_published_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the path, record count and first and last record keys of each dashboard file."""

    def summarize_export(export: ExportSpec) -> DataFrame:
        records = export.read(spark, output)
        sort_col = records.columns[1]
        return records.groupBy("station_id").agg(
            lit(export.file_name).alias("file_name"),
            concat_ws("/", "station_id", lit(export.file_name)).alias("path"),
            count("*").alias("records"),
            F.min(sort_col).cast("string").alias("first_record"),
            F.max(sort_col).cast("string").alias("last_record"),
        )

    exports = (HOURLY_PROFILE, ADDITIVE_FORECAST, FOREST_FORECAST)
    return reduce(DataFrame.union, map(summarize_export, exports))


def summarize_published_state(
    spark: SparkSession, table: str, output: str, baseline: DataFrame
) -> DataFrame:
    """Summarize the table and exports per station, including rows added since `baseline`."""
    summary = (
        read_table(spark, table)
        .groupBy("station_id")
        .agg(count("*").alias("stored_rows"), count(SEASONAL_MEAN).alias("season_rows"))
    )
    first_day = F.min("date").cast("date")
    metric_specs = [
        (baseline, {"earlier_rows": count("*")}),
        (HOURLY_PROFILE.read(spark, output), {"profile_records": count("heure")}),
        (
            ADDITIVE_FORECAST.read(spark, output),
            {"additive_first": first_day, "additive_records": count("*")},
        ),
        (
            FOREST_FORECAST.read(spark, output),
            {"forest_first": first_day, "forest_records": count("*")},
        ),
    ]
    for df, metrics in metric_specs:
        per_station = df.groupBy("station_id").agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        summary = summary.join(per_station, "station_id", "left")
    return summary.fillna(0).selectExpr(
        "station_id",
        "stored_rows",
        "stored_rows - earlier_rows AS added_rows",
        "season_rows",
        "profile_records",
        "additive_first",
        "additive_records",
        "forest_first",
        "forest_records",
    )
