"""Write a cleaned copy of an hourly table."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from stationcast.jobs.readings import open_readings
from stationcast.operators.cleaning import MAX_INTERPOLATION_GAP_HOURS, resample_hourly
from stationcast.session import run_concurrently
from stationcast.sources.table import (
    DEFAULT_BUCKETS,
    DEFAULT_PERIOD,
    partition_by_time,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Counts of hourly rows in the cleaned table and of rows quarantined for a null date."""

    hours: int
    quarantined: int


def clean_archive(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    max_span: int = MAX_INTERPOLATION_GAP_HOURS,
    period: str = DEFAULT_PERIOD,
    buckets: int = DEFAULT_BUCKETS,
) -> CleaningReport:
    """Write the source readings resampled to one row per station and hour, interpolating short gaps.

    Rows with a null date are quarantined. The source is unchanged; a rerun overwrites both outputs.
    """
    readings = open_readings(spark, source).rows
    undated = readings.filter("date IS NULL").withColumn("reason", lit("undated"))
    # Keying by bucket first gives each task few buckets, and so few partitions for long periods.
    layout = partition_by_time(period, buckets)
    is_clustered = period in ("decade", "year")
    bucketed = readings.withColumn("bucket", layout.bucket())
    resampled = resample_hourly(bucketed, max_span, ("bucket", "station_id")).drop(
        "bucket"
    )
    writes = [
        lambda: write_table(resampled, table, layout, is_clustered),
        lambda: write_table(undated, quarantine),
    ]
    report = CleaningReport(
        *[written.read().count() for written in run_concurrently(spark, writes)]
    )
    log.info("Cleaned %s: %s", source, report)
    return report
