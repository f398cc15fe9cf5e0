"""Maintenance jobs for frequently written tables."""

from pyspark.sql import SparkSession

from stationcast.sources.table import Table
from stationcast.sources.versions import VersionStore


def compact(spark: SparkSession, table: str, max_folders: int = 8) -> list[str]:
    """Compact partitions fragmented by many small appends and return their names."""
    target = Table.open(spark, table)
    fragmented = sorted(
        p for p, count in target.folder_counts().items() if count > max_folders
    )
    if fragmented:
        target.replace_partitions(fragmented, target.read(fragmented))
    return fragmented


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders referenced only by earlier versions of a table.

    No job deletes them. They are safe to remove once no running job reads an earlier version.
    """
    return VersionStore(spark, table).superseded()
