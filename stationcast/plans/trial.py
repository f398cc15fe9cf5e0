"""Scratch workspaces for running jobs without modifying their source data."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs.migration import import_table
from stationcast.sources import datasets
from stationcast.sources.scratch import make_scratch_folder
from stationcast.sources.table import read_table


class ScratchWorkspace:
    """Table, quarantine and other job paths under a new scratch directory."""

    def __init__(self, spark: SparkSession):
        root = make_scratch_folder(spark, "trial")
        self.spark = spark
        self.table = f"{root}/table"
        self.quarantine = f"{root}/quarantine"
        self.output = f"{root}/output"
        self.landing = f"{root}/landing"
        self.checkpoint = f"{root}/checkpoint"
        self.model = f"{root}/model"

    @classmethod
    def on_copy(cls, spark: SparkSession, data_dir: str, table_name: str) -> Self:
        """Create a workspace with a copy-on-write clone of `table_name` from `data_dir`."""
        workspace = cls(spark)
        import_table(
            spark,
            datasets.location(data_dir, table_name),
            workspace.table,
            in_place=True,
        )
        return workspace

    def rows(self) -> DataFrame:
        """Read the current contents of the workspace table."""
        return read_table(self.spark, self.table)
