"""Scratch storage that is shared by all executors and survives executor loss."""

import re

from pyspark.sql import DataFrame, SparkSession

from stationcast.sources import files

_local_default: str | None = None


def set_local_default(folder: str | None) -> None:
    """Set the default scratch folder for local-mode sessions that have none configured."""
    global _local_default
    _local_default = folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a one-machine session may do without. It uses the local default, or else its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_default or spark.conf.get("spark.sql.warehouse.dir")


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_scratch_root(spark), f"stationcast-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to shared storage and read it back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it is columnar and its
    size is known, so Spark prunes its columns and broadcasts it only if it is small.
    """
    spark = df.sparkSession
    location = f"{make_scratch_folder(spark, label)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
