"""File utilities built on the Hadoop FileSystem API, so they work on any Spark-writable path."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or [] if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it does not exist and return its fully qualified path."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return qualify_path(spark, folder)


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching the glob `pattern`."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(path) or []
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def open_arrow_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path of a fully qualified location, for Python tasks."""
    uri = quote(re.sub("^s3a:", "s3:", location), "/:@")
    return FileSystem.from_uri(location if location.startswith("/") else uri)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` if it already exists.

    A race between concurrent writers is only detected on file systems where rename does not
    overwrite the destination, such as HDFS.
    """
    filesystem, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder
