"""Readers for a data directory that contains one `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationcast.functions.missing import replace_nan_with_null
from stationcast.schema import (
    HOURLY_SCHEMA,
    LANDED_LINE_SCHEMA,
    RESPONSE_SCHEMA,
    STATION_SCHEMA,
)

HOURLY = "hourly_weather"
LEGACY = "legacy_weather"
RESPONSES = "archive_responses"
STATIONS = "stations"


def location(data_dir: str, table_name: str) -> str:
    """Return the Parquet path for `table_name` under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(location(data_dir, table_name))


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly archive with all eleven measures, replacing NaN with null."""
    return replace_nan_with_null(_read(spark, data_dir, HOURLY, HOURLY_SCHEMA))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded archive API responses, one row per delivery."""
    return _read(spark, data_dir, RESPONSES, RESPONSE_SCHEMA)


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landed JSON Lines files."""
    return _read(spark, data_dir, "landed_lines", LANDED_LINE_SCHEMA)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry."""
    return _read(spark, data_dir, STATIONS, STATION_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an irregular time series of typed events, replacing NaN with null."""
    return replace_nan_with_null(spark.read.parquet(location(data_dir, "events")))
