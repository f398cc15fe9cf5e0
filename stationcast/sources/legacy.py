"""Read and convert legacy tables, which store timestamps as strings and weather codes as floats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructType

from stationcast.functions.calendar import parse_timestamp
from stationcast.functions.missing import replace_nan_with_null
from stationcast.schema import READING_KEY


def has_text_dates(schema: StructType) -> bool:
    """Return whether the `date` column is still stored as a string."""
    return isinstance(schema["date"].dataType, StringType)


def read_dump(
    spark: SparkSession, location: str, station: int | None = None
) -> DataFrame:
    """Read a legacy dump from CSV files with a header. Single-station dumps require `station`."""
    raw_df = spark.read.csv(location, header=True, enforceSchema=False, mode="FAILFAST")
    if ("station_id" in raw_df.columns) == (station is not None):
        raise ValueError(
            "Name a station if, and only if, the dump has no station_id column"
        )
    station_id = col("station_id") if station is None else lit(station)
    measure_cols = [
        col(name).cast("double") for name in raw_df.columns if name not in READING_KEY
    ]
    return raw_df.select(
        station_id.cast("long").alias("station_id"), "date", *measure_cols
    )


def convert_types(legacy_df: DataFrame) -> DataFrame:
    """Return all rows with a parsed `date`, raw `date_text` and `status` (ok, undated or bad)."""
    value_cols = [
        col(name).try_cast("int") if name == "weather_code" else col(name)
        for name in legacy_df.columns
        if name not in READING_KEY
    ]
    status = (
        when(col("date_text").isNull(), "undated")
        .when(col("date").isNull(), "bad")
        .otherwise("ok")
    )
    return (
        replace_nan_with_null(legacy_df)
        .withColumnRenamed("date", "date_text")
        .withColumn("date", parse_timestamp(col("date_text")))
        .select("station_id", "date_text", status.alias("status"), "date", *value_cols)
    )
