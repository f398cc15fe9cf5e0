"""Raw responses in the landing zone: JSON Lines files in which any line may be malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    regexp_extract,
    replace,
    to_json,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, VariantType

from stationcast.schema import LANDED_RESPONSE_SCHEMA
from stationcast.sources.responses import OK, check_responses

_ENVELOPE_SCHEMA = (
    StructType()
    .add(
        "line",
        StructType([*LANDED_RESPONSE_SCHEMA, StructField("error", VariantType())]),
    )
    .add("seal", "long")
    .add("corrupt", "string")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under `folder`, including blank lines, as `file_name` and `body`.

    `file_name` is the file's path, or the partition value if the line was written by `land_lines`.
    """
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    file_path = _url_decode(col("_metadata.file_path"))
    partition_value = _url_decode(
        regexp_extract(file_path, "/file_name=([^/]*)/[^/]*$", 1)
    )
    file_name = when(partition_value != "", partition_value).otherwise(file_path)
    return lines_df.select(file_name.alias("file_name"), col("value").alias("body"))


def land_lines(lines_df: DataFrame, folder: str) -> None:
    """Write `body` as text partitioned by `file_name`, so tasks can write parts in parallel."""
    lines_df.select("file_name", "body").write.partitionBy("file_name").text(folder)


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _parse_with_checksum(body: Column) -> Column:
    """Parse `body` wrapped in a JSON envelope with a trailing checksum.

    `from_json` stops after the first value and would accept two responses concatenated on one line.
    The checksum is only parsed, and only matches, if the line contains exactly one JSON value.
    """
    checksum = xxhash64(body).cast("string")
    envelope = concat(lit('{"line":'), body, lit(',"seal":'), checksum, lit("}"))
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def validate_lines(lines_df: DataFrame, accept_flagged: bool = False) -> DataFrame:
    """Parse each `body` into response fields and add the columns from `check_responses`.

    Four line-level verdicts take precedence over response-level ones: blank, malformed,
    service_error and unidentified. With `accept_flagged`, an otherwise valid response is ok even
    if its `error` field is true.
    """
    body = col("body")
    # Emit the parsed line from a generator so that downstream filters do not each re-parse it.
    parsed_df = lines_df.select("*", inline(array(_parse_with_checksum(body)))).select(
        "*", "line.*"
    )
    is_well_formed = (
        col("corrupt").isNull()
        & col("line").isNotNull()
        & col("seal").eqNullSafe(xxhash64(body))
    )
    has_keys = col("station_id").isNotNull() & col("fetched_s").isNotNull()
    ignore_error_flag = has_keys & (col("verdict") == OK) & accept_flagged
    verdict = (
        when(~body.rlike(r"(?U)\S"), "blank")
        .when(~is_well_formed, "malformed")
        .when((to_json("error") == "true") & ~ignore_error_flag, "service_error")
        .when(~has_keys, "unidentified")
        .otherwise(col("verdict"))
    )
    return (
        check_responses(parsed_df)
        .withColumn("verdict", verdict)
        .drop(*_ENVELOPE_SCHEMA.names, "error")
    )
