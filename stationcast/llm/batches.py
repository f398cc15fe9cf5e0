"""Helpers to run vectorised text kernels on bounded slices and broadcast size-checked models."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stationcast.llm.arrays import find_runs, lengths_to_offsets
from stationcast.llm.frames import with_struct_fields

# Spark sends Python batches of up to 64 MB, and each task buffers several in both JVM and Python.
BATCH_BYTES = 6 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which also bounds the row count when texts are short.
ROW_BYTES = 256
MAX_MODEL_BYTES = 256 << 20


def sanitized_text() -> Column:
    """Return `text` as kernels expect it: valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each at most `max_bytes` in size excluding its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[
        :-1
    ]
    for start, num_rows in zip(*find_runs(byte_offsets // max_bytes)):
        yield slice(int(start), int(start + num_rows))
    # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation in each.
    pa.default_memory_pool().release_unused()


def _limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with a bounded batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_kernel_columns(
    docs: DataFrame, kernel: Callable[..., Mapping], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to slices of `text` and `input_cols`.

    Only the kernel's inputs are serialised to Python, and no shuffle is required.
    """
    _limit_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(columns[0]):
            result = kernel(*(column[row_slice] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return with_struct_fields(
        docs, apply_kernel(sanitized_text(), *input_cols), output_schema.names
    )


class _PickledByValue:
    """Wrapper that unpickles as its payload, whose classes need not be installed on executors."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast `model` to the executors after validating its serialised size."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(payload)} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(_PickledByValue(payload))
