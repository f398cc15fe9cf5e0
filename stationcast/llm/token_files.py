"""Count tokens per document in flat, unindexed token files.

Each file is an array of token ids with a separator id after each document. Tasks scan blocks of
the file for separators, and a prefix scan over the block summaries resolves documents that span
block boundaries. Tokens are read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from stationcast.llm.arrays import to_list_array
from stationcast.llm.frames import prefix_scan
from stationcast.session import get_shuffle_partitions
from stationcast.sources.files import open_arrow_filesystem
from stationcast.sources.scratch import materialize

BLOCK_TOKENS = 4 << 20
# Block summaries per prefix scan task; files with more blocks are split across tasks.
BLOCKS_PER_SCAN_SPAN = 1024


@dataclass(frozen=True)
class TokenLayout:
    """Token file format: document separator id, NumPy dtype of the ids and header size in bytes."""

    separator: int
    dtype: str = "<u2"
    header_bytes: int = 0


def list_token_files(
    spark: SparkSession, directory: str, glob_pattern: str = "*.bin"
) -> DataFrame:
    """Return `path` and `length` for the non-empty files in `directory` matching `glob_pattern`."""
    files_df = spark.read.format("binaryFile").load(
        directory, pathGlobFilter=glob_pattern
    )
    return files_df.select("path", "length")


def count_tokens(
    files_df: DataFrame, layout: TokenLayout, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return one row per document in `files_df` (`path`, `length` in bytes) with its token count.

    `doc_no` is the zero-based index within `path`, `start` is the offset of the first token, and
    `n_tokens` excludes the separator, so consecutive separators produce an empty document. Tokens
    after the last separator form a document with `terminated` set to false, and trailing bytes
    after the last complete token are ignored. A document may span any number of blocks, and the
    result does not depend on `block_tokens`. Files are deduplicated by path. Files without tokens,
    rows containing nulls and empty input produce no rows.
    """
    boundaries_df = _find_document_boundaries(
        _plan_blocks(files_df, layout, block_tokens), layout
    )
    blocks_df = materialize(boundaries_df, "separators")
    summaries_df = prefix_scan(
        blocks_df.select("path", "first", "found", "resume"),
        "path",
        "first",
        BLOCKS_PER_SCAN_SPAN * block_tokens,
        sums={"docs_before": "found"},
        maxima={"open_start": "resume"},
    )
    index_in_block = col("nth")
    end = col("end")
    file_tokens = col("file_tokens")
    starts = concat(array("open_start"), transform("ends", lambda end: end + 1))
    return (
        blocks_df.join(summaries_df.drop("found", "resume"), ["path", "first"])
        .withColumn("starts", F.slice(starts, 1, size("ends")))
        .select("*", posexplode(arrays_zip("starts", "ends")).alias("nth", "doc"))
        .withColumns({"start": col("doc.starts"), "end": col("doc.ends")})
        .filter(col("start") < file_tokens)
        .select(
            "path",
            (col("docs_before") + index_in_block).alias("doc_no"),
            "start",
            (end - col("start")).alias("n_tokens"),
            (end < file_tokens).alias("terminated"),
        )
    )


def _plan_blocks(
    files_df: DataFrame, layout: TokenLayout, block_tokens: int
) -> DataFrame:
    """Split files into token ranges and repartition them to avoid skew from uneven file sizes."""
    bytes_per_token = np.dtype(layout.dtype).itemsize
    file_tokens = col("file_tokens")
    block_start = col("first")
    return (
        files_df.groupBy("path")
        .agg(
            expr(f"(max(length) - {layout.header_bytes}) div {bytes_per_token}").alias(
                "file_tokens"
            )
        )
        .filter(col("path").isNotNull() & (file_tokens > 0))
        .withColumn(
            "first", explode(sequence(lit(0), file_tokens - 1, lit(block_tokens)))
        )
        .withColumn("tokens", least(file_tokens - block_start, lit(block_tokens)))
        .repartition(get_shuffle_partitions(files_df.sparkSession), "path", "first")
    )


def _find_document_boundaries(blocks_df: DataFrame, layout: TokenLayout) -> DataFrame:
    """Return each block's document end offsets, their count and the next start offset, if any."""
    bytes_per_token = np.dtype(layout.dtype).itemsize

    def scan_block(
        path: str, file_tokens: int, first: int, tokens: int
    ) -> pa.RecordBatch:
        filesystem, file_path = open_arrow_filesystem(path)
        with filesystem.open_input_file(file_path) as file:
            data = file.read_at(
                tokens * bytes_per_token, layout.header_bytes + first * bytes_per_token
            )
        if len(data) < tokens * bytes_per_token:
            raise OSError(f"{path} is shorter than it was listed")
        ends = first + np.flatnonzero(
            np.frombuffer(data, layout.dtype) == layout.separator
        )
        if first + tokens == file_tokens:
            ends = np.append(ends, file_tokens)
        summary = {
            "path": path,
            "file_tokens": file_tokens,
            "first": first,
            "found": len(ends),
        }
        summary["resume"] = int(ends.max(initial=-1)) + 1
        summary_batch = pa.RecordBatch.from_pylist([summary])
        return summary_batch.append_column(
            "ends", to_list_array(ends, np.array([len(ends)]))
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scan_block(**block) for batch in batches for block in batch.to_pylist())

    schema = "path string, file_tokens long, first long, found long, resume long, ends array<long>"
    return blocks_df.mapInArrow(scan_partition, schema)
