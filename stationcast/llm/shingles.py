"""Convert texts to shingle sets and find the shingles they share.

Most shingles occur in only one text and cannot contribute to an overlap, so only their count is
kept. Shingles that occur in exactly the same texts are interchangeable and are merged into one
weighted *bundle*. A long text and its near-duplicate therefore share a single high-weight element.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm import arrays
from stationcast.llm.batches import (
    ROW_BYTES,
    map_text_batches,
    broadcast_model,
    iter_slices,
    sanitized_text,
)
from stationcast.llm.frames import materialize_with_cleanup
from stationcast.llm.words import SPACED_CLASSES, split_words
from stationcast.session import get_shuffle_partitions

# Limit the chunk size so that a posting's row offset fits in 16 bits.
CHUNK_BYTES = ROW_BYTES << 14
POSTING_DTYPE = np.dtype([("shingle", "<i8"), ("offset", "<u2")])
POSTINGS_PER_BUCKET = 1_000_000
# A shingle is reported as potentially frequent if at least this many distinct sets in a chunk have it.
MIN_REPORTED_FREQUENCY = 3
MAX_FREQUENT_SHINGLES = 1_000_000

_SET_FIELDS = [
    ("row", "int64"),
    ("doc_id", "int64"),
    ("size", "int64"),
    ("fingerprint", "binary"),
]
_BUNDLE_FIELDS = [
    ("frequency", "int64"),
    ("bundle", "int64"),
    ("leader", "int64"),
    ("weight", "int64"),
]
_SHUFFLE_SCHEMA = pa.schema([*_SET_FIELDS, ("bucket", "int64"), ("postings", "binary")])
_STORED_SCHEMA = pa.schema([*_SET_FIELDS, *_BUNDLE_FIELDS])


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes; one if under `ngram_size` words."""
    words = split_words(pc.ascii_lower(texts), SPACED_CLASSES)
    offsets = arrays.lengths_to_offsets(np.maximum(words.counts, ngram_size))
    padded = np.zeros(offsets[-1], np.int64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    hashes = arrays.window_hashes(
        padded, arrays.concat_ranges(offsets[:-1], counts), ngram_size
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [shingles[arrays.find_runs(shingles)[0]] for shingles in sorted_hashes]


@dataclass(frozen=True)
class _Chunk:
    """Set sizes and fingerprints for a chunk, with postings for each distinct set's first text."""

    sizes: np.ndarray
    fingerprints: list[bytes | None]
    shingles: np.ndarray
    offsets: np.ndarray


def _iter_chunks(batches: Iterator[pa.RecordBatch], ngram_size: int) -> Iterator[tuple]:
    for batch in batches:
        for chunk_slice in iter_slices(batch["text"], CHUNK_BYTES):
            rows, texts = batch[chunk_slice], batch["text"][chunk_slice]
            sets = [
                hashes
                for row_slice in iter_slices(texts)
                for hashes in shingle_sets(texts[row_slice], ngram_size)
            ]
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) if has_id and len(shingles) else None
                for shingles, has_id in zip(sets, rows["doc_id"].is_valid().to_pylist())
            ]
            first_offsets = {
                digest: i
                for i, digest in reversed(list(enumerate(fingerprints)))
                if digest
            }
            offsets = np.array(sorted(first_offsets.values()), np.int64)
            sizes = np.array([len(shingles) for shingles in sets])
            shingles = np.concatenate(
                [np.zeros(0, np.int64), *(sets[i] for i in offsets)]
            )
            yield rows, _Chunk(
                sizes, fingerprints, shingles, np.repeat(offsets, sizes[offsets])
            )


@dataclass(frozen=True)
class _ShingleStats:
    """The total posting count and the most frequent shingles, sorted by hash.

    Only affects how work is partitioned; the links are the same whichever shingles are listed.
    """

    postings: int
    shingles: np.ndarray
    frequencies: np.ndarray
    leaders: np.ndarray


def _collect_shingle_stats(
    texts: DataFrame, ngram_size: int, frequency_threshold: int
) -> _ShingleStats:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in _iter_chunks(batches, ngram_size):
            order = np.argsort(chunk.shingles)
            starts, counts = arrays.find_runs(chunk.shingles[order])
            doc_ids = rows["doc_id"].fill_null(0).to_numpy()[chunk.offsets[order]]
            is_candidate = counts >= MIN_REPORTED_FREQUENCY
            candidates = pa.record_batch(
                {
                    "shingle": chunk.shingles[order[starts[is_candidate]]],
                    "frequency": counts[is_candidate],
                    "leader": arrays.splitmix64(
                        np.minimum.reduceat(doc_ids, starts)[is_candidate]
                    ),
                }
            )
            yield candidates
            yield pa.RecordBatch.from_pylist(
                [{"frequency": len(order)}], candidates.schema
            )

    # The row with a null shingle holds the total posting count, so it sorts first.
    top_shingles = (
        map_text_batches(
            texts, count_shingles, "shingle long, frequency long, leader long"
        )
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"), F.min("leader").alias("leader"))
        .where(col("shingle").isNull() | (col("frequency") >= frequency_threshold))
        .orderBy(desc("frequency"), asc_nulls_first("shingle"))
        .limit(MAX_FREQUENT_SHINGLES + 1)
        .toArrow()
    )
    n_postings = sum(top_shingles["frequency"][:1].to_pylist())
    return _ShingleStats(
        n_postings, *(c.to_numpy() for c in top_shingles[1:].sort_by("shingle").columns)
    )


def _null_padded_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with `schema`, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["row"]))
    return pa.record_batch(
        [columns.get(name, nulls) for name in schema.names], schema=schema
    )


def _partition_postings(
    rows: pa.RecordBatch, chunk: _Chunk, stats: _ShingleStats, n_buckets: int
) -> Iterator:
    """Yield a batch with one row per text, then a batch with one row of postings per bucket.

    Postings are bucketed by shingle, except that frequent shingles use the row ID to avoid skew.
    """
    row_ids = rows["row"].to_numpy()
    row_buckets = arrays.splitmix64(row_ids) % n_buckets
    yield _null_padded_batch(
        _SHUFFLE_SCHEMA,
        row=row_ids,
        doc_id=rows["doc_id"],
        size=chunk.sizes,
        fingerprint=chunk.fingerprints,
        bucket=row_buckets,
    )
    posting_buckets = (chunk.shingles >> 16) % n_buckets
    is_frequent, _ = arrays.find_sorted(stats.shingles, chunk.shingles)
    posting_buckets[is_frequent] = row_buckets[chunk.offsets[is_frequent]]
    order = np.argsort(
        posting_buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    postings = np.empty(len(order), POSTING_DTYPE)
    postings["shingle"], postings["offset"] = (
        chunk.shingles[order],
        chunk.offsets[order],
    )
    starts, counts = arrays.find_runs(posting_buckets[order])
    yield _null_padded_batch(
        _SHUFFLE_SCHEMA,
        row=np.full(len(starts), row_ids[0]),
        bucket=posting_buckets[order[starts]],
        postings=[
            postings[start : start + n].tobytes() for start, n in zip(starts, counts)
        ],
    )


def _shared_shingle_indices(shingles: np.ndarray, stats: _ShingleStats) -> np.ndarray:
    """Return the indices of locally repeated or globally frequent shingles, sorted by shingle."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_shared, _ = arrays.find_sorted(stats.shingles, sorted_shingles)
    is_duplicate = sorted_shingles[1:] == sorted_shingles[:-1]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    return order[is_shared]


def _bundle_shingles(packed: pa.Table, stats: _ShingleStats) -> pa.RecordBatch:
    """Group a bucket's shared shingles into bundles, returning one row per bundle and text."""
    postings = np.frombuffer(
        b"".join(blob.as_buffer() for blob in packed["postings"]), POSTING_DTYPE
    )
    lengths = pc.binary_length(packed["postings"]).to_numpy() // POSTING_DTYPE.itemsize
    shared_indices = _shared_shingle_indices(postings["shingle"], stats)
    chunk_indices = np.searchsorted(np.cumsum(lengths), shared_indices, "right")
    row_ids = (
        packed["row"].to_numpy()[chunk_indices] + postings["offset"][shared_indices]
    )
    shingles = postings["shingle"][shared_indices]
    starts, counts = arrays.find_runs(shingles)

    frequencies = counts.copy()
    bundle_ids = np.add.reduceat(arrays.splitmix64(row_ids), starts)
    leaders = np.minimum.reduceat(row_ids, starts)
    is_frequent, stats_indices = arrays.find_sorted(stats.shingles, shingles[starts])
    frequencies[is_frequent] = stats.frequencies[stats_indices]
    bundle_ids[is_frequent] = stats.shingles[stats_indices]
    leaders[is_frequent] = stats.leaders[stats_indices]

    _, first_indices, weights = np.unique(
        bundle_ids, return_index=True, return_counts=True
    )
    rows_per_bundle = counts[first_indices]
    return _null_padded_batch(
        _STORED_SCHEMA,
        row=row_ids[arrays.concat_ranges(starts[first_indices], rows_per_bundle)],
        frequency=np.repeat(frequencies[first_indices], rows_per_bundle),
        bundle=np.repeat(bundle_ids[first_indices], rows_per_bundle),
        leader=np.repeat(leaders[first_indices], rows_per_bundle),
        weight=np.repeat(weights, rows_per_bundle),
    )


def find_shared_shingles(
    docs: DataFrame, ngram_size: int, frequency_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized set and bundle tables for `docs`, with `row` as their join key.

    The set table has each row's `doc_id`, set `size` and 128-bit set `fingerprint`, which is null
    if the row has no words or no ID. The bundle table has each row's bundles, possibly split across
    records whose `weight` must be summed. Among rows with identical sets, only the first is
    guaranteed to appear in it. `frequency` is used to rank bundles, and `leader` identifies a
    representative text containing the bundle.

    Shingles in roughly `frequency_threshold` or more texts are distributed across all tasks instead
    of being bundled.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    stats = _collect_shingle_stats(texts, ngram_size, frequency_threshold)
    n_buckets = max(
        stats.postings // POSTINGS_PER_BUCKET + 1, get_shuffle_partitions(spark)
    )
    stats_bc = broadcast_model(spark, stats)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in _iter_chunks(batches, ngram_size):
            yield from _partition_postings(rows, chunk, stats_bc.value, n_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        is_set_row = bucket["postings"].is_null()
        set_columns = {
            name: bucket[name].filter(is_set_row).combine_chunks()
            for name, _ in _SET_FIELDS
        }
        bundles = _bundle_shingles(bucket.filter(pc.invert(is_set_row)), stats_bc.value)
        return pa.Table.from_batches(
            [_null_padded_batch(_STORED_SCHEMA, **set_columns), bundles]
        )

    # Sort first so that row IDs are deterministic across task retries.
    indexed = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row", monotonically_increasing_id()
    )
    bucketed = map_text_batches(
        indexed, assign_buckets, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    aggregated = bucketed.groupBy("bucket").applyInArrow(
        aggregate_bucket, from_arrow_schema(_STORED_SCHEMA)
    )
    materialized = materialize_with_cleanup(aggregated, "shingles")
    return (
        materialized.where(col("size").isNotNull()).select(*dict(_SET_FIELDS)),
        materialized.where(col("bundle").isNotNull()).select(
            "row", *dict(_BUNDLE_FIELDS)
        ),
    )
