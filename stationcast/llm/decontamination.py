"""Detection and removal of benchmark contamination in training documents.

Executors build one suffix automaton per benchmark shard. The corpus is then scanned, without a
shuffle, against as many automata as fit in one broadcast. Larger benchmarks take multiple passes.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from stationcast.llm import arrays
from stationcast.llm.batches import with_kernel_columns, broadcast_model, sanitized_text
from stationcast.llm.suffix_automaton import NONE, SuffixAutomaton, build_automaton
from stationcast.llm.words import ALPHANUMERIC_CLASSES, Words, split_words
from stationcast.sources.scratch import materialize

# Long in-vocabulary runs are split into overlapping lanes of this length, scanned in lockstep.
LANE_WORDS = 64

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text string"


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A match qualifies once it spans `window` words or a `coverage` fraction of its item's words.
    `marker` replaces each removed span. It counts as a word itself, which prevents the surrounding
    words from forming a new match. `shard_bytes` limits the benchmark text per automaton and
    `pass_bytes` limits the automata per broadcast; neither affects the result.
    """

    window: int = 10
    coverage: float = 1.0
    marker: str = "[removed]"
    shard_bytes: int = 1 << 20
    pass_bytes: int = 128 << 20

    def __post_init__(self):
        if self.window < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "window must be positive, and coverage above 0 and at most 1"
            )


@dataclass(frozen=True)
class _Shard:
    vocabulary: pa.Array
    item_ids: list[str | None]
    automaton: SuffixAutomaton


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds
    `n_words`; `n_hit`, the number of words in qualifying matches; `spans`, their half-open word
    index ranges; `item_ids`, the distinct matched ids, sorted as strings; and `clean_text`, the
    text with each span replaced by a marker.

    Null and empty texts have no words and are left unchanged; items without words match nothing.
    Items with a null id still match but are omitted from `item_ids`, and items that share a passage
    are all listed. Each row is evaluated independently and in full, including duplicates. An empty
    benchmark produces no matches.
    """
    result_df = docs.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for pass_idx, shards in enumerate(_iter_shard_groups(benchmark, settings)):
        if pass_idx:
            result_df = materialize(result_df.drop("clean_text"), "contamination")
        result_df = _scan(result_df, shards, settings.marker)
    return result_df.withColumn("clean_text", coalesce("clean_text", "text"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, leaving other columns unchanged.

    A document is dropped if it has at least one word and all of its words are contaminated.
    """
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, settings
    )
    filtered_df = annotated_df.filter(
        (col("n_hit") == 0) | (col("n_hit") < col("n_words"))
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    return filtered_df.select(cleaned_row.alias("row")).select("row.*")


def _build_shard(items: pa.Table, settings: OverlapSettings) -> _Shard:
    words = split_words(
        pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC_CLASSES
    )
    vocabulary, word_ids = words.distinct()
    coverage_lengths = np.ceil(np.round(settings.coverage * words.counts, 9)).astype(
        int
    )
    automaton = build_automaton(
        arrays.to_list_array(word_ids, words.counts).to_pylist(),
        np.clip(coverage_lengths, 1, settings.window).tolist(),
    )
    return _Shard(vocabulary, items["item_id"].to_pylist(), automaton)


def _iter_shard_groups(
    benchmark: DataFrame, settings: OverlapSettings
) -> Iterator[list[_Shard]]:
    """Yield at least one group of shards. Only a single-shard group may exceed `pass_bytes`."""
    items = benchmark.select(col("item_id").cast("string"), sanitized_text())
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_expr = pmod(
        xxhash64("item_id", "text"), lit(total_bytes // settings.shard_bytes + 1)
    )

    def build_serialized_shard(group: pa.Table) -> pa.Table:
        payload = cloudpickle.dumps(_build_shard(group, settings))
        return pa.table(
            {"shard": group["shard"][:1], "bytes": [len(payload)], "built": [payload]}
        )

    items_by_shard = items.distinct().withColumn("shard", shard_expr).groupBy("shard")
    shards_df = items_by_shard.applyInArrow(
        build_serialized_shard, "shard long, bytes long, built binary"
    )
    shards_df = materialize(shards_df, "automata")

    groups = [[]]
    remaining_bytes = settings.pass_bytes
    for shard_id, size in sorted(shards_df.select("shard", "bytes").collect()):
        if groups[-1] and size > remaining_bytes:
            groups.append([])
            remaining_bytes = settings.pass_bytes
        groups[-1].append(shard_id)
        remaining_bytes -= size
    for group in groups:
        yield [
            pickle.loads(row.built)
            for row in shards_df.filter(col("shard").isin(group)).collect()
        ]


def _scan(df: DataFrame, shards: list[_Shard], marker: str) -> DataFrame:
    """Match documents against `shards` and merge the results with the matches already in `df`."""
    broadcast_shards = broadcast_model(
        df.sparkSession, [shard for shard in shards if len(shard.vocabulary)]
    )

    def kernel(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC_CLASSES)
        word_offsets = arrays.lengths_to_offsets(words.counts)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        span_offsets = np.repeat(word_offsets[:-1], spans.value_lengths().to_numpy())
        hit_mask = np.zeros(len(text_indices), bool)
        hit_mask[arrays.concat_ranges(starts + span_offsets, ends - starts)] = True

        for shard in broadcast_shards.value:
            positions, windows = _find_windows(shard, words, text_indices)
            widths = shard.automaton.widths[windows]
            hit_mask[arrays.concat_ranges(positions - widths + 1, widths)] = True
            for text_idx, item_idx in shard.automaton.items_of(
                text_indices[positions], windows
            ):
                matched_ids[text_idx].add(shard.item_ids[item_idx])

        spans = [[] for _ in matched_ids]
        for start, length in zip(*_runs_within_texts(hit_mask, text_indices)):
            start, text_idx = (
                start - word_offsets[text_indices[start]],
                text_indices[start],
            )
            spans[text_idx].append((start, start + length))
        return {
            "n_words": words.counts,
            "n_hit": arrays.segment_sums(hit_mask, words.counts),
            "spans": spans,
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
            "clean_text": _replace_spans(texts, words, spans, marker),
        }

    return with_kernel_columns(
        df, kernel, _CONTAMINATION_SCHEMA, col("spans"), col("item_ids")
    )


def _runs_within_texts(
    mask: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = arrays.find_runs(np.where(mask, text_indices, NONE))
    return starts[mask[starts]], lengths[mask[starts]]


def _find_windows(shard: _Shard, words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return a two-row array: word positions where a window ends, and the longest one at each."""
    automaton = shard.automaton
    word_ids = pc.index_in(words.values, shard.vocabulary).fill_null(NONE).to_numpy()
    # Out-of-vocabulary words reset the automaton, so the runs between them are independent.
    starts, lengths = _runs_within_texts(word_ids != NONE, text_indices)
    lane_counts = np.where(
        lengths >= automaton.widths.min(), -(-lengths // LANE_WORDS), 0
    )
    run_starts = np.repeat(starts, lane_counts)
    run_ends = np.repeat(starts + lengths, lane_counts)
    chunk_starts = (
        run_starts
        + arrays.concat_ranges(np.zeros_like(lane_counts), lane_counts) * LANE_WORDS
    )
    lane_starts = np.maximum(chunk_starts - automaton.widths.max() + 1, run_starts)
    lane_ends = np.minimum(chunk_starts + LANE_WORDS, run_ends)

    matches = [np.zeros((2, 0), np.int64)]
    for positions, states, match_lengths in automaton.longest_matches(
        word_ids, lane_starts, lane_ends
    ):
        windows = automaton.longest_windows(states, match_lengths)
        matches.append(np.stack([positions, windows])[:, windows != NONE])
    return np.concatenate(matches, axis=1)


def _replace_spans(
    texts: pa.Array, words: Words, spans: list[list], marker: str
) -> list[str | None]:
    """Replace each text's word spans with `marker`, returning None for texts without spans."""
    cleaned = [None] * len(texts)
    word_offsets = arrays.lengths_to_offsets(words.counts)
    for text_idx, text_spans in enumerate(spans):
        if text_spans:
            span_starts, span_ends = np.array(text_spans).T + word_offsets[text_idx]
            data, byte_offset = (
                texts[text_idx].as_buffer().to_pybytes(),
                words.text_offsets[text_idx],
            )
            clean_starts = [0, *(words.ends[span_ends - 1] - byte_offset)]
            clean_ends = [*(words.starts[span_starts] - byte_offset), len(data)]
            cleaned[text_idx] = marker.join(
                data[a:b].decode() for a, b in zip(clean_starts, clean_ends)
            )
    return cleaned
