"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

The model is trained on the whole corpus by iterative parameter mixing (McDonald et al., 2010):
each pass trains one copy of the network per shard, and Spark averages the weight updates. Shards
and masks are derived from the data and updates are summed as integers, so the model is
independent of partitioning and task retries.

Every token in the corpus has its own probability. The network predicts frequent tokens directly.
Rare tokens are hashed into classes: the network predicts the class, and uses the class embedding
when the token appears as context. The probability of a token within its class (Brown et al., 1992)
comes from a count table that is never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    left,
    length,
    lit,
    log,
    pmod,
    rint,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from stationcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from stationcast.llm.batches import (
    SLICE_BYTES,
    with_kernel_columns,
    map_text_batches,
    broadcast_model,
    iter_slices,
    sanitized_text,
)
from stationcast.llm.frames import materialize_with_cleanup, unique_column_name
from stationcast.llm.window_network import PADDING_ID, WindowNetwork, build_huffman_tree
from stationcast.llm.words import (
    SPACED_CLASSES,
    WORD_AND_PUNCTUATION_CLASSES,
    Words,
    split_words,
)

FIRST_WORD_ID = 1
# Longer tokens are treated as rare regardless of frequency, so they are never broadcast.
MAX_WORD_BYTES = 64
# Per-class pseudocount for out-of-vocabulary tokens; smaller than a single occurrence.
UNSEEN_PSEUDOCOUNT = 0.5
# Log counts are quantised to this step so that their sum is order-independent.
LOG_RESOLUTION = 2.0**-26
# Weight updates are quantised to this step, shuffled in blocks and summed FAN_IN at a time.
RESOLUTION = 2.0**-14
WEIGHTS_PER_BLOCK = 8192
FAN_IN = 256

_BASE_SCORE_TYPE = "struct<tokens: long, words: long, rare: long, total: double>"
_UPDATE_SCHEMA = "part long, block long, change binary"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Tokens are split across `passes` so that each is masked once."""

    frequent_tokens: int = 30_000
    rare_classes: int = 2048
    radius: int = 2
    embedding_size: int = 12
    hidden_size: int = 24
    passes: int = 3
    shard_tokens: int = 2_000_000
    batch_size: int = 256
    learning_rate: float = 0.2

    def __post_init__(self):
        if self.frequent_tokens + self.rare_classes + FIRST_WORD_ID > 1 << 16:
            raise ValueError("Frequent tokens and classes are stored in 16 bits")


@dataclass(frozen=True)
class Lexicon:
    """Token-to-ID mapping: one ID per `frequent` token, then `classes` hashed IDs for the rest."""

    frequent: pa.Array
    classes: int

    @property
    def first_class(self) -> int:
        return FIRST_WORD_ID + len(self.frequent)

    def class_of(self, tokens: pa.Array) -> np.ndarray:
        """Hash each rare token to its zero-based class index."""
        values = tokens.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
        )
        return (hashes % self.classes).astype(np.int64)

    def encode(
        self, texts: pa.Array, radius: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs with padding around each text, plus each text's offset and length."""
        words, vocab_indices, is_rare = self._split(texts)
        starts = lengths_to_offsets(words.counts + radius) + radius
        token_ids = np.full(starts[-1], PADDING_ID, np.uint16)
        positions = concat_ranges(starts[:-1], words.counts)
        token_ids[positions] = vocab_indices + FIRST_WORD_ID
        token_ids[positions[is_rare]] = (
            self.class_of(words.values.filter(is_rare)) + self.first_class
        )
        return token_ids, starts[:-1], words.counts

    def rare_tokens(self, texts: pa.Array) -> dict:
        """Return a `rare` column listing the rare tokens in each text."""
        words, _, is_rare = self._split(texts)
        tokens = words.values.filter(is_rare).cast(pa.binary())
        return {"rare": to_list_array(tokens, segment_sums(is_rare, words.counts))}

    def _split(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(texts, WORD_AND_PUNCTUATION_CLASSES)
        vocab_indices = (
            pc.index_in(words.values, self.frequent).fill_null(-1).to_numpy()
        )
        return words, vocab_indices, vocab_indices < 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: the network, rare token counts (`token`, `n`) and class totals."""

    lexicon: Lexicon
    network: WindowNetwork
    rare_counts: DataFrame
    class_counts: np.ndarray


def fit_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Build the vocabulary and train a masked language model on all of `docs`.

    Tokens are case-sensitive runs of letters and digits, or of ASCII punctuation. Null and empty
    texts are ignored, and duplicate rows count each time. Empty input produces a model that treats
    every token as unknown. Only frequent tokens, classes and weights are collected to the driver.
    """
    texts = docs.select("doc_id", sanitized_text())
    model, n_tokens = _init_model(texts, settings)
    n_shards = n_tokens // settings.shard_tokens + 1
    shards = materialize_with_cleanup(
        _build_shards(texts, model, n_shards), "token-shards"
    )
    for pass_index in range(settings.passes if n_tokens else 0):
        update = _tree_aggregate_updates(
            _compute_weight_updates(shards, model.network, pass_index, settings),
            n_shards,
        )
        weights = model.network.weights + np.float32(update * RESOLUTION / n_shards)
        model = replace(model, network=replace(model.network, weights=weights))
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, `n_unknown`, `log_likelihood`, `pseudo_perplexity` and `nats_per_word`.

    Each token in the full text is masked in turn, and `log_likelihood` is the sum of the natural
    log probabilities given the left and right context. A token is unknown only if it is absent from
    the training corpus. Perplexity is per token; prefer `nats_per_word` for ranking, because
    predictable punctuation cannot dilute it.

    Null and empty texts have no tokens, a log-likelihood of 0 and null for both ratios. A row's
    score depends only on its text, so identical texts get identical scores.
    """
    model_bc = broadcast_model(
        docs.sparkSession, (model.lexicon, model.network, model.class_counts)
    )
    join_key, base_col, gain_col = (
        unique_column_name(docs, name) for name in ("digest", "uncounted", "counted")
    )
    scored = with_kernel_columns(
        docs.withColumn(join_key, _text_digest()),
        lambda texts: {base_col: _compute_base_scores(texts, *model_bc.value)},
        f"{base_col} {_BASE_SCORE_TYPE}",
    )
    gains = _rare_token_gains(docs, model).toDF(join_key, gain_col)
    n_known, gain = (
        coalesce(col(gain_col)[name], lit(0)) for name in ("known", "gain")
    )
    n_tokens = col(base_col)["tokens"]
    log_likelihood = col(base_col)["total"] + gain * LOG_RESOLUTION
    scores = {
        "n_tokens": n_tokens,
        "n_unknown": col(base_col)["rare"] - n_known,
        "log_likelihood": log_likelihood,
        "pseudo_perplexity": when(n_tokens > 0, exp(-log_likelihood / n_tokens)),
        "nats_per_word": when(n_tokens > 0, -log_likelihood / col(base_col)["words"]),
    }
    return (
        scored.join(gains, join_key, "left")
        .withColumns(scores)
        .drop(join_key, base_col, gain_col)
    )


def _text_digest() -> Column:
    """Return a 128-bit text hash to use as a join key, since IDs may be null or duplicated."""
    return unhex(left(sha2(sanitized_text(), 256), lit(32)))


def _compute_base_scores(
    texts: pa.Array, lexicon: Lexicon, network: WindowNetwork, class_counts: np.ndarray
) -> pa.StructArray:
    """Compute each text's counts and log-likelihood, treating all rare tokens as unknown."""
    token_ids, starts, counts = lexicon.encode(texts, network.radius)
    positions = concat_ranges(starts, counts)
    in_class_log_probs = np.concatenate(
        [np.zeros(lexicon.first_class), np.log(UNSEEN_PSEUDOCOUNT / class_counts)]
    )
    fields = {
        "tokens": counts,
        "words": split_words(texts, SPACED_CLASSES).counts,
        "rare": segment_sums(token_ids[positions] >= lexicon.first_class, counts),
        "total": segment_sums(
            network.log_probabilities(token_ids, positions)
            + in_class_log_probs[token_ids[positions]],
            counts,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _rare_token_gains(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Count the `known` rare tokens and sum their log-likelihood `gain` for each text digest."""
    lexicon_bc = broadcast_model(docs.sparkSession, model.lexicon)
    texts = docs.select("text", _text_digest().alias("digest"))
    tokenised = with_kernel_columns(
        texts, lambda texts: lexicon_bc.value.rare_tokens(texts), "rare array<binary>"
    )
    tokens = (
        tokenised.drop("text")
        .distinct()
        .select("digest", explode("rare").alias("token"))
    )
    gain = rint(log(col("n") / UNSEEN_PSEUDOCOUNT) / LOG_RESOLUTION).cast("long")
    totals = struct(count("*").alias("known"), F.sum(gain).alias("gain"))
    gains = (
        tokens.join(model.rare_counts, "token")
        .groupBy("digest")
        .agg(totals.alias("counted"))
    )
    return materialize_with_cleanup(gains, "count-gains")


def _init_model(
    texts: DataFrame, settings: TrainingSettings
) -> tuple[MaskedModel, int]:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
                words = split_words(
                    batch["text"][row_slice], WORD_AND_PUNCTUATION_CLASSES
                )
                tokens, counts = words.values.value_counts().flatten()
                yield pa.record_batch({"token": tokens.cast(pa.binary()), "n": counts})

    token_counts = map_text_batches(
        texts.select("text"), count_tokens, "token binary, n long"
    )
    token_counts = materialize_with_cleanup(
        token_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    vocab_size, n_tokens = token_counts.agg(
        count("*"), coalesce(F.sum("n"), lit(0))
    ).first()
    frequent = (
        token_counts.filter(length("token") <= MAX_WORD_BYTES)
        .orderBy(desc("n"), "token")
        .limit(settings.frequent_tokens)
        .toArrow()
    )
    counts = frequent["n"].to_pylist()
    tokens = frequent["token"].combine_chunks()
    n_classes = min(settings.rare_classes, max(vocab_size - len(counts), 1))
    lexicon = Lexicon(tokens.cast(pa.large_binary()), n_classes)
    rare_counts = token_counts
    if counts:
        tied_past_cutoff = (col("n") == counts[-1]) & (
            col("token") > lit(tokens[-1].as_py())
        )
        is_too_long = length("token") > MAX_WORD_BYTES
        rare_counts = token_counts.filter(
            (col("n") < counts[-1]) | tied_past_cutoff | is_too_long
        )
    class_counts = _class_counts(rare_counts, lexicon)
    tree = build_huffman_tree([*counts, *class_counts.tolist()])
    dimensions = settings.radius, settings.embedding_size, settings.hidden_size
    network = WindowNetwork.untrained(tree, *dimensions)
    return MaskedModel(lexicon, network, rare_counts, class_counts), n_tokens


def _class_counts(rare_counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the token counts in each class, adding `UNSEEN_PSEUDOCOUNT` for unseen tokens."""
    lexicon_bc = broadcast_model(rare_counts.sparkSession, lexicon)

    @arrow_udf("long")
    def hash_to_class(tokens: pa.Array) -> pa.Array:
        return pa.array(lexicon_bc.value.class_of(tokens))

    totals = (
        rare_counts.groupBy(hash_to_class("token").alias("class"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full(lexicon.classes, UNSEEN_PSEUDOCOUNT)
    counts[totals["class"].to_numpy()] += totals["n"].to_numpy()
    return counts


def _build_shards(texts: DataFrame, model: MaskedModel, n_shards: int) -> DataFrame:
    """Hash-partition documents into shards, returning one row of concatenated token IDs each."""
    lexicon_bc = broadcast_model(texts.sparkSession, model.lexicon)
    radius = model.network.radius

    def encode_texts(texts: pa.Array) -> dict:
        token_ids, starts, counts = lexicon_bc.value.encode(texts, radius)
        return {
            "tokens": [
                token_ids[s : s + n + radius].tobytes() for s, n in zip(starts, counts)
            ]
        }

    def concat_tokens(docs: pa.Table) -> pa.Table:
        padding = np.full(radius, PADDING_ID, np.uint16).tobytes()
        token_bytes = b"".join([padding, *sorted(docs["tokens"].to_pylist())])
        return pa.table({"shard": docs["shard"][:1], "tokens": [token_bytes]})

    sharded = texts.withColumn("shard", pmod(xxhash64("doc_id", "text"), lit(n_shards)))
    encoded = with_kernel_columns(sharded, encode_texts, "tokens binary").select(
        "shard", "tokens"
    )
    return encoded.groupBy("shard").applyInArrow(
        concat_tokens, "shard long, tokens binary"
    )


def _compute_weight_updates(
    shards: DataFrame,
    network: WindowNetwork,
    pass_index: int,
    settings: TrainingSettings,
) -> DataFrame:
    """Run one training pass and sum the updates per task; `part` is one of the task's shard IDs."""
    network_bc = broadcast_model(shards.sparkSession, network)
    learning_rate = settings.learning_rate / (1 + pass_index)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_network, shard_id = network_bc.value, None
        total_update = np.zeros(len(base_network.weights), np.int64)
        for batch in batches:
            for shard_id, token_bytes in zip(
                batch["shard"].to_pylist(), batch["tokens"]
            ):
                token_ids = np.frombuffer(token_bytes.as_buffer(), np.uint16)
                shuffled = np.random.default_rng(shard_id).permutation(
                    np.flatnonzero(token_ids != PADDING_ID)
                )
                masked = shuffled[pass_index :: settings.passes]
                weights = base_network.trained(
                    token_ids, masked, settings.batch_size, learning_rate
                ).weights
                total_update += np.rint(
                    (weights - base_network.weights) / RESOLUTION
                ).astype(np.int64)
        if shard_id is not None:
            offsets = range(0, len(total_update), WEIGHTS_PER_BLOCK)
            updates = [
                total_update[offset : offset + WEIGHTS_PER_BLOCK].tobytes()
                for offset in offsets
            ]
            part_ids = [shard_id] * len(offsets)
            yield pa.record_batch(
                {"part": part_ids, "block": offsets, "change": updates}
            )

    return shards.mapInArrow(train_partition, _UPDATE_SCHEMA)


def _tree_aggregate_updates(updates: DataFrame, n_parts: int) -> np.ndarray:
    """Sum updates by tree aggregation, merging at most `FAN_IN` updates to a block at a time."""

    def sum_updates(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(update.as_buffer(), np.int64) for update in group["change"]
        )
        return group.select(["part", "block"])[:1].append_column(
            "change", [[total.tobytes()]]
        )

    while n_parts > 1:
        n_parts = -(-n_parts // FAN_IN)
        rekeyed = updates.withColumn("part", floor(col("part") / FAN_IN))
        updates = rekeyed.groupBy("part", "block").applyInArrow(
            sum_updates, _UPDATE_SCHEMA
        )
    blocks = updates.toArrow().sort_by("block")["change"]
    return np.frombuffer(b"".join(blocks.to_pylist()), np.int64)
