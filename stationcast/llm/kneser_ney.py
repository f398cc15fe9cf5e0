"""Interpolated Kneser-Ney character models, counted in Spark and stored as sorted hash arrays."""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    right,
    sequence,
    substring,
    when,
)

from stationcast.llm import arrays
from stationcast.llm.batches import map_text_batches, iter_slices, sanitized_text
from stationcast.sources.scratch import materialize

SPACE = ord(" ")
# Unigrams back off to a uniform distribution over all code points.
CODE_POINTS = 0x110000


@dataclass(frozen=True)
class NormalisedTexts:
    """Texts reduced to lowercase letters and single spaces, with one n-gram per symbol."""

    symbols: np.ndarray
    gram_starts: np.ndarray
    gram_counts: np.ndarray


def normalise_texts(texts: pa.Array, order: int) -> NormalisedTexts:
    """Normalise `texts` for models of the given `order`. Texts without letters have no n-grams."""
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{text} " for text in texts.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + order

    char_counts = np.bincount(code_points)
    symbol_map = np.full(len(char_counts), SPACE, np.int32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            symbol_map[code_point] = ord(chr(code_point).lower()[0])
    symbols = symbol_map.take(code_points)

    text_starts = arrays.lengths_to_offsets(lengths)[:-1]
    is_predicted = symbols != SPACE
    is_predicted[1:] |= symbols[:-1] != SPACE
    is_predicted &= np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points), text_starts), lengths
    )
    keep_mask = is_predicted.copy()
    keep_mask[
        arrays.concat_ranges(text_starts, np.full(len(text_starts), order - 1))
    ] = True
    gram_starts = np.flatnonzero(is_predicted[keep_mask]) - (order - 1)
    return NormalisedTexts(
        symbols[keep_mask], gram_starts, arrays.segment_sums(is_predicted, lengths)
    )


@dataclass(frozen=True)
class CharacterModel:
    """P(c | h) = discounted(hc) + backoff(h) * P(c | h without its first symbol).

    `grams` and `contexts` hold the sorted hashes for all n-gram orders. A missing n-gram has a
    discounted probability of 0, and a missing context has a backoff weight of 1. `symbols` is the
    size of the training alphabet.
    """

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    symbols: int


def _lookup_or_default(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
):
    found, indices = arrays.find_sorted(keys, queries)
    result = np.full(len(queries), default)
    result[found] = values[indices]
    return result


def _distinct_grams(symbols: np.ndarray, starts: np.ndarray, width: int) -> tuple:
    """Return the sorted distinct n-gram hashes, one start offset for each, and inverse indices."""
    hashes, inverse = arrays.factorize(arrays.window_hashes(symbols, starts, width))
    distinct_starts = np.empty(len(hashes), np.int64)
    distinct_starts[inverse] = starts
    return hashes, distinct_starts, inverse


def cross_entropies(
    texts: NormalisedTexts, models: Sequence[CharacterModel], order: int
) -> np.ndarray:
    """Return a (texts, models) array of cross-entropies in bits per symbol, 0 for empty texts.

    Each distinct n-gram is looked up once per model, regardless of how often it occurs.
    """
    levels, starts = [], texts.gram_starts
    for width in range(order, 0, -1):
        grams, distinct_starts, inverse = _distinct_grams(texts.symbols, starts, width)
        contexts, _, context_inverse = _distinct_grams(
            texts.symbols, distinct_starts, width - 1
        )
        levels.insert(0, (grams, contexts, context_inverse, inverse))
        starts = distinct_starts + 1

    bits = np.zeros((len(texts.gram_counts), len(models)))
    for model_idx, model in enumerate(models):
        probs = np.array([1 / CODE_POINTS])
        prev_inverse = 0
        for grams, contexts, context_inverse, inverse in levels:
            discounted = _lookup_or_default(model.grams, model.discounted, grams, 0.0)
            backoff = _lookup_or_default(model.contexts, model.backoff, contexts, 1.0)
            probs = discounted + backoff[context_inverse] * probs[prev_inverse]
            prev_inverse = inverse
        surprisal = -np.log2(probs)
        bits[:, model_idx] = arrays.segment_sums(
            surprisal.take(prev_inverse), texts.gram_counts
        )
    return bits / np.maximum(texts.gram_counts, 1)[:, None]


def fit_character_models(
    samples: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit a model for each `lang` in `samples` whose texts contain a letter, sorted by language.

    The models hold at most `max_grams` n-grams in total. A model that exceeds its share prunes its
    rarest n-grams and moves their probability mass to lower orders, so it stays normalised.
    """
    counts = materialize(
        _adjusted_counts(_count_grams(samples, order), order), "gram-counts"
    )
    histogram_rows = (
        counts.groupBy("lang", length("gram").alias("width"), "n").count().collect()
    )
    histograms: dict[str, Counter] = {}
    for lang, width, n, gram_count in sorted(histogram_rows):
        histograms.setdefault(lang, Counter())[width, n] = gram_count
    if not histograms:
        return {}

    thresholds = [
        _pruning_threshold(histogram, max_grams // len(histograms))
        for histogram in histograms.values()
    ]
    threshold = map_from_arrays(lit(list(histograms)), lit(thresholds))[col("lang")]
    retained_counts = counts.filter(col("n") > threshold).toArrow()
    return {
        lang: _build_character_model(
            retained_counts.filter(pc.field("lang") == lang).sort_by("gram"),
            histogram,
            order,
        )
        for lang, histogram in histograms.items()
    }


def _count_grams(samples: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in iter_slices(texts):
                    normalised = normalise_texts(texts[rows], order)
                    _, distinct_starts, inverse = _distinct_grams(
                        normalised.symbols, normalised.gram_starts, order
                    )
                    gram_symbols = normalised.symbols[
                        distinct_starts[:, None] + np.arange(order)
                    ]
                    grams = pa.array(
                        gram_symbols.view(f"<U{order}").ravel().tolist(), pa.string()
                    )
                    columns = [pa.repeat(lang, len(grams)), grams, np.bincount(inverse)]
                    yield pa.record_batch(columns, names=["lang", "gram", "n"])

    texts = samples.select("lang", sanitized_text())
    partial_counts = map_text_batches(
        texts, count_partition, "lang string, gram string, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return the adjusted count `n` for n-grams of every order, with the `total` per context.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    """
    width = col("width")
    suffixes = raw_counts.withColumn(
        "width", explode(sequence(lit(1), lit(order)))
    ).select(
        "lang",
        right("gram", width).alias("gram"),
        when(width == order, col("n")).alias("n"),
        when(width < order, substring("gram", order - width, 1)).alias("preceding"),
    )
    adjusted = suffixes.groupBy("lang", "gram").agg(
        coalesce(F.sum("n"), count_distinct("preceding")).alias("n")
    )
    context_window = Window.partitionBy("lang", left("gram", length("gram") - 1))
    return adjusted.withColumn("total", F.sum("n").over(context_window))


def _pruning_threshold(histogram: Counter, gram_budget: int) -> int:
    """Return the smallest count that at most `gram_budget` n-grams exceed."""
    for (_, n), gram_count in sorted(histogram.items(), key=lambda entry: -entry[0][1]):
        gram_budget -= gram_count
        if gram_budget < 0:
            return n
    return 0


def _build_character_model(
    counts: pa.Table, histogram: Counter, order: int
) -> CharacterModel:
    levels = []
    for width in range(1, order + 1):
        level = counts.filter(pc.equal(pc.utf8_length(counts["gram"]), width))
        symbols = np.frombuffer(
            "".join(level["gram"].to_pylist()).encode("utf-32-le"), np.int32
        )
        starts = np.arange(level.num_rows) * width
        n1 = histogram[width, 1] + 1
        n2 = histogram[width, 2] + 1
        discount = n1 / (n1 + 2 * n2)
        levels.append(
            (
                arrays.window_hashes(symbols, starts, width),
                arrays.window_hashes(symbols, starts, width - 1),
                (level["n"].to_numpy() - discount) / level["total"].to_numpy(),
            )
        )
    grams, contexts, discounted = map(np.concatenate, zip(*levels))
    contexts, inverse = arrays.factorize(contexts)
    backoff = 1 - np.bincount(inverse, discounted)
    sort_indices = np.argsort(grams)
    alphabet_size = sum(
        gram_count for (width, _), gram_count in histogram.items() if width == 1
    )
    return CharacterModel(
        grams[sort_indices], discounted[sort_indices], contexts, backoff, alphabet_size
    )
