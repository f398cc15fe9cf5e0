"""Distinguish random strings from ordinary identifiers with two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    regexp_replace,
    sequence,
    substring,
)

from stationcast.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges

# The alphabet, by character class. A space marks start padding and out-of-alphabet characters.
CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Weights of the trigram, bigram, character-class and uniform distributions, in that order.
INTERPOLATION_WEIGHTS = (0.5, 0.25, 0.24, 0.01)

_CODES = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for the last character of each trigram."""

    log_ratios: np.ndarray

    def evidence(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio, in bits, of each string `data[start:end]`."""
        return segment_sums(
            self.evidence_by_character(data, starts, ends), ends - starts
        )

    def evidence_by_character(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each character's log-likelihood ratio, concatenated across all strings."""
        lengths = ends - starts
        chars = np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)].tobytes()
        offsets = lengths_to_offsets(lengths + 2)
        positions = concat_ranges(offsets[:-1] + 2, lengths)
        padded = np.zeros(offsets[-1], np.uint8)
        padded[positions] = np.frombuffer(chars.translate(_CODES), np.uint8)
        return self.log_ratios[
            padded[positions - 2], padded[positions - 1], padded[positions]
        ]


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both second-order Markov models on all `samples` (`value`, `is_random`).

    Rows with a null are ignored. Unless both labels are present, all log ratios are zero.
    The data collected to the driver is bounded by the cube of the alphabet size.
    """
    padded_value = concat(lit("  "), regexp_replace("value", "[^A-Za-z0-9_+/-]", " "))
    trigram_counts = (
        samples.filter(col("is_random").isNotNull() & (length("value") > 0))
        .select("is_random", padded_value.alias("spelled"))
        .withColumn("start", explode(sequence(lit(1), length("spelled") - 2)))
        .groupBy("is_random", substring("spelled", col("start"), 3).alias("trigram"))
        .count()
        .toArrow()
    )
    trigrams = "".join(trigram_counts["trigram"].to_pylist()).encode().translate(_CODES)
    labels = trigram_counts["is_random"].to_numpy().astype(int)
    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    counts[labels, *np.frombuffer(trigrams, np.uint8).reshape(-1, 3).T] = (
        trigram_counts["count"]
    )
    if not all(label_counts.any() for label_counts in counts):
        return RandomnessModel(np.zeros(counts.shape[1:], np.float32))
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    return RandomnessModel(np.log2(random_probs / ordinary_probs).astype(np.float32))


def _transition_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b) from trigram counts, smoothing rare contexts toward lower orders."""

    def smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (counts + prior) / (counts.sum(axis=-1, keepdims=True) + 1)

    classes = np.repeat(
        np.arange(len(CHARACTER_CLASSES)),
        [len(members) for members in CHARACTER_CLASSES],
    )
    same_class = (classes[:, None] == classes).astype(float)
    bigrams = trigrams.sum(axis=0)
    uniform = np.full(len(ALPHABET), 1 / len(ALPHABET))
    class_probs = smooth(
        same_class @ bigrams @ (same_class / same_class.sum(axis=0)), uniform
    )
    bigram_probs = smooth(bigrams, class_probs)
    trigram_probs = smooth(trigrams, bigram_probs)
    return sum(
        weight * probs
        for weight, probs in zip(
            INTERPOLATION_WEIGHTS, (trigram_probs, bigram_probs, class_probs, uniform)
        )
    )
