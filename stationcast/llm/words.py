"""Word tokenisation, as Spark expressions and over the raw bytes of Arrow arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

SPACED_WORD = r"[^\x20\x09-\x0D]+"


def spaced_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(SPACED_WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in `text`, as split by `spaced_words`."""
    return size(spaced_words(text)).cast("long")


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0 for a separator."""
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


SPACED_CLASSES = byte_classes(SPACED_WORD.encode())
ALPHANUMERIC_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
WORD_AND_PUNCTUATION_CLASSES = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[\x21-\x7E]")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with byte offsets into the concatenated texts."""

    data: bytes
    text_offsets: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: pa.LargeBinaryArray

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )
        return hashes.view(np.int64).take(indices)


def split_words(texts: pa.Array, classes: bytes) -> Words:
    """Split each text into maximal runs of bytes of the same class. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    offsets = offsets - offsets[0]

    class_ids = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    word_indices = np.flatnonzero(class_ids.take(boundaries[:-1]))
    starts = boundaries.take(word_indices)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        data,
        offsets,
        counts,
        starts,
        boundaries.take(word_indices + 1),
        runs.take(word_indices),
    )
