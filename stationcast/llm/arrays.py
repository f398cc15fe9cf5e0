"""NumPy helpers for ragged arrays, sorted keys and 64-bit hashes."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and their indices in `keys`."""
    if not len(keys):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, indices[found]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and each value's index in them. Sorts only unique values."""
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return uniques[order], ranks.take(encoded.indices.to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def window_hashes(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the window of `width` symbols at each index in `starts`."""
    hashes = np.zeros(len(starts), np.int64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | 1):
        hashes += symbols[offset:].take(starts) * multiplier
    return hashes


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
