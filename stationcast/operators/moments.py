"""Vectorized means and covariances for many column pairs within a partition.

One matrix product covers all pairs, whereas Spark would update hundreds of aggregates per row.
Missing values are excluded pairwise: each pair uses the rows where both columns are present.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# First axis of a moments array: pair count, means, and centred sums of squares and products.
MOMENT_COLUMNS = ("pairs", "mean_x", "mean_y", "xx", "yy", "xy")


def cast_to_doubles(columns: Sequence[str]) -> list[str]:
    """Return SQL casts for the value columns that `iter_series_chunks` expects after the keys."""
    return [f"double({name}) AS value_{index}" for index, name in enumerate(columns)]


def iter_series_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict[str, pa.Array], Iterator[np.ndarray]]]:
    """Yield single-row key columns and per-batch value arrays for each series in sorted `batches`.

    Null values become NaN.
    """

    def iter_chunks() -> Iterator[tuple[dict[str, pa.Array], np.ndarray]]:
        for batch in batches:
            columns = batch.drop_columns(list(keys)).columns
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            run_ends = np.unique(
                np.concatenate([pc.run_end_encode(batch[k]).run_ends for k in keys])
            )
            for start, end in pairwise([0, *run_ends]):
                yield {key: batch[key].slice(start, 1) for key in keys}, values[
                    start:end
                ]

    for series_key, group in groupby(iter_chunks(), itemgetter(0)):
        yield series_key, map(itemgetter(1), group)


def compute_shifted_powers(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return powers 0 to 2 of the shifted values, and the origin subtracted from each column.

    Powers are indexed by (row, power, column) and are 0 for missing values. Shifting by the
    column's first non-missing value keeps sums small and makes a constant column exactly 0.
    """
    is_present = ~np.isnan(rows)
    origin = np.nan_to_num(rows[is_present.argmax(axis=0), np.arange(rows.shape[1])])
    shifted = np.where(is_present, rows - origin, 0.0)
    return np.stack([is_present, shifted, shifted * shifted], axis=1), origin


def compute_central_moments(
    sums: np.ndarray, origin_x: np.ndarray, origin_y: np.ndarray
) -> np.ndarray:
    """Compute moments from summed products of the output of `compute_shifted_powers`.

    `sums` is indexed first by the power of y, then by the power of x.
    """
    (count, x, xx), (y, xy, _), (yy, _, _) = sums
    mean_x = x / np.maximum(count, 1)
    mean_y = y / np.maximum(count, 1)
    raw = np.stack([xx, yy])
    centred = np.stack([xx - x * mean_x, yy - y * mean_y])
    squares = np.where(centred > raw * 1e-12, centred, 0.0)
    return np.stack(
        [count, mean_x + origin_x, mean_y + origin_y, *squares, xy - x * mean_y]
    )


def pool(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of pairs (Chan, Golub and LeVeque, 1979)."""
    weight_b = b[0] / np.maximum(a[0] + b[0], 1)
    dx, dy = delta = b[1:3] - a[1:3]
    correction = np.stack([dx * dx, dy * dy, dx * dy]) * a[0] * weight_b
    return np.concatenate(
        [a[:1] + b[:1], a[1:3] + delta * weight_b, a[3:] + b[3:] + correction]
    )


def explode_moments(
    df: DataFrame, labels: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Explode flattened `moments` into one row per pair, labelled by SQL structs in `labels`."""
    fields = [
        f"moments[cell + {i * len(labels)}] AS {name}"
        for i, name in enumerate(MOMENT_COLUMNS)
    ]
    return (
        df.selectExpr("*", f"posexplode(array({', '.join(labels)})) AS (cell, label)")
        .selectExpr(*keys, "label", *fields)
        .selectExpr(
            *keys,
            "label.*",
            "bigint(pairs) AS pairs",
            "mean_x",
            "mean_y",
            "try_divide(xx, pairs) AS var_x",
            "try_divide(yy, pairs) AS var_y",
            "try_divide(xy, pairs) AS cov",
        )
    )
