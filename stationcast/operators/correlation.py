"""Per-series correlations between measures recorded at the same time."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, try_divide

from stationcast.functions.statistics import pearson
from stationcast.operators.moments import (
    cast_to_doubles,
    compute_central_moments,
    explode_moments,
    pool,
    compute_shifted_powers,
    iter_series_chunks,
)
from stationcast.operators.selection import get_numeric_columns
from stationcast.operators.windows import STATION_KEY

# The axes of the heat map, in order.
MAIN_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "wind_speed_10m",
    "surface_pressure",
    "cloud_cover",
    "precipitation",
)


def _compute_pairwise_moments(rows: np.ndarray) -> np.ndarray:
    powers, origin = compute_shifted_powers(rows)
    sums = np.tensordot(powers, powers, axes=(0, 0)).transpose(2, 0, 1, 3)
    return compute_central_moments(sums, origin[:, None], origin)


def compute_correlations(
    readings: DataFrame,
    column_pairs: Sequence[tuple[str, str]],
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Compute Pearson's `r` and the sample size (`pairs`) per series and column pair (`x`, `y`).

    Readings are not shuffled. Each task computes partial moments for the series in its partition,
    and Spark merges them.
    """
    columns = list(dict.fromkeys(name for pair in column_pairs for name in pair))
    x_indices, y_indices = (
        [columns.index(name) for name in names] for names in zip(*column_pairs)
    )

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for series_key, chunks in iter_series_chunks(batches, keys):
            moments = reduce(pool, map(_compute_pairwise_moments, chunks))[
                :, x_indices, y_indices
            ]
            yield pa.record_batch(series_key | {"moments": [moments.ravel()]})

    partial_moments_df = (
        readings.selectExpr(*keys, *cast_to_doubles(columns))
        .sortWithinPartitions(*keys)
        .mapInArrow(
            compute_partial_moments,
            f"{readings.select(*keys).schema.toDDL()}, moments ARRAY<DOUBLE>",
        )
    )
    n = col("pairs")
    pair_window = Window.partitionBy(*keys, "x", "y")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    pooled_exprs = {
        "mean_x": "mean_x",
        "mean_y": "mean_y",
        "var_x": "var_x + shift_x * shift_x",
        "var_y": "var_y + shift_y * shift_y",
        "cov": "cov + shift_x * shift_y",
    }
    weighted_mean_template = "try_divide(sum(pairs * ({1})), sum(pairs)) AS {0}"
    return (
        explode_moments(
            partial_moments_df,
            [f"('{x}' AS x, '{y}' AS y)" for x, y in column_pairs],
            keys,
        )
        .withColumns(
            {
                "shift_x": subtract_pooled_mean(col("mean_x")),
                "shift_y": subtract_pooled_mean(col("mean_y")),
            }
        )
        .groupBy(*keys, "x", "y")
        .agg(
            F.sum(n).alias("pairs"),
            *[
                expr(weighted_mean_template.format(*item))
                for item in pooled_exprs.items()
            ],
        )
        .select(*keys, "x", "y", "pairs", pearson())
    )


def full_matrix(
    readings: DataFrame, columns: Sequence[str] = (), keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Correlate every ordered pair of `columns`, defaulting to all numeric non-key columns."""
    columns = columns or get_numeric_columns(readings, exclude=keys)
    return compute_correlations(readings, list(product(columns, repeat=2)), keys)


def _lower_triangle_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(x, y) for y, x in combinations(columns, 2)]


def correlate_lower_triangle(
    readings: DataFrame,
    columns: Sequence[str] = MAIN_MEASURES,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Correlate each unordered pair of `columns` once, with `x` after `y` in column order."""
    return compute_correlations(readings, _lower_triangle_pairs(columns), keys)


def extract_lower_triangle(
    matrix_df: DataFrame, columns: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Filter a precomputed correlation matrix to the pairs `correlate_lower_triangle` returns."""
    return matrix_df.filter(
        concat_ws(" ", "x", "y").isin(*map(" ".join, _lower_triangle_pairs(columns)))
    )
