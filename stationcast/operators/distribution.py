"""Exact quantiles, box plot statistics and kernel density estimates for groups of any size.

Spark's exact `percentile` holds a whole group in one task. This module first computes value
counts, which reduces quantised sensor data to a few hundred rows per group, and then bins them
into narrow buckets by value. Group-level statistics are computed from one row per bucket and
joined back with the bucket in the join key, which avoids skew even when all values are distinct.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from stationcast.functions.statistics import RELATIVE_TOLERANCE
from stationcast.sources.scratch import materialize

_BUCKETS_PER_UNIT = 1024
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whether a bucket contains the floor or ceiling of a fractional rank.
_BUCKET_CONTAINS_RANK = "{0} > first_rank - 1 AND {0} < first_rank + size"


def count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (`n`) of each `value` of `column` per group.

    The functions below take these counts as input and skip null values and null keys. They read
    the counts more than once, so the result is materialized to shared storage.
    """
    counts_df = df.groupBy(*keys, col(column).alias("value")).agg(count("*").alias("n"))
    return materialize(counts_df, "value-counts")


def _assign_buckets(counts_df: DataFrame) -> DataFrame:
    bucket_expr = f"floor(value * {_BUCKETS_PER_UNIT}) AS bucket"
    return counts_df.filter("value IS NOT NULL").selectExpr("*", bucket_expr)


def _join_bucket_counts(
    buckets_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join value counts to their buckets, using a sort-merge join because both sides are large."""
    return _assign_buckets(counts_df).join(buckets_df.hint("merge"), [*keys, "bucket"])


def _compute_bucket_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per bucket with its statistics and the group-level `readings` and `mean`."""
    group_window = Window.partitionBy(*keys)
    n, size = col("n"), F.sum("n")
    offset = col("value") - col("bucket") / _BUCKETS_PER_UNIT
    return (
        _assign_buckets(counts_df)
        .groupBy(*keys, "bucket")
        .agg(
            size.alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.sum(n * col("value")) / size).alias("centre"),
            (F.sum(n * offset * offset) - F.sum(n * offset) ** 2 / size).alias(
                "scatter"
            ),
        )
        .withColumn("readings", F.sum("size").over(group_window))
        .withColumn(
            "mean",
            F.sum(col("size") * col("centre")).over(group_window) / col("readings"),
        )
    )


def compute_exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `readings`, `mean` and the named quantiles per group, interpolated at p * (n - 1).

    Values are ranked only within the few buckets that contain a target rank.
    """
    positions = {name: f"((readings - 1) * {p}D)" for name, p in probabilities.items()}

    def interpolate_quantile(position: str) -> Column:
        lower, upper = (
            f"max(if({round_fn}{position} BETWEEN first_rank AND first_rank + n - 1, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")

    bucket_window = Window.partitionBy(*keys).orderBy("bucket")
    target_buckets_df = (
        _compute_bucket_stats(counts_df, keys)
        .withColumn("first_rank", F.sum("size").over(bucket_window) - col("size"))
        .filter(
            " OR ".join(
                _BUCKET_CONTAINS_RANK.format(position)
                for position in positions.values()
            )
        )
        .select(*keys, "bucket", "first_rank", "readings", "mean")
    )
    value_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    cumulative_count = F.sum("n").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _join_bucket_counts(target_buckets_df, counts_df, keys)
        .withColumn("first_rank", col("first_rank") + cumulative_count - col("n"))
        .groupBy(*keys)
        .agg(
            F.max("readings").alias("readings"),
            F.max("mean").alias("mean"),
            *[
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def compute_box_plot_stats(
    counts_df: DataFrame, keys: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute each group's quartiles, whiskers (within `iqr_factor` * IQR) and outlier count."""
    quartiles_df = compute_exact_quantiles(counts_df, keys, QUARTILES)
    buckets_df = (
        _assign_buckets(counts_df)
        .select(*keys, "bucket")
        .distinct()
        .join(quartiles_df, list(keys))
    )
    margin = (col("q3") - col("q1")) * iqr_factor + RELATIVE_TOLERANCE
    value = col("value")
    is_inlier = value.between(col("q1") - margin, col("q3") + margin)
    return (
        _join_bucket_counts(buckets_df, counts_df, keys)
        .groupBy(*keys, "readings", *QUARTILES)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("outliers"),
        )
    )


def _build_kernels(
    counts_df: DataFrame, keys: Sequence[str], merge_within: float
) -> DataFrame:
    """Return each kernel's `value` and weight `n`, with its group's size, bandwidth and bounds."""
    group_window = Window.partitionBy(*keys)
    sum_of_squares = col("scatter") + col("size") * (col("centre") - col("mean")) ** 2
    variance = try_divide(F.sum(sum_of_squares).over(group_window), col("readings") - 1)
    group_stats = {
        "readings": col("readings"),
        "bandwidth": sqrt(variance) * col("readings") ** -0.2,
        "lowest": F.min("low").over(group_window),
        "highest": F.max("high").over(group_window),
    }
    non_constant_df = (
        _compute_bucket_stats(counts_df, keys)
        .withColumns(group_stats)
        .filter("highest > lowest")
    )
    buckets_df = materialize(non_constant_df, "buckets")
    is_narrow = col("high") - col("low") <= col("bandwidth") * merge_within
    merged_df = buckets_df.filter(is_narrow).selectExpr(
        *keys, *group_stats, "centre AS value", "size AS n"
    )
    wide_buckets_df = buckets_df.filter(~is_narrow)
    if wide_buckets_df.isEmpty():
        return merged_df
    return merged_df.union(
        _join_bucket_counts(wide_buckets_df, counts_df, keys).select(merged_df.columns)
    )


def estimate_kernel_density(
    counts_df: DataFrame,
    keys: Sequence[str],
    grid_size: int = 100,
    cut: float = 2.0,
    merge_within: float = 0.0,
) -> DataFrame:
    """Estimate the Gaussian kernel `density` of each group with at least two distinct values.

    The `bandwidth` follows Scott's rule, and the grid (`grid_no`, `point`) extends `cut`
    bandwidths past the minimum and maximum. A bucket whose values span at most `merge_within`
    bandwidths is merged into one weighted kernel at their mean; with 0 the density is exact. The
    counts are read a second time only if some bucket is wider than that.
    """
    reading_count = col("readings")
    bandwidth = col("bandwidth")
    grid_width = col("highest") - col("lowest") + bandwidth * (2 * cut)
    point = (
        col("lowest") - bandwidth * cut + grid_width * col("grid_no") / (grid_size - 1)
    )
    distance = (point - col("value")) / bandwidth
    return (
        _build_kernels(counts_df, keys, merge_within)
        .withColumn("grid_no", explode(sequence(lit(0), lit(grid_size - 1))))
        .groupBy(*keys, "grid_no")
        .agg(
            F.max(reading_count).alias("readings"),
            F.max(bandwidth).alias("bandwidth"),
            F.max(point).alias("point"),
            F.sum(col("n") * exp(distance * distance * -0.5)).alias("weight"),
        )
        .withColumn(
            "density",
            col("weight") / (reading_count * bandwidth * math.sqrt(2 * math.pi)),
        )
        .drop("weight")
    )
