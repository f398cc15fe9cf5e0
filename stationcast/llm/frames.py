"""DataFrame utilities that keep resource usage bounded under key skew."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from stationcast.sources.scratch import materialize

MAX_BROADCAST_IDS = 2_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Call `materialize` on `df` and have Spark delete its shuffle files afterwards.

    The files are never read again, but would accumulate on executor disks across steps until the
    next garbage collection. An existing session value for `SHUFFLE_CLEANUP_CONF` is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, label)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, label)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small `df`, raising ValueError rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows} {description}")
    return rows


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise joins use a shuffle.

    `ids_df` should be materialised and have fixed-width rows.
    """
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def uniform(*columns: Column) -> Column:
    """Hash `columns` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def prefix_scan(
    df: DataFrame,
    key_col: str,
    order_col: str,
    bucket_width: float,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows with the same non-null `key_col`.

    `sums` and `maxima` map output columns to non-negative input columns; the first row of each key
    gets 0. Rows are scanned within `order_col` buckets of size `bucket_width`, and only the bucket
    totals are scanned per key, so no single task has to process all the rows of a skewed key.
    """
    scans = {name: (F.sum, operator.add, column) for name, column in sums.items()}
    scans |= {
        name: (F.max, greatest, column) for name, column in (maxima or {}).items()
    }

    def aggregate_preceding(expr: Column, window: WindowSpec) -> Column:
        return coalesce(
            expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    bucketed_df = df.withColumn("stretch", floor(col(order_col) / bucket_width))
    totals_df = bucketed_df.groupBy(key_col, "stretch").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, _, column) in scans.items())
    )
    key_window = Window.partitionBy(key_col).orderBy("stretch")
    offsets_df = totals_df.withColumns(
        {
            name: aggregate_preceding(agg_fn(name), key_window)
            for name, (agg_fn, _, _) in scans.items()
        }
    )
    bucket_window = Window.partitionBy(key_col, "stretch").orderBy(order_col)
    scan_exprs = {
        name: combine_fn(col(name), aggregate_preceding(agg_fn(column), bucket_window))
        for name, (agg_fn, combine_fn, column) in scans.items()
    }
    return (
        bucketed_df.join(offsets_df, [key_col, "stretch"])
        .withColumns(scan_exprs)
        .drop("stretch")
    )


def unpack_struct(df: DataFrame, struct_col: str, result_cols: list[str]) -> DataFrame:
    """Select the fields of `struct_col` plus `result_cols`, which replace same-named fields."""
    fields = df.schema[struct_col].dataType.names
    original_cols = [
        col(struct_col)[name].alias(name)
        for name in fields
        if name.lower() not in result_cols
    ]
    return df.select(*original_cols, *result_cols)


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive `struct_expr` as columns.

    It is evaluated in a generator because Spark would inline a projection into every later filter.
    """
    temp_col = unique_column_name(df, "fields")
    exploded_df = df.select("*", explode(array(struct_expr)).alias(temp_col))
    return exploded_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
