"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        # Load tables rather than views: Parquet statistics omit NaN, and DuckDB would rely on them.
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create(path.stem)
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [c for c in table.columns if not pa.types.is_floating(c.type)]
    float_cols = [c for c in table.columns if pa.types.is_floating(c.type)]
    rounded_cols = [pc.round(pc.multiply(c, 2**20)) for c in float_cols]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Float tolerance is 1e-9; NaN is never equal."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-9, 1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def values(df: DataFrame, column: str, order_by: str = "date") -> list:
    """Collect one column into a list, sorted by `order_by`."""
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
