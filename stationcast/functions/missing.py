"""Missing value handling.

Sources represent missing values as null or NaN. Spark includes NaN in counts, propagates it through
sums and sorts it above every number, so readers normalize it to null and downstream code only has
to handle nulls.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN in `value` with null."""
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column of `df`."""
    float_cols = {
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    }
    return df.selectExpr(
        [
            f"nanvl(`{c}`, NULL) AS `{c}`" if c in float_cols else f"`{c}`"
            for c in df.columns
        ]
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def nulls_last_key(value: Column | str) -> Column:
    """Return a nulls-last sort key for struct fields, where `asc_nulls_last` does not apply."""
    return coalesce(value, lit(math.nan))
