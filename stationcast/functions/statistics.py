"""Statistical column expressions that handle constant and missing values safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    struct,
    when,
)

# Smaller differences are floating-point noise, below the resolution of any weather sensor.
RELATIVE_TOLERANCE = 1e-9


def _has_variance(variance_col: str, mean_col: str) -> Column:
    return sqrt(variance_col) > RELATIVE_TOLERANCE * greatest(F.abs(mean_col), lit(1.0))


def pearson() -> Column:
    """Compute Pearson's `r` from the columns `mean_x`, `mean_y`, `var_x`, `var_y` and `cov`.

    Returns null if either variable is constant, a case where Spark's `corr` fails in ANSI mode.
    """
    r = clamp(expr("cov / sqrt(var_x * var_y)"), -1.0, 1.0)
    return when(
        _has_variance("var_x", "mean_x") & _has_variance("var_y", "mean_y"), r
    ).alias("r")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def argmax_label(label: str, value: str) -> Column:
    """Return an aggregate for the `label` with the largest `value`; the smallest label wins ties."""
    sort_key = struct((-col(value)).alias("rank"), col(label).alias("label"))
    return F.min(when(col(value).isNotNull(), sort_key))["label"]


def mean_absolute_error(actual_col: str, predicted_col: str) -> Column:
    """Return an aggregate for the mean absolute error between two columns."""
    return avg(F.abs(col(predicted_col) - col(actual_col)))


def error_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return the `mae` and `rmse` aggregates for a forecast."""
    error = col(predicted_col) - col(actual_col)
    return [
        mean_absolute_error(actual_col, predicted_col).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def round_tenth(value: Column) -> Column:
    """Round `value` to one decimal place, half to even. Adding zero avoids -0.0 in exports."""
    return rint(value * 10) / 10 + 0.0
