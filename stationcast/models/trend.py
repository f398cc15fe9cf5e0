"""Linear trend plus one yearly harmonic, fitted by least squares using only aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    date_add,
    expr,
    hypot,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
)

from stationcast.functions.calendar import DAYS_PER_YEAR, encode_cyclical

_TERMS = ("years", "cycle_sin", "cycle_cos")


def _regression_terms(day: Column) -> dict[str, Column]:
    epoch_day = unix_date(day)
    return {
        "years": epoch_day / DAYS_PER_YEAR,
        **encode_cyclical("cycle", epoch_day, DAYS_PER_YEAR),
    }


def _determinant(a: str, b: str, c: str) -> Column:
    """Return the determinant of the 3x3 matrix formed by three array columns."""
    permutations = ((0, 1, 2), (1, 2, 0), (2, 0, 1))
    return expr(
        " + ".join(
            f"{a}[{i}] * ({b}[{j}] * {c}[{k}] - {b}[{k}] * {c}[{j}])"
            for i, j, k in permutations
        )
    )


def fit_trend_and_cycle(
    daily_df: DataFrame, min_days: int = 365, horizon: int = 100
) -> DataFrame:
    """Return each station's trend per decade, yearly amplitude, RMSE and `horizon`-day forecast.

    Stations with fewer than `min_days` maxima are dropped. A single aggregation computes the
    covariances, and the three normal equations are solved with Cramer's rule.
    """
    columns = (*_TERMS, "temp_max")
    moments_df = (
        daily_df.filter(col("temp_max").isNotNull())
        .withColumns(_regression_terms(col("date")))
        .groupBy("station_id")
        .agg(
            count("*").alias("days"),
            F.max("date").alias("last_day"),
            var_pop("temp_max").alias("variance"),
            *[avg(name).alias(f"mean_{name}") for name in columns],
            *[
                array(*[covar_pop(name, t) for t in _TERMS]).alias(name)
                for name in columns
            ],
        )
        .filter(col("days") >= min_days)
    )
    weights = {
        f"weight_{term}": try_divide(
            _determinant(*("temp_max" if name == term else name for name in _TERMS)),
            _determinant(*_TERMS),
        )
        for term in _TERMS
    }
    explained_var = sum(
        col(name) * col("temp_max")[i] for i, name in enumerate(weights)
    )
    forecast = col("mean_temp_max") + sum(
        col(f"weight_{term}") * (value - col(f"mean_{term}"))
        for term, value in _regression_terms(date_add("last_day", horizon)).items()
    )
    return moments_df.withColumns(weights).select(
        "station_id",
        "days",
        (col("weight_years") * 10).alias("trend_per_decade"),
        hypot("weight_cycle_sin", "weight_cycle_cos").alias("yearly_amplitude"),
        sqrt(F.abs(col("variance") - explained_var)).alias("rmse"),
        forecast.alias(f"forecast_{horizon}d"),
    )
