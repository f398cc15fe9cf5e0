"""Window expressions for daily time series. Inputs need at most one row per series and `date`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, expr, lag, when

STATION_KEY = ("station_id",)


def date_ordered_window(keys: Sequence[str] = STATION_KEY) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def series_window(keys: Sequence[str] = STATION_KEY) -> WindowSpec:
    """Return an unbounded window partitioned by `keys`."""
    return Window.partitionBy(*keys)


def _build_over_clause(keys: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date {frame})"


def lead_one_day(column: str, keys: Sequence[str] = STATION_KEY) -> Column:
    """Return the next day's value. Assumes no missing dates."""
    return expr(f"lead({column}) {_build_over_clause(keys)}")


def lag_by_days(
    column: str, num_days: int, keys: Sequence[str] = STATION_KEY
) -> Column:
    """Return the value from `num_days` days earlier. Assumes no missing dates."""
    return expr(f"lag({column}, {num_days}) {_build_over_clause(keys)}")


def rolling_mean(
    column: str, num_days: int, keys: Sequence[str] = STATION_KEY
) -> Column:
    """Return the trailing mean over `num_days` days, or null unless every day has a value.

    Assumes no missing dates.
    """
    over_clause = _build_over_clause(keys, f"ROWS {num_days - 1} PRECEDING")
    return expr(
        f"if(count({column}) {over_clause} = {num_days}, avg({column}) {over_clause}, NULL)"
    )


def has_complete_window(
    column: str, num_days: int, keys: Sequence[str] = STATION_KEY
) -> Column:
    """Return whether each of the trailing `num_days` calendar days is present and non-null."""
    return expr(
        f"count({column}) {_build_over_clause(keys, f'RANGE {num_days - 1} PRECEDING')} = {num_days}"
    )


def run_start_date(condition: Column, keys: Sequence[str] = STATION_KEY) -> Column:
    """Return the start date of the current run of consecutive days matching `condition`.

    Non-matching rows get null. A missing date ends a run, as does a non-matching day.
    """
    matching_date = when(condition, col("date"))
    window = date_ordered_window(keys)
    continues_run = lag(matching_date).over(window).eqNullSafe(date_sub("date", 1))
    return when(condition, F.max(when(~continues_run, matching_date)).over(window))


def aggregate_runs(
    daily_df: DataFrame,
    condition: Column,
    *aggregates: Column,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Aggregate each maximal run of consecutive days matching `condition` (gaps and islands).

    Returns one row per run with `keys`, `first_day`, `last_day`, `days` and `aggregates`.
    """
    return (
        daily_df.withColumn("first_day", run_start_date(condition, keys))
        .filter("first_day IS NOT NULL")
        .groupBy(*keys, "first_day")
        .agg(F.max("date").alias("last_day"), count("*").alias("days"), *aggregates)
    )


def drop_last_days(daily_df: DataFrame, num_days: int) -> DataFrame:
    """Drop the last `num_days` calendar days, counting back from each station's latest date."""
    age = datediff(F.max("date").over(series_window()), "date")
    return daily_df.withColumn("age", age).filter(col("age") >= num_days).drop("age")
