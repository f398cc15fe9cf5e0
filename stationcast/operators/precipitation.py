"""Precipitation and frost metrics for flood defence, irrigation, events and snow clearing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    month,
    row_number,
    unix_date,
    when,
    year,
)

from stationcast.functions.calendar import WINTER, astronomical_season, season_year
from stationcast.operators.daily import (
    RAIN_SUM,
    TEMP_MAX,
    TEMP_MIN,
    DailyMeasure,
    aggregate_daily,
)
from stationcast.operators.windows import aggregate_runs, series_window

# Null on days with no rain data, which distinguishes them from dry days.
_RAIN_MAX = DailyMeasure("rain_max", "rain", "max")


def find_wettest_spans(readings: DataFrame, window_days: int = 3) -> DataFrame:
    """Find the wettest span of `window_days` consecutive days per station and year.

    A span needs rain data on every day and belongs to the year of its last day. Totals are rounded
    to three decimals for ranking so that floating-point summation order cannot affect the result.
    Ties are broken by the earliest span.
    """
    total_column = f"rain_{window_days}d"
    rolling_window = (
        series_window()
        .orderBy("day_no")
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    rank_window = Window.partitionBy("station_id", "annee").orderBy(
        F.round(total_column, 3).desc(), "last_day"
    )
    return (
        aggregate_daily(readings.filter(col("rain").isNotNull()), [RAIN_SUM])
        .withColumn("day_no", unix_date("date"))
        .select(
            "station_id",
            year("date").alias("annee"),
            col("date").alias("last_day"),
            F.sum("rain_sum").over(rolling_window).alias(total_column),
            F.max("rain_sum").over(rolling_window).alias("wettest_day_rain"),
            count("*").over(rolling_window).alias("days"),
        )
        .filter(col("days") == window_days)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("days", "place")
    )


def find_dry_spells(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive dry days, with its mean daily maximum temperature.

    A day is dry if it has rain data and no value is above zero.
    """
    daily_df = aggregate_daily(readings, [TEMP_MAX, _RAIN_MAX])
    return aggregate_runs(
        daily_df, col("rain_max") <= 0, avg("temp_max").alias("mean_temp_max")
    )


def compute_monthly_fair_day_share(
    readings: DataFrame,
    temp_range: tuple[float, float] = (15, 30),
    max_wind: float = 30,
) -> DataFrame:
    """Compute the share of fair-weather days per station and month of year.

    A fair day is dry, with a maximum temperature within `temp_range` (degrees Celsius) and wind of
    at most `max_wind` (km/h). Days missing any of the three measures are excluded.
    """
    wind_measure = DailyMeasure("wind_max", "wind_speed_10m", "max")
    is_fair = (
        (col("rain_max") <= 0)
        & col("temp_max").between(*temp_range)
        & (col("wind_max") <= max_wind)
    )
    return (
        aggregate_daily(readings, [TEMP_MAX, _RAIN_MAX, wind_measure])
        .dropna()
        .groupBy("station_id", month("date").alias("month"))
        .agg(count("*").alias("days"), count_if(is_fair).alias("fair_days"))
        .withColumn("fair_share", col("fair_days") / col("days"))
    )


def summarize_winters(readings: DataFrame) -> DataFrame:
    """Summarize frost days and solid (non-rain) precipitation per station and winter."""
    solid_precipitation = col("precipitation") - col("rain")
    winter_readings = readings.filter(astronomical_season("date") == WINTER).withColumn(
        "solid", when(solid_precipitation < 0, 0.0).otherwise(solid_precipitation)
    )
    solid_measures = [
        DailyMeasure("solid_max", "solid", "max"),
        DailyMeasure("solid_sum", "solid", "sum"),
    ]
    return (
        aggregate_daily(winter_readings, [TEMP_MIN, *solid_measures])
        .groupBy("station_id", season_year("date").alias("season_year"))
        .agg(
            count("*").alias("days"),
            count_if(col("temp_min") < 0).alias("frost_days"),
            count_if(col("solid_max") > 0).alias("snow_days"),
            when(count("solid_max") > 0, F.sum("solid_sum")).alias("solid_mm"),
        )
    )
