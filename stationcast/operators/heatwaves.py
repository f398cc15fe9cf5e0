"""Per-station and network-wide heatwave metrics, computed from daily temperature extremes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    when,
    year,
)

from stationcast.functions.heat import is_alert, is_hot_day
from stationcast.functions.statistics import argmax_label
from stationcast.operators.normals import with_anomaly
from stationcast.operators.windows import run_start_date


def with_streak(daily_df: DataFrame) -> DataFrame:
    """Add `jours_canicule_consecutifs` (day of the hot streak, 0 if not hot) and `streak_start`."""
    streak_day = coalesce(datediff("date", "streak_start") + 1, lit(0))
    return daily_df.withColumn("streak_start", run_start_date(is_hot_day())).select(
        *daily_df.columns,
        streak_day.alias("jours_canicule_consecutifs"),
        "streak_start"
    )


def get_hot_days(daily_df: DataFrame) -> DataFrame:
    """Return hot days with their running streak length and temperature anomaly."""
    return with_anomaly(with_streak(daily_df)).filter(is_hot_day())


def summarize_episodes(daily_df: DataFrame) -> DataFrame:
    """Return one row per heatwave with its date range, peak temperature and mean anomaly."""
    return (
        get_hot_days(daily_df)
        .groupBy("station_id", col("streak_start").alias("first_day"))
        .agg(
            F.max("date").alias("last_day"),
            count("*").alias("days"),
            F.max("temp_max").alias("peak_temp"),
            argmax_label("date", "temp_max").alias("peak_day"),
            avg("ecart_normale").alias("mean_anomaly"),
        )
    )


def compute_network_extent(daily_df: DataFrame) -> DataFrame:
    """Return daily counts of reporting, hot and on-alert stations, plus the hottest station."""
    return (
        with_anomaly(daily_df.filter(col("temp_max").isNotNull()))
        .groupBy("date")
        .agg(
            count("*").alias("reporting_stations"),
            count_if(is_hot_day()).alias("hot_stations"),
            count_if(is_alert()).alias("alert_stations"),
            avg("ecart_normale").alias("mean_anomaly"),
            F.max("temp_max").alias("temp_high"),
            argmax_label("station_id", "temp_max").alias("hottest_station"),
        )
    )


def summarize_years(daily_df: DataFrame) -> DataFrame:
    """Aggregate by station and year, dropping years without temperature data.

    Requires `temp_mean` and `rain_sum` in addition to the daily extremes.
    """
    # Repartition by station so the normals window and the yearly aggregation share one shuffle.
    return (
        with_anomaly(daily_df.repartition("station_id"))
        .groupBy("station_id", year("date").alias("annee"))
        .agg(
            count("temp_max").alias("days"),
            avg("temp_mean").alias("temp_mean"),
            F.min("temp_min").alias("temp_low"),
            F.max("temp_max").alias("temp_high"),
            argmax_label("date", "temp_max").alias("hottest_day"),
            avg("ecart_normale").alias("mean_anomaly"),
            count_if(is_hot_day()).alias("heatwave_days"),
            count_if(is_alert()).alias("alert_days"),
            F.sum("rain_sum").alias("rain_sum"),
        )
        .filter("days > 0")
    )


def get_forecast_alerts(forecasts: DataFrame) -> DataFrame:
    """Summarize forecast and worst-case alert days per station from exported forecasts."""
    is_worst_case_alert = is_alert("tempMax_pire_cas")
    return (
        forecasts.withColumn("date", to_date("date"))
        .groupBy("station_id")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.max("normale").alias("normal_peak"),
            F.max("tempMax").alias("forecast_peak"),
            F.max("tempMax_pire_cas").alias("worst_case_peak"),
            count_if(is_alert("tempMax")).alias("alert_days"),
            count_if(is_worst_case_alert).alias("worst_case_days"),
            F.min(when(is_worst_case_alert, col("date"))).alias("first_risk_day"),
        )
    )
