"""Daily aggregation and resampling of readings."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from stationcast.functions.missing import all_not_null
from stationcast.operators.windows import STATION_KEY, lead_one_day, rolling_mean
from stationcast.schema import MEASURES, TEMPERATURE


@dataclass(frozen=True)
class DailyMeasure:
    """A daily aggregate: its output `name`, `source` column and aggregate function (`how`)."""

    name: str
    source: str
    how: Literal["max", "min", "mean", "sum", "count"]

    def aggregate(self) -> Column:
        """Return the aggregate expression for a day's readings."""
        return F.expr(self.named(f"{self.how}({self.source})"))

    def named(self, expr: str) -> str:
        """Return SQL that aliases `expr` as this column. Null sums and counts become 0."""
        default = "0" if self.how in ("sum", "count") else "NULL"
        return f"coalesce({expr}, {default}) AS {self.name}"


READING_COUNT = DailyMeasure("readings", "station_id", "count")
TEMP_MAX = DailyMeasure("temp_max", TEMPERATURE, "max")
TEMP_MIN = DailyMeasure("temp_min", TEMPERATURE, "min")
TEMP_MEAN = DailyMeasure("temp_mean", TEMPERATURE, "mean")
RAIN_SUM = DailyMeasure("rain_sum", "rain", "sum")
TEMP_EXTREMES = (TEMP_MAX, TEMP_MIN)

# Measures in the daily summary table, the input to both forecasts.
SUMMARY_MEASURES = (
    *TEMP_EXTREMES,
    TEMP_MEAN,
    DailyMeasure("humidity_mean", "relative_humidity_2m", "mean"),
    DailyMeasure("wind_mean", "wind_speed_10m", "mean"),
    DailyMeasure("cloud_mean", "cloud_cover", "mean"),
    RAIN_SUM,
    DailyMeasure("apparent_temp_mean", "apparent_temperature", "mean"),
    DailyMeasure("pressure_mean", "surface_pressure", "mean"),
    DailyMeasure("precip_sum", "precipitation", "sum"),
    DailyMeasure("dew_point_mean", "dew_point_2m", "mean"),
    DailyMeasure("radiation_mean", "shortwave_radiation", "mean"),
)

MEAN_MEASURES = tuple(DailyMeasure(name, name, "mean") for name in MEASURES)


def get_available_measures(columns: Sequence[str]) -> list[DailyMeasure]:
    """Return the summary measures whose source column is in `columns`."""
    return [measure for measure in SUMMARY_MEASURES if measure.source in columns]


def get_aggregated_measures(daily_df: DataFrame) -> list[DailyMeasure]:
    """Return the summary measures whose output column is in `daily_df`."""
    return [measure for measure in SUMMARY_MEASURES if measure.name in daily_df.columns]


def aggregate_daily(
    readings: DataFrame,
    measures: Iterable[DailyMeasure],
    keys: Sequence[str] = STATION_KEY,
    time: str = "date",
) -> DataFrame:
    """Aggregate readings to one row per series and observed day, ignoring null timestamps."""
    return (
        readings.filter(col(time).isNotNull())
        .groupBy(*keys, to_date(time).alias("date"))
        .agg(*[measure.aggregate() for measure in measures])
    )


def fill_missing_dates(
    daily_df: DataFrame,
    measures: Iterable[DailyMeasure],
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Add a row for every missing date between each series' first and last day.

    Each row is exploded over the gap that follows it, which avoids a join to a calendar table.
    """
    return (
        daily_df.withColumn("following", lead_one_day("date", keys))
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(following, date) - 1, 0))) AS gap",
        )
        .selectExpr(
            *keys,
            "date_add(date, gap) AS date",
            *[
                measure.named(f"if(gap = 0, {measure.name}, NULL)")
                for measure in measures
            ],
        )
    )


def resample_daily(
    readings: DataFrame,
    measures: Sequence[DailyMeasure],
    keys: Sequence[str] = STATION_KEY,
    time: str = "date",
) -> DataFrame:
    """Return one row per calendar day from each series' first reading to its last."""
    return fill_missing_dates(
        aggregate_daily(readings, measures, keys, time), measures, keys
    )


def summarize_days(readings: DataFrame) -> DataFrame:
    """Build the daily summary table with no missing dates and all available optional measures."""
    return resample_daily(readings, get_available_measures(readings.columns))


def compute_daily_maxima(readings: DataFrame) -> DataFrame:
    """Compute `temp_max` for every day with a reading; null if the day has no temperature."""
    return aggregate_daily(readings, [TEMP_MAX])


def with_observed_max(
    predictions_df: DataFrame, daily_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the observed maximum for each predicted station and `date` as `output_col`."""
    observed_df = daily_df.select(
        "station_id", "date", col("temp_max").alias(output_col)
    )
    return predictions_df.join(observed_df, ["station_id", "date"], "left")


def compute_rolling_temperature(
    daily_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the daily `temp_mean` and its trailing mean over `window_days` days."""
    means_df = fill_missing_dates(daily_df.filter("date IS NOT NULL"), [TEMP_MEAN])
    return means_df.withColumn(
        f"rolling_{window_days}d", rolling_mean("temp_mean", window_days)
    )


def compute_daily_counts(readings: DataFrame) -> DataFrame:
    """Compute the base counts per station and day, grouping undated rows under a null date.

    The output has `readings`, `complete_readings`, each column's non-null count as
    `<column>_values`, and the maximum, minimum and mean temperature.
    """
    columns = [name for name in ("date", *MEASURES) if name in readings.columns]
    return readings.groupBy("station_id", to_date("date").alias("date")).agg(
        count("*").alias("readings"),
        count_if(all_not_null(columns)).alias("complete_readings"),
        *[count(name).alias(f"{name}_values") for name in columns],
        *[measure.aggregate() for measure in (*TEMP_EXTREMES, TEMP_MEAN)],
    )
