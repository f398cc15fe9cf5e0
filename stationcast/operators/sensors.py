"""Data quality checks for non-null but invalid values, which silently bias normals and models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stationcast.operators.daily import DailyMeasure, aggregate_daily
from stationcast.operators.windows import aggregate_runs

# Measures expected to vary. Rain and cloud cover can legitimately stay constant for weeks.
STUCK_CHECK_MEASURES = (
    "temperature_2m",
    "apparent_temperature",
    "wind_speed_10m",
    "relative_humidity_2m",
    "surface_pressure",
    "dew_point_2m",
)

# Constraints that every valid reading satisfies. The last two tolerate rounding to one decimal.
PLAUSIBILITY_RULES = {
    "temperature_range": "temperature_2m BETWEEN -90 AND 60",
    "humidity_range": "relative_humidity_2m BETWEEN 0 AND 100",
    "cloud_range": "cloud_cover BETWEEN 0 AND 100",
    "wind_range": "wind_speed_10m BETWEEN 0 AND 410",
    "pressure_range": "surface_pressure BETWEEN 300 AND 1100",
    "rain_range": "rain BETWEEN 0 AND 400",
    "radiation_range": "shortwave_radiation BETWEEN 0 AND 1500",
    "dew_point_below_air": "dew_point_2m < temperature_2m + 0.15",
    "rain_within_precipitation": "rain < precipitation + 0.15",
}


def find_stuck_runs(
    readings: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_values: int = 4,
    min_days: int = 3,
) -> DataFrame:
    """Return one row per run of consecutive days on which a measure had a constant `value`.

    Each day needs at least `min_values` non-null values. Runs shorter than `min_days` are
    treated as real weather, such as a day of fog, rather than a sensor fault.
    """
    stats = ("min", "max", "count")
    daily_df = aggregate_daily(
        readings,
        [DailyMeasure(f"{m}_{stat}", m, stat) for m in measures for stat in stats],
    )
    stack_args = ", ".join(f"'{m}', {m}_min, {m}_max, {m}_count" for m in measures)
    constant_days = daily_df.selectExpr(
        "station_id",
        "date",
        f"stack({len(measures)}, {stack_args}) AS (measure, value, high, n)",
    ).filter(f"value = high AND n >= {min_values}")
    keys = ("station_id", "measure", "value")
    constant_runs = aggregate_runs(
        constant_days, lit(True), F.sum("n").alias("readings"), keys=keys
    )
    return constant_runs.filter(col("days") >= min_days)


def count_implausible_values(
    readings: DataFrame, rules: Mapping[str, str] = PLAUSIBILITY_RULES
) -> DataFrame:
    """Count plausibility violations per station and `rule`.

    `checked` counts readings with non-null inputs for the rule; `broken` counts those that fail it.
    """
    count_exprs = [
        expr(
            f"struct(count({predicate}) AS checked, count_if(NOT ({predicate})) AS broken) AS {rule}"
        )
        for rule, predicate in rules.items()
    ]
    return (
        readings.groupBy("station_id")
        .agg(*count_exprs)
        .unpivot("station_id", list(rules), "rule", "tally")
        .select("station_id", "rule", "tally.*")
    )
