"""Heat thresholds and column expressions on daily minimum and maximum temperatures."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# In degrees Celsius: a heatwave day exceeds the first two; councils are alerted above the third.
HEATWAVE_MAX = 33
HEATWAVE_MIN = 18
ALERT_THRESHOLD = 35


def is_hot_day(
    max_threshold: float = HEATWAVE_MAX, min_threshold: float = HEATWAVE_MIN
) -> Column:
    """Return whether `temp_max` and `temp_min` exceed their thresholds; false if either is null."""
    return expr(
        f"coalesce(temp_max > {max_threshold} AND temp_min > {min_threshold}, false)"
    )


def is_alert(
    temperature_col: str = "temp_max", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return whether `temperature_col` is strictly above the alert threshold."""
    return col(temperature_col) > threshold


def thermal_amplitude(max_col: str = "temp_max", min_col: str = "temp_min") -> Column:
    """Return the daily temperature range (maximum minus minimum)."""
    return col(max_col) - col(min_col)
