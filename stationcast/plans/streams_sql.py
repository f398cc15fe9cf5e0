"""DuckDB batch queries that define the expected final output tables of `streams`."""

from stationcast.plans.common_sql import (
    MEASURE_SORT_KEYS,
    HOT_DAYS_CTE,
    READINGS_CTE,
    SUMMARY_AGGREGATES,
)

OBSERVED_DAYS = f"""
WITH {READINGS_CTE}
SELECT station_id, date::DATE AS date, count(*) AS readings, {SUMMARY_AGGREGATES}
FROM readings WHERE date IS NOT NULL GROUP BY 1, 2
"""

HEATWAVE_STREAKS = f"""
WITH {HOT_DAYS_CTE}
SELECT station_id, date, temp_max, temp_min, jours_canicule_consecutifs, streak_start FROM hot_days
"""

LATEST_CONDITIONS = f"""
WITH {READINGS_CTE}
SELECT * FROM readings WHERE date IS NOT NULL AND temperature_2m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC, {MEASURE_SORT_KEYS}) = 1
"""
