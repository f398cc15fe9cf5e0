"""DuckDB SQL equivalents of the `quality` queries that have exact results."""

from stationcast.operators.sensors import PLAUSIBILITY_RULES, STUCK_CHECK_MEASURES
from stationcast.plans.common_sql import (
    ALL_MEASURES,
    MEASURE_SORT_KEYS,
    CALENDAR_CTE,
    COMPLETE_CTE,
    ISLAND_KEY,
    LOCATED_STATIONS_CTE,
    READINGS_CTE,
    render_each,
)
from stationcast.schema import MEASURES

_COLUMNS = ("date", *MEASURES)

MISSING_VALUE_COUNTS = f"""
WITH {READINGS_CTE}
SELECT station_id, unnest([{render_each("'{0}'", _COLUMNS)}]) AS column_name, count(*) AS readings,
    unnest([{render_each("count(*) FILTER ({0} IS NULL)", _COLUMNS)}]) AS missing
FROM readings GROUP BY station_id
"""

STATION_COVERAGE = """
SELECT station_id, s.station_id IS NOT NULL AS registered, commune,
    count(h.station_id) AS readings, count(h.station_id) - count(date) AS undated,
    min(date)::DATE AS first_day, max(date)::DATE AS last_day,
    count(DISTINCT date::DATE) AS days_with_data,
    coalesce(last_day - first_day + 1, 0) - days_with_data AS empty_days,
    count(DISTINCT year(date)) AS years
FROM stations s FULL JOIN hourly_weather h USING (station_id)
GROUP BY 1, 2, 3
"""

ARCHIVE_GAPS = f"""
WITH {READINGS_CTE}, {CALENDAR_CTE},
gap_days AS (
    SELECT station_id, date, count(read_at) AS stored, {ISLAND_KEY}
    FROM on_calendar GROUP BY station_id, date HAVING count(temperature_2m) = 0
)
SELECT station_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
    sum(stored)::BIGINT AS stored_rows
FROM gap_days GROUP BY station_id, island
"""

REPEATED_TIMESTAMPS = f"""
WITH {READINGS_CTE}
SELECT station_id, date, count(*) AS copies, count(DISTINCT row({ALL_MEASURES})) AS versions,
    min(temperature_2m) AS temp_low, max(temperature_2m) AS temp_high
FROM readings WHERE date IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

STUCK_SENSOR_RUNS = f"""
WITH {READINGS_CTE},
flat_days AS (
    SELECT station_id, measure, date::DATE AS day, min(level) AS value, count(*) AS n
    FROM readings UNPIVOT (level FOR measure IN ({render_each("{0}", STUCK_CHECK_MEASURES)}))
    WHERE date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT level) = 1 AND n >= 4
),
islands AS (
    SELECT *, day - (row_number() OVER same_value)::INT AS island
    FROM flat_days WINDOW same_value AS (PARTITION BY station_id, measure, value ORDER BY day)
)
SELECT station_id, measure, value, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
    sum(n)::BIGINT AS readings
FROM islands GROUP BY station_id, measure, value, island HAVING days >= 3
"""

IMPLAUSIBLE_VALUE_COUNTS = f"""
WITH {READINGS_CTE},
outcomes AS (
    SELECT station_id, unnest({list(PLAUSIBILITY_RULES)}) AS rule,
        unnest([{render_each("{0}", PLAUSIBILITY_RULES.values())}]) AS holds
    FROM readings
)
SELECT station_id, rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS broken
FROM outcomes GROUP BY ALL
"""

FIRST_READINGS = f"""
WITH {READINGS_CTE}
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY date NULLS LAST, {MEASURE_SORT_KEYS}))::INT
        AS row_no,
    date, {ALL_MEASURES}
FROM readings QUALIFY row_no <= 5
"""

COMPLETE_READINGS = f"WITH {COMPLETE_CTE} SELECT * FROM complete"

NEAREST_REPORTING_STATION = f"""
WITH {READINGS_CTE}, {LOCATED_STATIONS_CTE},
sources AS (
    SELECT station_id AS source_id, latitude AS north, longitude AS east,
        max(date)::DATE AS source_last_day
    FROM located JOIN readings USING (station_id)
    WHERE date IS NOT NULL AND temperature_2m IS NOT NULL GROUP BY ALL
),
tied AS (
    SELECT station_id, source_id, source_last_day, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(north - latitude) / 2) ^ 2
        + cos(radians(north)) * cos(radians(latitude)) * sin(radians(east - longitude) / 2) ^ 2
    ))) AS distance_km
    FROM located, sources
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY station_id) + 1e-6
)
SELECT station_id, commune, source_id, distance_km, source_last_day
FROM stations LEFT JOIN tied USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY source_id <> station_id, source_id) = 1
"""
