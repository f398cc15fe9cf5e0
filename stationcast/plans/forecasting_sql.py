"""DuckDB SQL equivalents of the `forecasting` queries that have exact results."""

from stationcast.plans.common_sql import (
    READINGS_CTE,
    SEASON,
    SEASON_YEAR,
    USABLE_DAYS_CTE,
)
from stationcast.plans.loading_sql import ARCHIVE_INGEST

BASELINE_FORECAST_ERRORS = f"""
WITH {USABLE_DAYS_CTE},
errors AS (
    SELECT station_id, unnest(['persistence', 'normal']) AS baseline,
        unnest([temp_max, target_normal]) - target AS miss
    FROM split_days WHERE split = 'test'
)
SELECT station_id, baseline, count(*) AS test_rows, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL
"""

RECURSIVE_FORECAST_ROLLOUT = f"""
WITH RECURSIVE {USABLE_DAYS_CTE},
steps(station_id, step, date, temp_min, previous, normale, tempMax) AS (
    SELECT station_id, 0, max(date), arg_max(temp_min, date), NULL::DOUBLE, NULL::DOUBLE,
        arg_max(temp_max, date)
    FROM usable GROUP BY station_id
    UNION ALL
    SELECT s.station_id, step + 1, date + 1, temp_min, tempMax, coalesce(n.normale, tempMax),
        0.7 * tempMax + 0.3 * coalesce(n.normale, tempMax)
    FROM steps s LEFT JOIN normals n
        ON n.station_id = s.station_id AND n.day_month = strftime(date + 1, '%m-%d')
    WHERE step < 90
)
SELECT station_id, step, date, tempMax, tempMax - (previous - temp_min) AS tempMin, normale,
    35 AS seuilAlerte, tempMax - normale AS ecartNormale
FROM steps WHERE step > 0
"""

DASHBOARD_REFRESH = f"""
WITH {READINGS_CTE},
refreshed AS (
    SELECT *,
        count(temperature_2m) OVER (PARTITION BY station_id, {SEASON_YEAR}, {SEASON}) AS in_season
    FROM (SELECT *, false AS is_new FROM readings UNION ALL SELECT *, true FROM ({ARCHIVE_INGEST}))
),
totals AS (
    SELECT station_id, count(*) AS stored_rows, count(*) FILTER (is_new) AS added_rows,
        count(date) FILTER (in_season > 0) AS season_rows,
        count(DISTINCT hour(date)) AS profile_records,
        CASE WHEN count(DISTINCT date::DATE) FILTER (temperature_2m IS NOT NULL) >= 2
            THEN max(date)::DATE + 11 END AS additive_first
    FROM refreshed GROUP BY station_id
),
ninth_days AS (
    SELECT station_id, date
    FROM (SELECT DISTINCT station_id, date::DATE AS date FROM refreshed
        WHERE temperature_2m IS NOT NULL)
    QUALIFY date - lag(date, 8) OVER (PARTITION BY station_id ORDER BY date) = 8
)
SELECT totals.*, if(additive_first IS NULL, 0, 90)::BIGINT AS additive_records, forest_first,
    if(forest_first IS NULL, 0, 90)::BIGINT AS forest_records
FROM totals
LEFT JOIN (SELECT station_id, max(date) AS forest_first FROM ninth_days GROUP BY station_id)
    USING (station_id)
"""

DASHBOARD_PUBLISH = f"""
WITH {USABLE_DAYS_CTE},
files AS (
    SELECT station_id, 'hourly_profile.json' AS file_name, count(DISTINCT hour(date)) AS records,
        min(hour(date))::VARCHAR AS first_record, max(hour(date))::VARCHAR AS last_record
    FROM readings WHERE date IS NOT NULL GROUP BY station_id
    UNION ALL
    SELECT station_id, 'forecast.json', 90, (max(date) + 11)::VARCHAR, (max(date) + 100)::VARCHAR
    FROM days GROUP BY station_id HAVING count(temp_max) >= 2
    UNION ALL
    SELECT station_id, 'forecast_rf.json', 90, (max(date) + 1)::VARCHAR, (max(date) + 90)::VARCHAR
    FROM usable WHERE EXISTS (FROM split_days WHERE split = 'train') GROUP BY station_id
)
SELECT station_id, file_name, station_id || '/' || file_name AS path, records, first_record,
    last_record
FROM files
"""
