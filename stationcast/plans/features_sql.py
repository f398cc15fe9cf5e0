"""DuckDB SQL reference implementations of the `features` queries."""

from stationcast.plans.common_sql import (
    DAYS_CTE,
    HOT_DAYS_CTE,
    NAN_AS_NULL,
    USABLE_DAYS_CTE,
    render_each,
)

_OPTIONAL_COLUMNS = (
    "apparent_temp_mean",
    "pressure_mean",
    "precip_sum",
    "dew_point_mean",
    "radiation_mean",
)

_HISTORY_CTE = f"""history AS (
    SELECT station_id, date, temp_max, temp_min, lead(temp_max) OVER series AS target,
        {render_each("lag(temp_max, {0}) OVER series AS temp_max_lag{0}", "1234567")},
        {render_each("lag(temp_min, {0}) OVER series AS temp_min_lag{0}", "123")},
        (temp_max + temp_max_lag1 + temp_max_lag2) / 3 AS temp_max_rolling3,
        (temp_max + {render_each("temp_max_lag{0}", "123456", " + ")}) / 7 AS temp_max_rolling7,
        (temp_min + temp_min_lag1 + temp_min_lag2) / 3 AS temp_min_rolling3,
        temp_max - temp_min AS amplitude_thermique, temp_max_lag1 - temp_min_lag1 AS amplitude_lag1
    FROM days WINDOW series AS (PARTITION BY station_id ORDER BY date)
)"""

_IMPUTED_VALUES = render_each(
    "coalesce(d.{0}, median(d.{0}) OVER peers) AS {0}", _OPTIONAL_COLUMNS
)
_IMPUTED_COUNT = render_each(
    "(d.{0} IS NULL AND count(d.{0}) OVER peers > 0)::INT", _OPTIONAL_COLUMNS, " + "
)

IMPUTED_DAYS_CTE = f"""by_month AS (
    SELECT station_id, date, {_IMPUTED_VALUES}, {_IMPUTED_COUNT} AS filled_monthly
    FROM days d WINDOW peers AS (PARTITION BY station_id, month(date))
),
imputed AS (
    SELECT station_id, date, {_IMPUTED_VALUES}, filled_monthly, {_IMPUTED_COUNT} AS filled_overall
    FROM by_month d WINDOW peers AS (PARTITION BY station_id)
)"""

LAG_ROLLING_FEATURES = f"WITH {DAYS_CTE}, {_HISTORY_CTE} SELECT * FROM history"

MEDIAN_IMPUTATION = f"WITH {DAYS_CTE}, {IMPUTED_DAYS_CTE} SELECT * FROM imputed"

FOREST_FEATURE_TABLE = f"""
WITH {HOT_DAYS_CTE}, {_HISTORY_CTE}, {IMPUTED_DAYS_CTE}
SELECT station_id, date, target, a.temp_max, a.temp_min, a.temp_mean,
    history.* EXCLUDE (station_id, date, temp_max, temp_min, target),
    a.humidity_mean, a.wind_mean, a.cloud_mean, a.rain_sum,
    sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
    cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos, month(date)::INT AS month,
    a.normale AS normale_climatologique, a.ecart_normale, a.hot::INT AS flag_canicule,
    coalesce(jours_canicule_consecutifs, 0) AS jours_canicule_consecutifs,
    {render_each("imputed.{0}", _OPTIONAL_COLUMNS)}
FROM anomalies a
JOIN history USING (station_id, date)
JOIN imputed USING (station_id, date)
LEFT JOIN hot_days USING (station_id, date)
WHERE target + temp_max_lag7 + temp_max_rolling7 IS NOT NULL
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {USABLE_DAYS_CTE} SELECT station_id, date, day_no, split, target FROM split_days
"""

EVENT_SERIES_DAILY_FEATURES = f"""
WITH calendar AS (
    SELECT event_type,
        unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM events WHERE event_type IS NOT NULL GROUP BY event_type
),
days AS (
    SELECT c.event_type, date, max(value) AS value_max, min(value) AS value_min,
        avg(value) AS value_mean, coalesce(sum(value), 0) AS value_sum
    FROM calendar c LEFT JOIN (SELECT * REPLACE ({NAN_AS_NULL.format("value")}) FROM events) e
        ON e.event_type = c.event_type AND e.ts::DATE = c.date
    GROUP BY ALL
)
SELECT *, lead(value_max) OVER week AS target, lag(value_max) OVER week AS max_lag1,
    CASE WHEN count(value_max) OVER week = 7 THEN avg(value_max) OVER week END AS max_rolling7
FROM days WINDOW week AS (PARTITION BY event_type ORDER BY date ROWS 6 PRECEDING)
"""
