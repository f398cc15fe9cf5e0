"""DuckDB SQL reference implementations of the `climate` queries."""

from stationcast.plans.common_sql import (
    ANOMALIES_CTE,
    BASIC_AGGREGATES,
    CALENDAR_CTE,
    DAYS_CTE,
    HOT_DAYS_CTE,
    ISLAND_KEY,
    LEGACY_READINGS_CTE,
    LOCATED_STATIONS_CTE,
    NAN_AS_NULL,
    READINGS_CTE,
    SEASON,
    SEASON_YEAR,
    SUMMARY_AGGREGATES,
    render_each,
)
from stationcast.plans.features_sql import IMPUTED_DAYS_CTE

DAILY_SUMMARY = f"WITH {DAYS_CTE} SELECT * FROM days"

LEGACY_DAILY_SUMMARY = f"""
WITH {LEGACY_READINGS_CTE}, readings AS (SELECT * FROM legacy), {CALENDAR_CTE}
SELECT station_id, date, {BASIC_AGGREGATES} FROM on_calendar GROUP BY ALL
"""

CLIMATE_NORMALS = f"WITH {ANOMALIES_CTE} SELECT * FROM normals"

DAILY_ANOMALIES = f"""
WITH {ANOMALIES_CTE} SELECT station_id, date, temp_max, normale, ecart_normale FROM anomalies
"""

HOLDOUT_ANOMALIES = f"""
WITH {DAYS_CTE}
SELECT d.station_id, d.date, d.temp_max, count(past.temp_max) AS years,
    avg(past.temp_max) AS normale, d.temp_max - normale AS ecart_normale
FROM days d LEFT JOIN (SELECT * FROM days WHERE date < '2025-06-01') past
    ON past.station_id = d.station_id AND strftime(past.date, '%m-%d') = strftime(d.date, '%m-%d')
WHERE d.date >= '2025-06-01' AND d.temp_max IS NOT NULL
GROUP BY 1, 2, 3
"""

HEATWAVE_DAYS = f"""
WITH {HOT_DAYS_CTE}
SELECT station_id, date, temp_max, temp_min, jours_canicule_consecutifs, normale, ecart_normale
FROM hot_days
"""

HEATWAVE_EPISODES = f"""
WITH {HOT_DAYS_CTE}
SELECT station_id, commune, streak_start AS first_day, max(date) AS last_day, count(*) AS days,
    max(temp_max) AS peak_temp, first(date ORDER BY temp_max DESC, date) AS peak_day,
    avg(ecart_normale) AS mean_anomaly
FROM hot_days LEFT JOIN stations USING (station_id) GROUP BY ALL
"""

NETWORK_HEAT_EXTENT = f"""
WITH {ANOMALIES_CTE}
SELECT date, count(*) AS reporting_stations, count(*) FILTER (hot) AS hot_stations,
    count(*) FILTER (temp_max > 35) AS alert_stations, avg(ecart_normale) AS mean_anomaly,
    max(temp_max) AS temp_high,
    first(station_id ORDER BY temp_max DESC, station_id) AS hottest_station
FROM anomalies WHERE temp_max IS NOT NULL GROUP BY date
"""

YEARLY_CLIMATE_SUMMARY = f"""
WITH {ANOMALIES_CTE}
SELECT station_id, year(date)::INT AS annee, count(temp_max) AS days, avg(temp_mean) AS temp_mean,
    min(temp_min) AS temp_low, max(temp_max) AS temp_high,
    first(date ORDER BY temp_max DESC NULLS LAST, date) AS hottest_day,
    avg(ecart_normale) AS mean_anomaly, count(*) FILTER (hot) AS heatwave_days,
    count(*) FILTER (temp_max > 35) AS alert_days, sum(rain_sum) AS rain_sum
FROM anomalies GROUP BY 1, 2 HAVING count(temp_max) > 0
"""

WETTEST_THREE_DAYS = f"""
WITH {DAYS_CTE},
wet AS (
    SELECT station_id, date, sum(rain) AS rain FROM on_calendar WHERE rain IS NOT NULL GROUP BY ALL
)
SELECT c.station_id, year(c.date)::INT AS annee, c.date AS last_day,
    a.rain + b.rain + c.rain AS rain_3d, greatest(a.rain, b.rain, c.rain) AS wettest_day_rain
FROM wet c
JOIN wet b ON b.station_id = c.station_id AND b.date = c.date - 1
JOIN wet a ON a.station_id = c.station_id AND a.date = c.date - 2
QUALIFY row_number() OVER (
    PARTITION BY c.station_id, annee ORDER BY round(rain_3d, 3) DESC, last_day
) = 1
"""

DRY_SPELLS = f"""
WITH {DAYS_CTE},
dry AS (
    SELECT station_id, date, max(temperature_2m) AS temp_max, {ISLAND_KEY}
    FROM on_calendar GROUP BY station_id, date HAVING bool_and(rain <= 0)
)
SELECT station_id, min(date) AS first_day, max(date) AS last_day, count(*) AS days,
    avg(temp_max) AS mean_temp_max
FROM dry GROUP BY station_id, island
"""

FAIR_WEATHER_ODDS = f"""
WITH {READINGS_CTE},
known_days AS (
    SELECT station_id, date::DATE AS day,
        bool_and(rain <= 0) AND bool_and(wind_speed_10m <= 30)
            AND max(temperature_2m) BETWEEN 15 AND 30 AS fair
    FROM readings WHERE date IS NOT NULL GROUP BY 1, 2
    HAVING least(count(rain), count(wind_speed_10m), count(temperature_2m)) > 0
)
SELECT station_id, month(day)::INT AS month, count(*) AS days, count(*) FILTER (fair) AS fair_days,
    avg(fair::INT) AS fair_share
FROM known_days GROUP BY ALL
"""

WINTER_SNOW_AND_FROST = f"""
WITH {READINGS_CTE}
SELECT station_id, {SEASON_YEAR} AS season_year, count(DISTINCT date::DATE) AS days,
    count(DISTINCT date::DATE) FILTER (temperature_2m < 0) AS frost_days,
    count(DISTINCT date::DATE) FILTER (precipitation > rain) AS snow_days,
    sum(if(precipitation < rain, 0, precipitation - rain)) AS solid_mm
FROM readings WHERE {SEASON} = 'Hiver' GROUP BY ALL
"""

# Alias each region ID as station_id so that the per-station SQL can be reused.
REGIONAL_CLIMATE_REPORT = f"""
WITH {LOCATED_STATIONS_CTE},
readings AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
        1000 * cell_lat + cell_lon AS station_id, h.station_id AS member, date, {render_each(NAN_AS_NULL)}
    FROM hourly_weather h JOIN located l ON h.station_id = l.station_id WHERE date IS NOT NULL
),
{CALENDAR_CTE},
days AS (SELECT station_id, date, {SUMMARY_AGGREGATES} FROM on_calendar GROUP BY ALL),
{IMPUTED_DAYS_CTE},
regions AS (
    SELECT station_id, cell_lat, cell_lon, count(DISTINCT member) AS stations,
        nullif(corr(temperature_2m, relative_humidity_2m), 'NaN') AS temp_humidity_r
    FROM readings GROUP BY ALL
),
filled AS (
    SELECT station_id, count(*) AS days, avg(pressure_mean) AS pressure_mean,
        sum(filled_monthly + filled_overall)::BIGINT AS filled_cells
    FROM imputed GROUP BY ALL
),
peaks AS (
    SELECT DISTINCT station_id, max(avg(temp_max)) OVER (PARTITION BY station_id) AS normal_peak
    FROM days GROUP BY station_id, strftime(date, '%m-%d')
),
swings AS (
    SELECT station_id, max(mean) - min(mean) AS daily_swing
    FROM (SELECT station_id, hour(date), avg(temperature_2m) AS mean FROM readings GROUP BY ALL)
    GROUP BY ALL
)
SELECT cell_lat, cell_lon, stations, days, filled_cells, pressure_mean, normal_peak, daily_swing,
    temp_humidity_r
FROM regions JOIN filled USING (station_id) JOIN peaks USING (station_id)
JOIN swings USING (station_id)
"""
