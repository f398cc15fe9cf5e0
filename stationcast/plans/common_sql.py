"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

from collections.abc import Iterable

from stationcast.schema import MEASURES, OPTIONAL_MEASURES

LEGACY_MEASURES = tuple(name for name in MEASURES if name not in OPTIONAL_MEASURES)


def render_each(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Format `template` with each name as `{0}` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


ALL_MEASURES = render_each("{0}")
MEASURE_SORT_KEYS = render_each("{0} NULLS LAST")
NAN_AS_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"

READINGS_CTE = f"readings AS (SELECT station_id, date, {render_each(NAN_AS_NULL)} FROM hourly_weather)"

COMPLETE_CTE = f"""{READINGS_CTE},
complete AS (
    SELECT * FROM readings WHERE date IS NOT NULL AND {render_each("{0} IS NOT NULL", separator=" AND ")}
)"""

LEGACY_READINGS_CTE = f"""legacy AS (
    SELECT station_id, date AS date_text,
        CASE WHEN strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date
            THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date,
        {render_each(NAN_AS_NULL, LEGACY_MEASURES)}
    FROM legacy_weather
)"""

SEASON_YEAR = "(year(date) + (strftime(date, '%m-%d') >= '12-21')::INT)::INT"

SEASON = """CASE
    WHEN strftime(date, '%m-%d') BETWEEN '03-20' AND '06-20' THEN 'Printemps'
    WHEN strftime(date, '%m-%d') BETWEEN '06-21' AND '09-21' THEN 'Été'
    WHEN strftime(date, '%m-%d') BETWEEN '09-22' AND '12-20' THEN 'Automne'
    WHEN date IS NOT NULL THEN 'Hiver' END"""

ENRICHED_CTE = f"""{READINGS_CTE},
enriched AS (
    SELECT *, CASE
        WHEN date IS NULL THEN NULL
        WHEN min(temperature_2m) OVER season = max(temperature_2m) OVER season
            THEN min(temperature_2m) OVER season
        ELSE avg(temperature_2m) OVER season END AS moyenne_temperature_saison
    FROM readings
    WINDOW season AS (PARTITION BY station_id, {SEASON_YEAR}, {SEASON})
)"""

BASIC_AGGREGATES = """max(temperature_2m) AS temp_max, min(temperature_2m) AS temp_min,
    avg(temperature_2m) AS temp_mean, avg(relative_humidity_2m) AS humidity_mean,
    avg(wind_speed_10m) AS wind_mean, avg(cloud_cover) AS cloud_mean,
    coalesce(sum(rain), 0) AS rain_sum"""

SUMMARY_AGGREGATES = f"""{BASIC_AGGREGATES},
    avg(apparent_temperature) AS apparent_temp_mean, avg(surface_pressure) AS pressure_mean,
    coalesce(sum(precipitation), 0) AS precip_sum, avg(dew_point_2m) AS dew_point_mean,
    avg(shortwave_radiation) AS radiation_mean"""

CALENDAR_CTE = """calendar AS (
    SELECT station_id,
        unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM readings GROUP BY station_id
),
on_calendar AS (
    SELECT c.*, r.date AS read_at, r.* EXCLUDE (station_id, date)
    FROM calendar c LEFT JOIN readings r ON r.station_id = c.station_id AND r.date::DATE = c.date
)"""

DAYS_CTE = f"""{READINGS_CTE}, {CALENDAR_CTE},
days AS (SELECT station_id, date, {SUMMARY_AGGREGATES} FROM on_calendar GROUP BY ALL)"""

ANOMALIES_CTE = f"""{DAYS_CTE},
normals AS (
    SELECT station_id, strftime(date, '%m-%d') AS day_month, count(*) AS years,
        avg(temp_max) AS normale
    FROM days WHERE temp_max IS NOT NULL GROUP BY ALL
),
anomalies AS (
    SELECT d.*, normale, temp_max - normale AS ecart_normale,
        coalesce(temp_max > 33 AND temp_min > 18, false) AS hot
    FROM days d LEFT JOIN normals n
        ON n.station_id = d.station_id AND n.day_month = strftime(d.date, '%m-%d')
)"""

ISLAND_KEY = (
    "date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS island"
)

HOT_DAYS_CTE = f"""{ANOMALIES_CTE},
hot_days AS (
    SELECT *, (row_number() OVER run)::INT AS jours_canicule_consecutifs,
        min(date) OVER run AS streak_start
    FROM (SELECT *, {ISLAND_KEY} FROM anomalies WHERE hot)
    WINDOW run AS (PARTITION BY station_id, island ORDER BY date)
)"""

USABLE_DAYS_CTE = f"""{ANOMALIES_CTE},
usable AS (
    SELECT *, lead(temp_max) OVER series AS target, lead(normale) OVER series AS target_normal
    FROM anomalies
    WINDOW series AS (PARTITION BY station_id ORDER BY date)
    QUALIFY count(temp_max) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 FOLLOWING) = 9
),
split_days AS (
    SELECT *, (row_number() OVER (PARTITION BY station_id ORDER BY date))::INT AS day_no,
        if(day_no * 5 <= 4 * count(*) OVER (PARTITION BY station_id), 'train', 'test') AS split
    FROM usable
)"""

LOCATED_STATIONS_CTE = """located AS (
    SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""
