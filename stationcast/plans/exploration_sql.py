"""DuckDB SQL reference implementations of the exact (non-approximate) `exploration` queries."""

from stationcast.operators.correlation import MAIN_MEASURES
from stationcast.plans.common_sql import (
    MEASURE_SORT_KEYS,
    COMPLETE_CTE,
    DAYS_CTE,
    ENRICHED_CTE,
    READINGS_CTE,
    SEASON,
    SEASON_YEAR,
    render_each,
)
from stationcast.schema import MEASURES, SEASONAL_MEAN

_NUMERIC_COLUMNS = (*MEASURES, SEASONAL_MEAN)


def _build_unpivot_sql(columns: tuple[str, ...], name: str, value: str) -> str:
    names = render_each("'{0}'", columns)
    values = render_each("{0}::DOUBLE", columns)
    return f"unnest([{names}]) AS {name}, unnest([{values}]) AS {value}"


_NON_NULL_PAIR_FILTER = "FILTER (a IS NOT NULL AND b IS NOT NULL)"

_PEARSON = f"""count(*) {_NON_NULL_PAIR_FILTER} AS pairs,
    CASE WHEN min(a) {_NON_NULL_PAIR_FILTER} < max(a) {_NON_NULL_PAIR_FILTER} AND min(b) {_NON_NULL_PAIR_FILTER} < max(b) {_NON_NULL_PAIR_FILTER}
        THEN corr(a, b) END AS r"""

_ROW_NUMBER = f"row_number() OVER (PARTITION BY station_id ORDER BY date NULLS LAST, {MEASURE_SORT_KEYS})"

_BY_SEASON_CTE = f"""{COMPLETE_CTE},
by_season AS (
    SELECT station_id, ((month(date) % 12 + 3) // 3)::INT AS season, temperature_2m AS x
    FROM complete
)"""


def _build_cross_correlation_sql(
    columns: tuple[str, ...], min_lag: int, max_lag: int
) -> str:
    return f"""{COMPLETE_CTE},
    series AS (
        SELECT station_id, place, temperature_2m AS y, {_build_unpivot_sql(columns, "measure", "x")}
        FROM (SELECT *, {_ROW_NUMBER} AS place FROM complete)
    ),
    scaled AS (
        SELECT station_id, measure, place, count(*) OVER whole AS readings,
            CASE WHEN min(x) OVER whole < max(x) OVER whole
                THEN (x - avg(x) OVER whole) / stddev_pop(x) OVER whole END AS x,
            CASE WHEN min(y) OVER whole < max(y) OVER whole
                THEN (y - avg(y) OVER whole) / stddev_pop(y) OVER whole END AS y
        FROM series WINDOW whole AS (PARTITION BY station_id, measure)
    ),
    shifted AS (SELECT *, unnest(generate_series({min_lag}, {max_lag}))::INT AS k FROM scaled),
    correlated AS (
        SELECT s.station_id, s.measure, k AS lag_rows, s.readings,
            sum(other.x * s.y) / s.readings AS r
        FROM shifted s JOIN scaled other ON other.station_id = s.station_id
            AND other.measure = s.measure AND other.place = s.place + k
        GROUP BY 1, 2, 3, 4
    )"""


EXPLORATORY_REPORT = f"""
WITH {READINGS_CTE}
SELECT station_id, count(*) AS readings, sum(holes)::BIGINT AS missing_values,
    count(*) FILTER (holes = 0) AS complete_readings,
    coalesce(max(date)::DATE - min(date)::DATE + 1, 0) AS days,
    avg(temperature_2m) AS moyenne_globale, median(temperature_2m) AS mediane_globale
FROM (SELECT *, {render_each("({0} IS NULL)::INT", ("date", *MEASURES), " + ")} AS holes FROM readings)
GROUP BY station_id
"""

CHART_TIME_SLICES = f"""
WITH {READINGS_CTE},
slices(slice_name, ends_at) AS (
    VALUES ('week', TIMESTAMP '2026-01-07 23:00:00'), ('day', TIMESTAMP '2026-01-02 00:00:00')
)
SELECT slice_name, station_id, date, temperature_2m, wind_speed_10m, rain, precipitation,
    relative_humidity_2m
FROM readings JOIN slices ON date BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND ends_at
"""

DAILY_MEANS = f"""
WITH {DAYS_CTE} SELECT station_id, date, {render_each("avg({0}) AS {0}")} FROM on_calendar GROUP BY ALL
"""

TEMPERATURE_ROLLING_30D = f"""
WITH {DAYS_CTE}
SELECT station_id, date, temp_mean,
    CASE WHEN count(temp_mean) OVER recent = 30 THEN avg(temp_mean) OVER recent END AS rolling_30d
FROM days WINDOW recent AS (PARTITION BY station_id ORDER BY date ROWS 29 PRECEDING)
"""

CALENDAR_FEATURES = f"""
WITH {READINGS_CTE}
SELECT station_id, date, temperature_2m, year(date)::INT AS annee, month(date)::INT AS mois,
    dayofyear(date)::INT AS jour_annee, (isodow(date) - 1)::INT AS jour_semaine,
    hour(date)::INT AS heure,
    sin(2 * pi() * heure / 24) AS heure_sin, cos(2 * pi() * heure / 24) AS heure_cos,
    sin(2 * pi() * mois / 12) AS mois_sin, cos(2 * pi() * mois / 12) AS mois_cos
FROM readings
"""

SEASONAL_MEAN_SERIES = f"""
WITH {READINGS_CTE}
SELECT station_id, {SEASON_YEAR} AS season_year, {SEASON} AS season, min(date)::DATE AS first_day,
    max(date)::DATE AS last_day, count(temperature_2m) AS readings,
    avg(temperature_2m) AS moyenne_temperature_saison
FROM readings WHERE date IS NOT NULL GROUP BY ALL
"""

COUNTED_HOURLY_PROFILE = f"""
WITH {READINGS_CTE}
SELECT station_id, hour(date)::INT AS heure, count(*) AS readings, avg(temperature_2m) AS temp,
    avg(relative_humidity_2m) AS humidite, avg(wind_speed_10m) AS vent
FROM readings WHERE date IS NOT NULL GROUP BY ALL
"""

HOURLY_PROFILE = f"SELECT * EXCLUDE (readings) FROM ({COUNTED_HOURLY_PROFILE})"

_MIN_MAX_SCALE = """CASE WHEN max({0}) OVER station - min({0}) OVER station >= 1e-9 THEN
    ({0} - min({0}) OVER station) / (max({0}) OVER station - min({0}) OVER station) END AS {0}"""

HOURLY_PROFILE_SCALED = f"""
SELECT station_id, heure, {render_each(_MIN_MAX_SCALE, ("temp", "humidite", "vent"))}
FROM ({HOURLY_PROFILE}) WINDOW station AS (PARTITION BY station_id)
"""

HOURLY_MEAN_MEDIAN = f"""
WITH {READINGS_CTE},
by_hour AS (
    SELECT station_id, hour(date)::INT AS heure, avg(temperature_2m) AS temp_mean,
        median(temperature_2m) AS temp_median, temp_mean - temp_median AS mean_minus_median
    FROM readings WHERE date IS NOT NULL GROUP BY 1, 2
),
overall AS (
    SELECT station_id, avg(temperature_2m) AS moyenne_globale,
        median(temperature_2m) AS mediane_globale
    FROM readings GROUP BY station_id
)
SELECT * FROM by_hour JOIN overall USING (station_id)
"""

YEAR_HOUR_PROFILE = f"""
WITH {READINGS_CTE}
SELECT station_id, year(date)::INT AS annee, hour(date)::INT AS heure,
    count(temperature_2m) AS readings, avg(temperature_2m) AS temp_mean
FROM readings WHERE date IS NOT NULL GROUP BY ALL
"""

ALTERNATE_YEAR_PROFILES = f"""
SELECT station_id, annee, heure,
    (dense_rank() OVER (PARTITION BY station_id ORDER BY annee))::INT AS year_no, temp_mean
FROM ({YEAR_HOUR_PROFILE}) QUALIFY year_no % 2 = 1
"""

SEASON_QUARTILES = f"""
WITH {_BY_SEASON_CTE},
quartiles AS (
    SELECT station_id, season, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM by_season GROUP BY 1, 2
),
fenced AS (
    SELECT *, x BETWEEN q1 - reach AND q3 + reach AS inside
    FROM by_season JOIN quartiles USING (station_id, season)
)
SELECT station_id, season, ['Hiver', 'Printemps', 'Été', 'Automne'][season] AS season_name,
    count(*) AS readings, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL
"""

SEASON_DENSITY = f"""
WITH {_BY_SEASON_CTE},
shapes AS (
    SELECT station_id, season, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth,
        min(x) - 2 * bandwidth AS low, max(x) + 2 * bandwidth AS high,
        unnest(range(100))::INT AS grid_no
    FROM by_season GROUP BY 1, 2 HAVING min(x) < max(x)
),
grid AS (SELECT *, low + (high - low) * grid_no / 99 AS temperature FROM shapes)
SELECT station_id, season, grid_no, bandwidth, temperature,
    avg(exp(-pow((temperature - x) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density
FROM grid JOIN by_season USING (station_id, season) GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH {ENRICHED_CTE},
by_x AS (SELECT *, {_build_unpivot_sql(_NUMERIC_COLUMNS, "x", "a")} FROM enriched),
by_pair AS (SELECT station_id, x, a, {_build_unpivot_sql(_NUMERIC_COLUMNS, "y", "b")} FROM by_x)
SELECT station_id, x, y, {_PEARSON} FROM by_pair GROUP BY 1, 2, 3
"""

CORRELATION_TRIANGLE = f"""
SELECT * FROM ({CORRELATION_MATRIX})
WHERE list_position({list(MAIN_MEASURES)}, x) > list_position({list(MAIN_MEASURES)}, y)
"""

LEAD_CORRELATIONS = f"""
WITH {ENRICHED_CTE},
series AS (
    SELECT station_id, place, temperature_2m, {_build_unpivot_sql(_NUMERIC_COLUMNS, "x", "value")}
    FROM (SELECT *, {_ROW_NUMBER} AS place FROM enriched)
),
paired AS (
    SELECT now.station_id, now.x, lead_rows, later.value AS a, now.temperature_2m AS b
    FROM (SELECT *, unnest([1, 24]) AS lead_rows FROM series) now
    LEFT JOIN series later ON later.station_id = now.station_id AND later.x = now.x
        AND later.place = now.place + lead_rows
)
SELECT station_id, x, lead_rows, {_PEARSON} FROM paired GROUP BY 1, 2, 3
"""

PRESSURE_CROSS_CORRELATION = f"""
WITH {_build_cross_correlation_sql(("surface_pressure",), 0, 96)} SELECT * EXCLUDE (measure) FROM correlated
"""

CROSS_CORRELATION_SCREEN = f"""
WITH {_build_cross_correlation_sql(MEASURES[1:], -48, 48)} SELECT * EXCLUDE (readings) FROM correlated
"""
