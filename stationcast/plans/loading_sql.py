"""DuckDB SQL equivalents of the `loading` queries."""

from stationcast.plans.common_sql import (
    ALL_MEASURES,
    MEASURE_SORT_KEYS,
    ENRICHED_CTE,
    LEGACY_MEASURES,
    LEGACY_READINGS_CTE,
    NAN_AS_NULL,
    READINGS_CTE,
    SEASON,
    SEASON_YEAR,
    render_each,
)
from stationcast.schema import MEASURES, OPTIONAL_MEASURES

_CAST_WEATHER_CODE = "REPLACE (trunc(weather_code)::INT AS weather_code)"
_INTEGER_FIELDS = ("station_id", "fetched_s", "start_s", "end_s", "step_s")

_VALIDATION_CTE = f"""checked AS (
    SELECT *,
        CASE WHEN step_s > 0 AND end_s > start_s
            THEN ((end_s::HUGEINT - start_s + step_s - 1) // step_s)::BIGINT END AS instants,
        CASE {render_each("WHEN len({0}) <> instants THEN '{0}'", separator=" ")} END AS bad_list,
        CASE WHEN instants IS NULL THEN 'bad_axis'
            WHEN {render_each("{0} IS NULL", separator=" AND ")} THEN 'no_values'
            WHEN bad_list IS NOT NULL THEN 'bad_length'
            ELSE 'ok' END AS verdict
    FROM responses
),
unnested AS (
    SELECT * EXCLUDE ({ALL_MEASURES}),
        unnest(range(start_s, end_s, step_s)) AS epoch_s,
        {render_each("unnest({0}) AS {0}")}
    FROM checked WHERE verdict = 'ok'
),
raw_instants AS (
    SELECT * REPLACE ({render_each(NAN_AS_NULL)}),
        CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(epoch_s * 1000000) END AS date
    FROM unnested WHERE date IS NOT NULL
),
instants AS (SELECT * {_CAST_WEATHER_CODE} FROM raw_instants)"""

_INSTANTS_CTE = f"""responses AS (
    SELECT *, count(*) OVER (PARTITION BY response_id) AS deliveries FROM archive_responses
    QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), {_VALIDATION_CTE}"""

_DEDUPLICATE_KEEP_FIRST = """
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at, response_id) = 1"""

_NEW_ROWS_CTE = f"""{_INSTANTS_CTE},
added AS (
    SELECT station_id, date, {ALL_MEASURES}
    FROM instants ANTI JOIN hourly_weather USING (station_id, date) {_DEDUPLICATE_KEEP_FIRST}
)"""

_LEGACY_NEW_ROWS_CTE = f"""{_INSTANTS_CTE},
added AS (
    SELECT station_id, date, {ALL_MEASURES}
    FROM (SELECT * REPLACE (strftime(date, '%Y-%m-%d %H:%M:%S') AS date) FROM raw_instants)
    ANTI JOIN legacy_weather USING (station_id, date) {_DEDUPLICATE_KEEP_FIRST}
)"""

_IS_INTEGER = "coalesce(json_type(doc, '{0}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')"
_IS_NUMERIC_ARRAY = """(coalesce(json_type(doc, '{0}'), 'NULL') = 'NULL'
    OR json_type(doc, '{0}') = 'ARRAY'
    AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc, '$.{0}[*]')))"""

_LANDED_CTE = f"""responses AS (
    SELECT line_id, file_name,
        {render_each("TRY_CAST(doc -> '{0}' AS BIGINT) AS {0}", _INTEGER_FIELDS)},
        {render_each("TRY_CAST(doc -> '{0}' AS DOUBLE[]) AS {0}")},
        CASE WHEN regexp_full_match(body, '\\s*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT ({render_each(_IS_INTEGER, _INTEGER_FIELDS, " AND ")}) THEN 'malformed'
            WHEN NOT ({render_each(_IS_NUMERIC_ARRAY, separator=" AND ")}) THEN 'malformed'
            WHEN (doc -> 'error')::VARCHAR = 'true' THEN 'service_error'
            WHEN station_id IS NULL OR fetched_s IS NULL THEN 'unidentified' END AS fault
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM landed_lines)
), {_VALIDATION_CTE}"""

FETCH_REQUEST_PLAN = """
WITH wanted AS (
    SELECT station_id, unnest(generate_series(
        DATE '2026-06-15' - INTERVAL 3650 DAY, TIMESTAMP '2026-06-15 23:00:00', INTERVAL 1 HOUR
    )) AS date
    FROM (SELECT DISTINCT station_id FROM hourly_weather)
),
lacking AS (
    SELECT station_id, count(*) FILTER (found IS NULL) AS hours,
        min(date) FILTER (found IS NULL) AS earliest
    FROM wanted
    LEFT JOIN (SELECT DISTINCT station_id, date, true AS found FROM hourly_weather)
        USING (station_id, date)
    GROUP BY station_id
)
SELECT station_id, latitude, longitude, DATE '2026-06-15' - 3650 AS start_date,
    DATE '2026-06-15' AS end_date, coalesce(hours, 87624) AS missing_hours,
    if(hours IS NULL, start_date::TIMESTAMP, earliest) AS first_missing
FROM stations LEFT JOIN lacking USING (station_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""

LANDED_LINE_TRIAGE = f"""
WITH {_LANDED_CTE}
SELECT line_id, file_name, coalesce(fault, verdict) AS verdict,
    CASE WHEN coalesce(fault, verdict) = 'ok' THEN instants END AS instants
FROM checked
"""

_MISSING_COUNT = "coalesce(len([v FOR v IN {0} IF v IS NULL OR isnan(v)]), instants)"

RESPONSE_VALIDATION = f"""
WITH {_INSTANTS_CTE}
SELECT response_id, station_id, deliveries, verdict, instants, bad_list,
    CASE WHEN verdict = 'ok' THEN {render_each(_MISSING_COUNT, separator=" + ")} END AS missing_values
FROM checked
"""

RESPONSE_RANGE_READ = f"""
WITH {_INSTANTS_CTE}
SELECT response_id, station_id, fetched_at, date, temperature_2m, rain, surface_pressure
FROM instants WHERE date::DATE BETWEEN '2026-01-01' AND '2026-06-07'
"""

RESPONSE_REVISION_AUDIT = f"""
WITH {_INSTANTS_CTE}, {READINGS_CTE},
paired AS (
    SELECT station_id, unnest([{render_each("'{0}'")}]) AS measure,
        unnest([{render_each("r.{0}::DOUBLE")}]) AS kept, unnest([{render_each("i.{0}::DOUBLE")}]) AS offered
    FROM instants i JOIN readings r USING (station_id, date)
)
SELECT station_id, measure, count(*) AS pairs,
    count(offered) FILTER (kept IS NULL) AS fillable, count(*) FILTER (kept <> offered) AS revised,
    max(abs(kept - offered)) FILTER (kept <> offered) AS max_change
FROM paired GROUP BY ALL
"""

ARCHIVE_INGEST = f"WITH {_NEW_ROWS_CTE} SELECT * FROM added"

LANDED_JSON_FIRST_LOAD = f"""
WITH {_LANDED_CTE}
SELECT station_id, date, {ALL_MEASURES} FROM instants
WHERE coalesce(fault = 'service_error', true) AND station_id IS NOT NULL AND fetched_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_s, {MEASURE_SORT_KEYS}) = 1
"""

_LATEST_NON_NULL = (
    "last({0} ORDER BY fetched_at, response_id) FILTER ({0} IS NOT NULL) AS {0}"
)

ARCHIVE_BACKFILL_UPSERT = f"""
WITH {_INSTANTS_CTE}, {READINGS_CTE},
offers AS (SELECT station_id, date, {render_each(_LATEST_NON_NULL)} FROM instants GROUP BY ALL)
SELECT station_id, date, {render_each("coalesce(r.{0}, o.{0}) AS {0}")},
    if(r.station_id IS NULL, 'inserted', 'filled') AS action,
    {render_each("(r.{0} IS NULL AND o.{0} IS NOT NULL)::INT", separator=" + ")} AS values_taken
FROM offers o LEFT JOIN readings r USING (station_id, date)
WHERE values_taken > 0
"""

LEGACY_INGEST = f"""
WITH {_LEGACY_NEW_ROWS_CTE} SELECT station_id, date, {render_each("{0}", LEGACY_MEASURES)} FROM added
"""

LEGACY_SCHEMA_MIGRATION = f"""
SELECT station_id, date, {render_each(NAN_AS_NULL, LEGACY_MEASURES)},
    {render_each("NULL::DOUBLE AS {0}", OPTIONAL_MEASURES)}
FROM legacy_weather
"""

MIGRATE_THEN_INGEST = f"""
WITH {_LEGACY_NEW_ROWS_CTE} {LEGACY_SCHEMA_MIGRATION} UNION ALL BY NAME SELECT * FROM added
"""

LEGACY_TIMESTAMP_CONVERSION = f"""
WITH {LEGACY_READINGS_CTE}
SELECT station_id, date_text,
    CASE WHEN date_text IS NULL THEN 'undated' WHEN date IS NULL THEN 'bad' ELSE 'ok' END AS status,
    * EXCLUDE (station_id, date_text) {_CAST_WEATHER_CODE}
FROM legacy
"""

ARCHIVE_CONSOLIDATION = f"""
WITH {LEGACY_READINGS_CTE},
aligned AS (
    SELECT * {_CAST_WEATHER_CODE}, {render_each("NULL::DOUBLE AS {0}", OPTIONAL_MEASURES)}
    FROM legacy WHERE date IS NOT NULL
)
SELECT station_id, date, {ALL_MEASURES}
FROM aligned ANTI JOIN hourly_weather USING (station_id, date)
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY {MEASURE_SORT_KEYS}) = 1
"""

SEASONAL_MEAN_WRITEBACK = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

SEASONAL_MEAN_REFRESH = f"""
WITH {_NEW_ROWS_CTE}, {READINGS_CTE}
SELECT station_id, {SEASON_YEAR} AS season_year, {SEASON} AS season,
    count(*) FILTER (is_new) AS added_rows, avg(temperature_2m) FILTER (NOT is_new) AS old_mean,
    avg(temperature_2m) AS new_mean
FROM (SELECT *, false AS is_new FROM readings UNION ALL SELECT *, true FROM added)
GROUP BY ALL HAVING added_rows > 0
"""

_INTERPOLATED_MEASURES = [
    name for name in MEASURES if name not in ("weather_code", "rain", "precipitation")
]
_INTERPOLATION_BOUNDS = """
        max(n) FILTER ({0} IS NOT NULL) OVER back AS {0}_n0,
        min(n) FILTER ({0} IS NOT NULL) OVER ahead AS {0}_n1,
        last_value({0} IGNORE NULLS) OVER back AS {0}_v0,
        first_value({0} IGNORE NULLS) OVER ahead AS {0}_v1"""
_INTERPOLATED_VALUE = """coalesce({0}, CASE WHEN {0}_n1 - {0}_n0 <= 6
    THEN ({0}_v0 * ({0}_n1 - n) + {0}_v1 * (n - {0}_n0)) / ({0}_n1 - {0}_n0) END) AS {0}"""

HOURLY_ARCHIVE_CLEANING = f"""
WITH {READINGS_CTE},
grid AS (
    SELECT station_id,
        unnest(generate_series(date_trunc('hour', min(date)), max(date), INTERVAL 1 HOUR)) AS hour
    FROM readings GROUP BY station_id
),
hours AS (
    SELECT g.station_id, hour, epoch(hour) / 3600 AS n, count(date) AS readings,
        {render_each("first({0} ORDER BY date, {0}) FILTER ({0} IS NOT NULL) AS {0}")}
    FROM grid g LEFT JOIN readings r
        ON r.station_id = g.station_id AND date_trunc('hour', date) = hour
    GROUP BY g.station_id, hour
),
surrounded AS (
    SELECT *, {render_each(_INTERPOLATION_BOUNDS, _INTERPOLATED_MEASURES)}
    FROM hours
    WINDOW back AS (PARTITION BY station_id ORDER BY n ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
        ahead AS (PARTITION BY station_id ORDER BY n ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
)
SELECT station_id, hour AS date,
    {", ".join(_INTERPOLATED_VALUE.format(name) if name in _INTERPOLATED_MEASURES else name for name in MEASURES)}, readings,
    {render_each("coalesce({0} IS NULL AND {0}_n1 - {0}_n0 <= 6, false)::INT", _INTERPOLATED_MEASURES, " + ")}
        AS interpolated
FROM surrounded
"""
