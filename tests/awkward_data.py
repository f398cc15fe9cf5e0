"""A small synthetic dataset of edge cases."""

import json
import math
import random
from pathlib import Path

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from stationcast.schema import (
    LANDED_LINE_SCHEMA,
    MEASURES,
    OPTIONAL_MEASURES,
    RESPONSE_SCHEMA,
    STATION_SCHEMA,
)
from tests.weather import (
    write_parquet,
    parse_timestamp,
    to_epoch_seconds,
    make_reading,
    make_response,
    generate_readings,
)

NAN = math.nan

LEGACY_SCHEMA = StructType().add("station_id", LongType()).add("date", StringType())
for measure in MEASURES:
    if measure not in OPTIONAL_MEASURES:
        LEGACY_SCHEMA.add(measure, DoubleType())

EVENT_SCHEMA = (
    StructType()
    .add("event_type", StringType())
    .add("ts", TimestampNTZType())
    .add("value", DoubleType())
)

UNPARSEABLE_DATES = (
    "",
    "NaT",
    "2024-03-01",
    " 2024-03-01 00:00:00",
    "2024-03-01 00:00:00\n",
    "2024-03-01T00:00:00",
    "2024-03-01 00:00:00+00:00",
    "01/03/2024 00:00",
    "2024-3-1 0:00:00",
    "2023-02-29 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "２０２４-03-01 00:00:00",
)


def hourly_rows() -> list[dict]:
    rng = random.Random(1)
    long_history = [
        (
            row | dict.fromkeys(OPTIONAL_MEASURES)
            if row["date"] < parse_timestamp("2023-05-01")
            else row
        )
        for row in generate_readings(1, "2023-02-01", 1150)
        if not parse_timestamp("2024-07-20")
        <= row["date"]
        < parse_timestamp("2024-07-22")
    ]
    dst_transition_rows = generate_readings(2, "2024-03-10", 40, step_hours=1)
    for row in rng.sample(long_history + dst_transition_rows, 300):
        name = rng.choice(MEASURES)
        row[name] = None if name == "weather_code" else rng.choice([None, NAN, -0.0])
    constant_values = {"temperature_2m": 12.3, "cloud_cover": 100.0}
    missing_values = {"wind_speed_10m": None, "surface_pressure": NAN}
    duplicate_row = dst_transition_rows[100]
    rows = [
        *long_history,
        *dst_transition_rows,
        *[duplicate_row] * 400,
        *[
            duplicate_row | {"temperature_2m": value}
            for value in (1.5, 2.5, 2.5, None, NAN)
        ],
        duplicate_row | {"date": parse_timestamp("2024-03-15 10:00:00.250")},
        duplicate_row | {"date": parse_timestamp("2024-03-15 10:05")},
        *[row | {"date": None} for row in dst_transition_rows[:30]],
        make_reading(2, "2024-04-25"),
        *[make_reading(3, None, value) for value in (4.0, 6.0, None)],
        *generate_readings(4, "2026-01-02", 1, step_hours=24),
        *[row | constant_values for row in generate_readings(5, "2025-12-10", 30)],
        *[
            row | {"temperature_2m": None}
            for row in generate_readings(6, "2025-01-01", 12)
        ],
        *[row | missing_values for row in generate_readings(7, "1969-12-15", 30)],
        *[
            row | {"temperature_2m": 20 + row["temperature_2m"] / 1000}
            for row in generate_readings(-8, "2016-06-16", 9, step_hours=1, decimals=9)
        ],
        *[
            row | {"dew_point_2m": None} if row["date"].month == 7 else row
            for row in generate_readings(2**40, "2025-05-20", 100)
        ],
    ]
    rng.shuffle(rows)
    return rows


def legacy_rows() -> list[dict]:
    readings = generate_readings(2, "2024-02-01", 45) + generate_readings(
        20, "2024-03-25", 12, step_hours=1
    )
    rows = [row | {"date": str(row["date"])} for row in readings]
    return [
        *rows,
        rows[0],
        rows[1] | {"temperature_2m": NAN},
        rows[2] | {"temperature_2m": -20.0, "weather_code": 2.9},
        rows[3] | {"date": "2024-02-01 19:30:00", "weather_code": NAN},
        *[rows[4] | {"date": text} for text in (None, None, "", *UNPARSEABLE_DATES)],
    ]


def response_rows() -> list[dict]:
    all_measures = dict.fromkeys(MEASURES, [1.0, 2.9, NAN, None])
    three_values = [1.0, 2.0, 3.0]
    duplicate_response = make_response(
        1, 9, "2024-03-31 01:00", 3, temperature_2m=three_values
    )
    return [
        duplicate_response,
        duplicate_response,
        make_response(2, 9, "2024-03-31 02:00", 4, "2026-05-01", **all_measures),
        make_response(
            3, 9, "2024-03-31 03:00", 4, "2026-05-01", rain=[7.0, 8.0, 9.0, None]
        ),
        make_response(4, 1, "2023-03-01 05:00", 4, **all_measures),
        make_response(5, 1, "2025-12-31 22:00", 4, "2026-06-10", **all_measures),
        make_response(6, 1, "2026-06-07 22:00", 4, "2026-06-11", **all_measures),
        make_response(7, 2, "2024-03-14 03:00", 3, temperature_2m=[0.0, 2.5, 9.0]),
        make_response(8, 2, "2024-03-14 04:00", 4, "2026-06-12", **all_measures),
        make_response(
            9, 7, "1969-12-31 23:00", 2, end_s=3601, temperature_2m=three_values
        ),
        make_response(10, 20, "2024-03-31 01:30", 1, step_s=900, **all_measures),
        make_response(11, 9, "2024-01-01", 2, temperature_2m=three_values),
        make_response(
            12, 9, "2024-01-01", 3, temperature_2m=three_values, dew_point_2m=[]
        ),
        make_response(13, 9, "2024-01-01", 3),
        make_response(14, 9, "2024-01-01", 3, step_s=0, rain=three_values),
        make_response(15, 9, "2024-01-01", 3, step_s=None, rain=three_values),
        make_response(16, 9, "2024-01-01", -3, step_s=-3600, rain=three_values),
        make_response(17, 9, "2024-01-01", 3, start_s=None, rain=three_values),
        make_response(18, 9, "2024-01-01", 0, rain=[]),
        make_response(19, 9, "2024-01-01", 3, end_s=2**62, step_s=1, rain=three_values),
    ]


def landing_json_line(**overrides) -> str:
    start_s = to_epoch_seconds("2024-03-31 01:00")
    time_axis = {"start_s": start_s, "end_s": start_s + 7200, "step_s": 3600}
    defaults = {
        "station_id": 9,
        "fetched_s": 5,
        **time_axis,
        "temperature_2m": [1, 2.5],
    }
    return json.dumps(defaults | overrides, ensure_ascii=False)


def landing_rows() -> list[dict]:
    # The malformed lines and service error messages are synthetic.
    bodies = [
        landing_json_line(),
        landing_json_line(),
        landing_json_line(
            temperature_2m=[None, 0.5],
            weather_code=[3.9, None],
            note={"lieu": ["Orée"]},
        ),
        landing_json_line(station_id=10, fetched_s=9, error=False),
        landing_json_line(
            station_id=10,
            fetched_s=8,
            temperature_2m=None,
            rain=[0, None],
            error="true",
        ),
        "",
        " \t",
        "null",
        "<html>unavailable</html>",
        landing_json_line()[:-9],
        landing_json_line() + landing_json_line(),
        f"[{landing_json_line()}]",
        landing_json_line(step_s="3600"),
        landing_json_line(station_id=9.5),
        landing_json_line(rain=["0.1", 0]),
        landing_json_line(rain=0.1),
        '{"error": true, "reason": "quota"}',
        landing_json_line(station_id=11, error=True),
        landing_json_line(station_id=None, Station_id=9),
        "{}",
        landing_json_line(step_s=0),
        landing_json_line(temperature_2m=None),
        landing_json_line(rain=[]),
    ]
    return [
        {
            "line_id": -line_number,
            "file_name": f"made-up-{line_number % 3}.jsonl",
            "body": body,
        }
        for line_number, body in enumerate(bodies, 1)
    ]


def station_rows() -> list[dict]:
    stations = [
        (1, "Valbrume", 48.8, 2.3),
        (2, None, -90.0, 180.0),
        (3, " ÉTANG-HAUT ", 90.1, 0.0),
        (4, "Valbrume", NAN, 0.0),
        (-8, "Rochegrise", 43.0, 5.0),
        (30, "Clairpré", 45.0, None),
        (31, "Hautvent", 45.0, 1.0),
    ]
    return [dict(zip(STATION_SCHEMA.names, station)) for station in stations]


def event_rows() -> list[dict]:
    events = [
        ("gust", "2024-01-01 23:59:59", 1.0),
        ("gust", "2024-01-04 00:00:00", NAN),
        ("Gust ", "2024-01-02 12:00:00", -2.0),
        ("undated", None, 1.0),
        (None, "2024-01-02 12:00:00", 5.0),
    ]
    return [
        {"event_type": event_type, "ts": ts and parse_timestamp(ts), "value": value}
        for event_type, ts, value in events
    ]


def write_edge_case_tables(folder: Path) -> str:
    write_parquet(folder / "hourly_weather.parquet", hourly_rows())
    write_parquet(folder / "legacy_weather.parquet", legacy_rows(), LEGACY_SCHEMA)
    write_parquet(
        folder / "archive_responses.parquet", response_rows(), RESPONSE_SCHEMA
    )
    write_parquet(folder / "landed_lines.parquet", landing_rows(), LANDED_LINE_SCHEMA)
    write_parquet(folder / "stations.parquet", station_rows(), STATION_SCHEMA)
    write_parquet(folder / "events.parquet", event_rows(), EVENT_SCHEMA)
    return str(folder)
