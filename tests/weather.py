"""Helpers for generating synthetic weather test data."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from stationcast.schema import HOURLY_SCHEMA, MEASURES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_epoch_seconds(text: str) -> int:
    return (parse_timestamp(text) - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_reading(
    station: int, time: str | None, temperature: float | None = None, **measures
) -> dict:
    return dict(
        station_id=station,
        date=time and parse_timestamp(time),
        temperature_2m=temperature,
        **measures
    )


def generate_readings(
    station: int, start: str, days: int, step_hours: int = 6, decimals: int = 1
) -> list[dict]:
    """Generate fully populated readings with yearly and daily seasonality and AR(1) temperature anomalies."""
    rng = np.random.default_rng(abs(station))
    rows = []
    anomaly = 0.0
    for hour_offset in range(0, days * 24, step_hours):
        time = parse_timestamp(start) + timedelta(hours=hour_offset)
        if hour_offset % 24 == 0:
            anomaly = 0.7 * anomaly + rng.normal(0, 1.5)
        yearly_cycle = -np.cos(2 * np.pi * (time.timetuple().tm_yday - 20) / 365.25)
        daily_cycle = -np.cos(2 * np.pi * time.hour / 24)
        temperature = (
            15 + 13 * yearly_cycle + 5 * daily_cycle + anomaly + rng.normal(0, 0.3)
        )
        precipitation = rng.exponential(2) * (rng.random() < 0.1)
        values = (
            temperature,
            temperature - rng.uniform(0, 3),
            61 if precipitation else int(rng.integers(4)),
            rng.gamma(3, 4),
            precipitation * (temperature > 0),
            precipitation,
            70 - 15 * daily_cycle + rng.normal(0, 5),
            rng.uniform(0, 100),
            1005 + 2 * anomaly + rng.normal(),
            temperature - rng.uniform(2, 8),
            max(daily_cycle, 0) * (500 + 300 * yearly_cycle),
        )
        measures = {
            name: round(value, decimals) for name, value in zip(MEASURES, values)
        }
        rows.append({"station_id": station, "date": time, **measures})
    return rows


def make_response(
    response_id: int,
    station: int,
    start: str,
    hours: int,
    fetched_at: str = "2026-06-01",
    **fields
) -> dict:
    """Build an hourly response record. Measures omitted from `fields` are null."""
    return {
        "response_id": response_id,
        "station_id": station,
        "fetched_at": parse_timestamp(fetched_at),
        "start_s": to_epoch_seconds(start),
        "end_s": to_epoch_seconds(start) + 3600 * hours,
        "step_s": 3600,
    } | fields


def create_arrow_table(
    rows: Iterable[Mapping], schema: StructType = HOURLY_SCHEMA
) -> pa.Table:
    fields = [
        (field.name, _ARROW_TYPES[field.dataType.simpleString()]) for field in schema
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = HOURLY_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(
    path, rows: Iterable[Mapping], schema: StructType = HOURLY_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def create_daily_df(
    spark: SparkSession, start: str = "2024-01-01", **columns: list
) -> DataFrame:
    """Create a DataFrame of consecutive days for one station from a list of values per column."""
    arrays = {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    num_rows = len(next(iter(arrays.values())))
    dates = [
        parse_timestamp(start).date() + timedelta(days=offset)
        for offset in range(num_rows)
    ]
    return spark.createDataFrame(
        pa.table({"station_id": [1] * num_rows, "date": dates, **arrays})
    )
