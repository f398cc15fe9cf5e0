"""Column selection, and filtering of readings by completeness, time range and rank."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import batched
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from stationcast.functions.calendar import hourly_calendar_features
from stationcast.functions.missing import all_not_null, nan_to_null, nulls_last_key
from stationcast.schema import MEASURES, TEMPERATURE

CHART_MEASURES = (
    TEMPERATURE,
    "wind_speed_10m",
    "rain",
    "precipitation",
    "relative_humidity_2m",
)

# Time ranges for the report's hourly charts. Both bounds are inclusive.
CHART_SLICES = {
    "week": (datetime(2026, 1, 1), datetime(2026, 1, 7, 23)),
    "day": (datetime(2026, 1, 1), datetime(2026, 1, 2)),
}

# Number of Arrow batches whose dates a task compares at once (500,000 rows by default).
_COMPARED_BATCHES = 50


def get_measure_columns(readings: DataFrame) -> list[str]:
    """Return the measure columns present in `readings`, in table order."""
    return [name for name in MEASURES if name in readings.columns]


def get_numeric_columns(readings: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric columns to correlate, omitting `station_id` and those in `exclude`."""
    numeric_columns = [
        field.name
        for field in readings.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if name not in ("station_id", *exclude)]


def with_calendar_features(readings: DataFrame) -> DataFrame:
    """Add any calendar features and cyclical encodings missing from `readings`."""
    features = hourly_calendar_features("date")
    return readings.withColumns(
        {k: v for k, v in features.items() if k not in readings.columns}
    )


def get_sort_columns(readings: DataFrame) -> list[Column]:
    """Return a deterministic sort order: by time, with the measures as tiebreakers."""
    return [asc_nulls_last(name) for name in ("date", *get_measure_columns(readings))]


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose date and measures are all non-null."""
    return readings.filter(all_not_null(["date", *get_measure_columns(readings)]))


def select_time_slices(
    readings: DataFrame,
    slices: Mapping[str, tuple[datetime, datetime]] = CHART_SLICES,
    measures: Sequence[str] = CHART_MEASURES,
) -> DataFrame:
    """Select the readings in each named time range (bounds inclusive) in a single scan."""
    conditions = {
        name: col("date").between(
            *(lit(str(bound)).cast("timestamp_ntz") for bound in bounds)
        )
        for name, bounds in slices.items()
    }
    slice_names = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    return (
        readings.filter(reduce(or_, conditions.values()))
        .select(
            explode(slice_names).alias("slice_name"), "station_id", "date", *measures
        )
        .filter(col("slice_name").isNotNull())
    )


def take_first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered in `row_no`.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed key shuffles only a few rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_columns = [name for name in df.columns if name not in keys]
    ranked = df.withColumn("row_no", row_number).selectExpr(
        *keys, "row_no", *other_columns
    )
    return ranked.filter(col("row_no") <= n)


def _without_outdated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep all readings at their station's latest timestamp within each chunk of batches."""
    for chunk in batched(batches, _COMPARED_BATCHES):
        table = pa.Table.from_batches(chunk)
        max_dates = table.group_by("station_id", use_threads=False).aggregate(
            [("date", "max")]
        )
        station_indices = pc.index_in(table["station_id"], max_dates["station_id"])
        yield from table.filter(
            pc.equal(table["date"], max_dates["date_max"].take(station_indices))
        ).to_batches()


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading with a temperature, breaking ties by ascending measures.

    This is a plain aggregation, so it also works on streaming DataFrames. Aggregating a struct
    makes Spark sort all rows, so each task first drops readings superseded by a later one.
    """
    measures = get_measure_columns(readings)
    age = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - date").alias("age")
    sort_key = struct(
        age, "date", *[nulls_last_key(name).alias(name) for name in measures]
    )
    return (
        readings.filter(col("date").isNotNull() & col(TEMPERATURE).isNotNull())
        .mapInArrow(_without_outdated, readings.schema)
        .groupBy("station_id")
        .agg(F.min(sort_key).alias("latest"))
        .select(
            "station_id",
            "latest.date",
            *[
                nan_to_null(f"latest.{name}")
                .cast(readings.schema[name].dataType)
                .alias(name)
                for name in measures
            ],
        )
    )
