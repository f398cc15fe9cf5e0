"""Lagged correlations between a target and other columns.

Lags are row offsets, so each station's readings must be sorted. A window would sort a whole station
in one task. Instead, the readings are range-partitioned, which splits a large station into evenly
sized segments. Each task reduces its segments to moments plus a few boundary rows at either end.
Adjacent segments are then merged, adding the pairs that cross the partition boundary.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, spark_partition_id

from stationcast.functions.statistics import pearson
from stationcast.operators.moments import (
    MOMENT_COLUMNS,
    cast_to_doubles,
    compute_central_moments,
    explode_moments,
    pool,
    compute_shifted_powers,
    iter_series_chunks,
)
from stationcast.operators.selection import (
    filter_complete_readings,
    get_numeric_columns,
    get_sort_columns,
)
from stationcast.operators.windows import STATION_KEY
from stationcast.schema import TEMPERATURE
from stationcast.session import get_shuffle_partitions

# Maximum number of segments merged by one task; more segments require another merge pass.
MERGE_FAN_IN = 256

_SEGMENT_FIELDS = "moments ARRAY<DOUBLE>, head ARRAY<DOUBLE>, tail ARRAY<DOUBLE>"


class _Segment(NamedTuple):
    moments: np.ndarray
    head: np.ndarray
    tail: np.ndarray

    def as_row(self) -> dict[str, list]:
        return {name: [values.ravel()] for name, values in self._asdict().items()}


@dataclass(frozen=True)
class _LagPairer:
    """Pairs the target (column 0) with the other `width` columns at each row offset in `lags`."""

    lags: tuple[int, ...]
    width: int

    @property
    def reach(self) -> int:
        return max(1, *map(abs, self.lags))

    def moments(self, rows: np.ndarray, cut: int | None = None) -> np.ndarray:
        """Compute the moments of all pairs in `rows`, or only those crossing row index `cut`."""
        powers, origin = compute_shifted_powers(rows)
        y = powers[:, :, 0].T.copy()
        x = powers[:, :, 1:].reshape(len(rows), -1).copy()
        sums = np.zeros((3, 3, len(self.lags), self.width))
        for index, lag in enumerate(self.lags):
            offset = abs(lag)
            start, end = 0, len(rows) - offset
            if cut is not None:
                start, end = max(cut - offset, 0), min(cut, end)
            if start < end:
                earlier = slice(start, end)
                later = slice(start + offset, end + offset)
                y_rows, x_rows = (earlier, later) if lag >= 0 else (later, earlier)
                sums[:, :, index] = (y[:, y_rows] @ x[x_rows]).reshape(3, 3, -1)
        return compute_central_moments(sums, origin[1:], origin[0])

    def summarize(self, rows: np.ndarray) -> _Segment:
        return _Segment(self.moments(rows), rows[: self.reach], rows[-self.reach :])

    def join(self, left: _Segment, right: _Segment) -> _Segment:
        boundary_moments = self.moments(
            np.concatenate([left.tail, right.head]), cut=len(left.tail)
        )
        return _Segment(
            pool(pool(left.moments, boundary_moments), right.moments),
            np.concatenate([left.head, right.head])[: self.reach],
            np.concatenate([left.tail, right.tail])[-self.reach :],
        )

    def restore(
        self, moments: pa.ListScalar, *boundary_rows: pa.ListScalar
    ) -> _Segment:
        return _Segment(
            moments.values.to_numpy().reshape(len(MOMENT_COLUMNS), -1, self.width),
            *(
                rows.values.to_numpy().reshape(-1, self.width + 1)
                for rows in boundary_rows
            ),
        )


def range_partition_readings(
    readings: DataFrame, num_partitions: int, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Range-partition and sort `readings` by series and time into similarly sized partitions.

    Duplicate rows are interchangeable, so they may be split across partitions: the input
    partition id is used as a tiebreaker in the range key.
    """
    sort_columns = [*keys, *get_sort_columns(readings)]
    return (
        readings.withColumn("input", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_columns, "input")
        .sortWithinPartitions(*sort_columns)
        .drop("input")
    )


def compute_lagged_moments(
    readings: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int],
    target: str = TEMPERATURE,
    join_at_once: int = MERGE_FAN_IN,
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Compute the moments of (x[t + lag], target[t]) per series, column `x` and `lag_rows`."""
    pairer = _LagPairer(tuple(lags), len(columns))
    schema = f"{readings.select(*keys).schema.toDDL()}, {_SEGMENT_FIELDS}"

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for series_key, chunks in iter_series_chunks(batches, keys):
            segment = reduce(pairer.join, map(pairer.summarize, chunks))
            yield pa.record_batch(series_key | segment.as_row())

    def merge_segments(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        segment_columns = group.sort_by("position").select(_Segment._fields).columns
        segment = reduce(pairer.join, map(pairer.restore, *segment_columns))
        series_key = {name: group[name][:1] for name in keys}
        return pa.table(series_key | segment.as_row() | {"position": [key[-1]]})

    num_partitions = get_shuffle_partitions(readings.sparkSession)
    segments = (
        range_partition_readings(readings, num_partitions, keys)
        .selectExpr(*keys, *cast_to_doubles([target, *columns]))
        .mapInArrow(summarize_partition, schema)
        .withColumn("position", spark_partition_id())
    )
    while num_partitions > 1:
        adjacent_segments = segments.groupBy(
            *keys, floor(col("position") / join_at_once)
        )
        segments = adjacent_segments.applyInArrow(
            merge_segments, f"{schema}, position BIGINT"
        )
        num_partitions = math.ceil(num_partitions / join_at_once)
    labels = [f"('{name}' AS x, {lag} AS lag_rows)" for lag in lags for name in columns]
    return explode_moments(segments, labels, keys)


def correlate_ahead(
    readings: DataFrame,
    columns: Sequence[str] = (),
    leads: Sequence[int] = (1, 24),
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Compute Pearson's `r` between temperature and each column `x`, `lead_rows` readings later.

    Uses all numeric columns by default.
    """
    columns = columns or get_numeric_columns(readings, exclude=keys)
    return compute_lagged_moments(readings, columns, leads, keys=keys).select(
        *keys, "x", col("lag_rows").alias("lead_rows"), "pairs", pearson()
    )


def cross_correlate(
    readings: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int],
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Compute the cross-correlation of each `measure` with temperature over complete readings.

    Unlike `correlate_ahead`, every lag is normalized by the mean, variance and length of the full
    series, taken from lag 0. A positive lag pairs temperature with a later value of the measure.
    """
    lag_window = Window.partitionBy(*keys, "x").orderBy(F.abs("lag_rows"))
    series_stats = {
        name: first(name).over(lag_window)
        for name in ("pairs", "mean_x", "mean_y", "var_x", "var_y")
    }
    mean_correction = (col("mean_x") - series_stats["mean_x"]) * (
        col("mean_y") - series_stats["mean_y"]
    )
    covariance = (col("cov") + mean_correction) * col("pairs") / series_stats["pairs"]
    return (
        compute_lagged_moments(
            filter_complete_readings(readings), columns, sorted({0, *lags}), keys=keys
        )
        .filter("pairs > 0")
        .withColumns({**series_stats, "cov": covariance})
        .filter(f"lag_rows IN ({', '.join(map(str, lags))})")
        .withColumnsRenamed({"x": "measure", "pairs": "readings"})
        .select(*keys, "measure", "lag_rows", "readings", pearson())
    )


def cross_correlate_pressure(readings: DataFrame, max_lag: int = 96) -> DataFrame:
    """Cross-correlate temperature with surface pressure 0 to `max_lag` readings later."""
    return cross_correlate(readings, ["surface_pressure"], range(max_lag + 1)).drop(
        "measure"
    )
