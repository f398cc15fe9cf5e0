"""Geospatial operators: region assignment and nearest-station search."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    radians,
    sin,
    sqrt,
    struct,
    to_date,
)

from stationcast.operators.quality import split_by_coordinate_validity
from stationcast.schema import TEMPERATURE
from stationcast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
TIE_TOLERANCE_KM = 1e-6
REGION_KEY = ("cell_lat", "cell_lon")

# Cells per axis unit for each nested grid, from a few dozen cells in total to cells ~100 m wide.
_GRID_RESOLUTIONS = (2, 16, 128, 1024, 8192, 65536)
_AXES = "xyz"


def assign_station_regions(stations: DataFrame) -> DataFrame:
    """Assign each station with valid coordinates to a one-degree grid cell."""
    valid_stations, _ = split_by_coordinate_validity(stations)
    return valid_stations.selectExpr(
        "station_id",
        "int(floor(latitude)) AS cell_lat",
        "int(floor(longitude)) AS cell_lon",
    )


def find_nearest_sources(targets: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the `source_id` and `distance_km` of the nearest source for each target.

    Both inputs need `station_id` and valid coordinates. Ties are broken by the smallest source id.

    The search runs over successively finer 3D grids, which have no discontinuity at the poles or
    the date line. Each level prunes cells that cannot contain a closer source than the best so far,
    so a target is compared with a few cells per level, at any distance, rather than every source.
    """
    points = sources.groupBy(_to_unit_vector().alias("point")).agg(
        F.min("station_id").alias("source_id")
    )
    points = materialize(points, "source-points")
    target, point, low, high = map(col, ("place", "point", "low", "high"))
    target_window = Window.partitionBy("station_id")
    candidates = targets.select("station_id", _to_unit_vector().alias("place"))
    candidates = candidates.withColumn("parent", _to_grid_cell(target, 0))

    for parent_resolution, resolution in zip(
        (0, *_GRID_RESOLUTIONS), _GRID_RESOLUTIONS
    ):
        cells = _to_grid_cell(point, parent_resolution).alias("parent"), _to_grid_cell(
            point, resolution
        ).alias("cell")
        bounding_boxes = points.groupBy(*cells).agg(
            _build_vector(lambda axis: F.min(point[axis])).alias("low"),
            _build_vector(lambda axis: F.max(point[axis])).alias("high"),
            F.min(point).alias("member"),
        )
        closest = _build_vector(
            lambda axis: greatest(low[axis], least(high[axis], target[axis]))
        )
        candidates = (
            candidates.join(bounding_boxes, "parent")
            .withColumn(
                "to_beat",
                F.min(_chord_distance(target, col("member"))).over(target_window),
            )
            .filter(
                _chord_distance(target, closest)
                <= col("to_beat") + 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM
            )
            .select("station_id", "place", col("cell").alias("parent"))
        )

    antipode = _build_vector(lambda axis: -target[axis])
    central_angle = 2 * atan2(
        _chord_distance(target, point), _chord_distance(antipode, point)
    )
    return (
        candidates.join(
            points.withColumn("parent", _to_grid_cell(point, _GRID_RESOLUTIONS[-1])),
            "parent",
        )
        .withColumn("distance_km", EARTH_RADIUS_KM * central_angle)
        .withColumn("least", F.min("distance_km").over(target_window))
        .filter(col("distance_km") <= col("least") + TIE_TOLERANCE_KM)
        .groupBy("station_id")
        .agg(F.min(struct("source_id", "distance_km")).alias("nearest"))
        .select("station_id", "nearest.*")
    )


def find_nearest_reporting_stations(
    stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Match each registered station to the nearest one with temperature data, possibly itself.

    `source_id`, `distance_km` and `source_last_day` are null if the station has no valid
    coordinates or no source exists.
    """
    valid_stations, _ = split_by_coordinate_validity(stations)
    last_days = (
        readings.dropna(subset=["date", TEMPERATURE])
        .groupBy("station_id")
        .agg(to_date(F.max("date")).alias("source_last_day"))
    )
    sources = materialize(
        valid_stations.join(last_days, "station_id"), "reporting-stations"
    )
    self_matches = sources.selectExpr(
        "station_id", "station_id AS source_id", "0D AS distance_km"
    )
    nearest_matches = find_nearest_sources(
        valid_stations.join(sources, "station_id", "left_anti"), sources
    )
    matches = self_matches.unionByName(nearest_matches).join(
        sources.selectExpr("station_id AS source_id", "source_last_day"), "source_id"
    )
    return stations.select("station_id", "commune").join(matches, "station_id", "left")


def _build_vector(component_fn: Callable[[str], Column]) -> Column:
    return struct(*[component_fn(axis).alias(axis) for axis in _AXES])


def _to_unit_vector() -> Column:
    lat = radians("latitude")
    lon = radians("longitude")
    components = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return _build_vector(dict(zip(_AXES, components)).get)


def _to_grid_cell(point: Column, resolution: int) -> Column:
    return _build_vector(lambda axis: floor(point[axis] * resolution))


def _chord_distance(a: Column, b: Column) -> Column:
    return sqrt(sum((a[axis] - b[axis]) ** 2 for axis in _AXES))
