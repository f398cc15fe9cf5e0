"""Test the nearest-source search against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from stationcast.operators.geography import (
    EARTH_RADIUS_KM,
    find_nearest_sources,
    find_nearest_reporting_stations,
)
from stationcast.schema import STATION_SCHEMA
from tests.weather import create_df, parse_timestamp, make_reading


def generate_random_coordinates(
    count: int, lat_range: tuple, lon_range: tuple, seed: int
) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        {
            "latitude": rng.uniform(*lat_range, count),
            "longitude": rng.uniform(*lon_range, count),
        }
    )


def test_nearest_source_matches_brute_force_for_dense_and_sparse_sources(spark):
    world = ((-90, 90), (-180, 180))
    town = ((45, 45.01), (3, 3.01))
    pole = ((89, 90), (-180, 180))
    sources, targets = (
        pd.concat(parts, ignore_index=True).reset_index(names="station_id")
        for parts in (
            [
                generate_random_coordinates(600, *town, 1),
                generate_random_coordinates(40, *world, 2),
                generate_random_coordinates(10, *pole, 3),
            ],
            [
                generate_random_coordinates(100, *town, 4),
                generate_random_coordinates(300, *world, 5),
                generate_random_coordinates(30, *pole, 6),
            ],
        )
    )
    lat, lon = (
        np.radians(targets[[name]].to_numpy()) for name in ("latitude", "longitude")
    )
    source_lat, source_lon = (
        np.radians(sources[name].to_numpy()) for name in ("latitude", "longitude")
    )
    lon_term = np.cos(lat) * np.cos(source_lat) * np.sin((source_lon - lon) / 2) ** 2
    distances_km = (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.sin((source_lat - lat) / 2) ** 2 + lon_term))
    )

    nearest = find_nearest_sources(
        spark.createDataFrame(targets), spark.createDataFrame(sources)
    )
    nearest = nearest.toPandas().sort_values("station_id")
    assert list(nearest.source_id) == list(distances_km.argmin(axis=1))
    assert list(nearest.distance_km) == pytest.approx(
        distances_km.min(axis=1), abs=1e-6
    )


def test_source_matches_itself_and_ties_resolve_to_smallest_id(spark):
    locations = [
        (1, 0.0, 180.0),
        (2, 0.0, -179.0),
        (3, 0.0, 179.0),
        (4, 0.0, 179.0),
        (5, 91.0, 0.0),
    ]
    stations = spark.createDataFrame(
        [(n, None, *coords) for n, *coords in locations], STATION_SCHEMA
    )
    rows = [make_reading(n, f"2024-05-0{n} 12:00", 1.0) for n in (2, 3, 4, 5)]
    readings = create_df(
        spark, [*rows, make_reading(1, None, 1.0), make_reading(2, "2025-01-01")]
    )
    date_by_station = {n: parse_timestamp(f"2024-05-0{n}").date() for n in (2, 3, 4)}
    assert [
        row[2:]
        for row in sorted(find_nearest_reporting_stations(stations, readings).collect())
    ] == [
        (2, pytest.approx(111.194927), date_by_station[2]),
        *[(n, 0, date_by_station[n]) for n in (2, 3, 4)],
        (None, None, None),
    ]
