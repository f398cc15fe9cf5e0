"""Archive cleaning shuffles rows once, regardless of their distribution across stations."""

import re

from stationcast.jobs.cleaning import clean_archive
from stationcast.operators.cleaning import resample_hourly
from stationcast.sources.table import Table
from tests.compare import assert_same_rows, values
from tests.weather import write_parquet, create_df, make_reading, generate_readings

ROWS = [
    *generate_readings(2, "2023-12-30", 4),
    make_reading(1, "2023-12-31 22:40", 9.0, rain=1.0),
    *[
        make_reading(1, "2023-12-31 22:10", temperature)
        for temperature in (3.0, 0.0, 0.0, None)
    ],
    make_reading(1, "2024-01-01 01:00", 6.0),
    make_reading(1, None, 5.0),
    make_reading(3, "2024-01-01 01:00", 1.0),
]


def test_resampled_rows_are_written_without_extra_shuffle(
    spark, tmp_path, trial, written_plans
):
    clean_archive(
        spark, write_parquet(tmp_path / "rows", ROWS), trial.table, trial.quarantine
    )
    (plan,) = (plan for plan in written_plans if "Window" in plan)
    assert re.findall(r"\bExchange (\w+)", plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    table = Table.open(spark, trial.table)
    assert set(table.folder_counts()) == table.partitions_of(table.read())
    assert values(table.read().filter("station_id = 1"), "temperature_2m") == [
        0,
        2,
        4,
        6,
    ]


def test_preaggregating_skewed_stations_gives_same_result(spark, monkeypatch):
    readings = create_df(spark, ROWS)
    expected = resample_hourly(readings).toArrow()
    monkeypatch.setattr("stationcast.operators.cleaning.CROWDED_READINGS", 3)
    assert_same_rows(resample_hourly(readings), expected)
