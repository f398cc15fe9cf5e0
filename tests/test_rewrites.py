"""Updates shuffle only the changed days and preserve all other rows in the affected partitions."""

import re

from stationcast.jobs import ingest, migration, seasonal
from stationcast.schema import RESPONSE_SCHEMA, SEASONAL_MEAN
from stationcast.sources.station_days import StationDays
from tests.compare import assert_same_rows, values
from tests.weather import (
    write_parquet,
    create_df,
    make_reading,
    make_response,
    generate_readings,
)


def assert_other_days_are_not_shuffled(written_plans: list[str]) -> None:
    (plan,) = (
        plan for plan in written_plans if re.search("wanted_run.*LeftAnti", plan)
    )
    above_anti_join = plan[: plan.index("LeftAnti")]
    assert (
        "Exchange" not in above_anti_join
        and "BroadcastHashJoin" in above_anti_join.splitlines()[-1]
    )


def test_station_days_split_matching_and_unmatched_rows(spark):
    rows = [
        *generate_readings(1, "1969-09-01", 300, 12),
        *generate_readings(2, "1969-09-01", 300, 12),
        make_reading(1, None),
    ]
    readings = create_df(spark, rows)
    predicate = "coalesce(pmod(unix_date(to_date(date)), 3) = station_id, false)"
    station_days = StationDays.of(readings.filter(predicate))
    assert_same_rows(station_days.select_from(readings), readings.filter(predicate))
    assert_same_rows(
        station_days.drop_from(readings), readings.filter(f"NOT {predicate}")
    )


def test_backfill_shuffles_only_changed_days(spark, tmp_path, trial, written_plans):
    times = [None, "2024-05-01", "2024-05-01", "2024-05-01 05:00", "2024-05-02"]
    readings_path = write_parquet(
        tmp_path / "rows", [make_reading(1, time, 1.0) for time in times]
    )
    migration.import_table(spark, readings_path, trial.table)
    response = make_response(1, 1, "2024-05-01", 2, rain=[2.0, 3.0])
    responses_path = write_parquet(
        tmp_path / "responses.parquet", [response], RESPONSE_SCHEMA
    )
    ingest.backfill(spark, responses_path, trial.table, trial.quarantine)
    assert values(trial.rows(), "rain") == [None, 2, 2, 3, None, None]
    assert_other_days_are_not_shuffled(written_plans)


def test_refresh_shuffles_only_affected_seasons(spark, tmp_path, trial, written_plans):
    times = [None, "2024-05-01", "2024-08-01", "2024-08-01"]
    readings_path = write_parquet(
        tmp_path / "rows", [make_reading(1, time, 1.0) for time in times]
    )
    migration.import_table(spark, readings_path, trial.table)
    seasonal.store_seasonal_means(spark, trial.table)
    response = make_response(1, 1, "2024-05-02", 1, temperature_2m=[3.0])
    responses_path = write_parquet(
        tmp_path / "responses.parquet", [response], RESPONSE_SCHEMA
    )
    ingest.ingest_responses(spark, responses_path, trial.table, trial.quarantine)
    seasonal.refresh_seasonal_means(spark, trial.table)
    assert values(trial.rows(), SEASONAL_MEAN) == [None, 2, 2, 1, 1]
    assert_other_days_are_not_shuffled(written_plans)
