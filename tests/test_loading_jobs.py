"""Test ingestion and migration jobs: reports, quarantining, idempotency and crash recovery."""

from datetime import date

import pytest

from stationcast.jobs import ingest, migration, seasonal
from stationcast.operators.seasons import with_seasonal_mean
from stationcast.schema import OPTIONAL_MEASURES, RESPONSE_SCHEMA, SEASONAL_MEAN
from stationcast.sources.landed import validate_lines, land_lines
from stationcast.sources.table import Table, read_table
from tests.awkward_data import UNPARSEABLE_DATES, landing_json_line
from tests.compare import assert_same_rows, values
from tests.weather import write_parquet, parse_timestamp, make_reading, make_response

STORED_ROWS = [
    make_reading(1, "2022-07-01 00:00", 30.0),
    make_reading(1, "2023-12-25 00:00", 4.0),
    make_reading(1, "2024-01-01 01:00", 1.0),
    make_reading(1, "2024-01-01 02:00"),
]


@pytest.fixture
def stored(spark, tmp_path, trial):
    migration.import_table(
        spark, write_parquet(tmp_path / "stored.parquet", STORED_ROWS), trial.table
    )
    return trial


@pytest.fixture
def source(tmp_path) -> str:
    responses = [
        make_response(1, 1, "2024-01-01 01:00", 3, temperature_2m=[5.0, 6.0, 7.0]),
        make_response(2, 1, "2024-01-01 01:00", 9, temperature_2m=[5.0]),
        make_response(
            3, 1, "2024-01-01", 1, start_s=10**15, end_s=10**15 + 1, rain=[0.0]
        ),
    ]
    return write_parquet(tmp_path / "responses.parquet", responses, RESPONSE_SCHEMA)


def test_ingest_appends_only_new_timestamps_even_after_crash(
    spark, source, stored, crash
):
    args = (spark, source, stored.table, stored.quarantine)
    with crash(stored.table):
        ingest.ingest_responses(*args)
    assert ingest.ingest_responses(*args).added_rows == 1
    rerun = ingest.ingest_responses(*args)
    assert (rerun.added_rows, rerun.quarantined) == (0, 0)
    assert values(stored.rows(), "temperature_2m") == [30, 4, 1, None, 7]
    reasons = values(read_table(spark, stored.quarantine), "reason", "response_id")
    assert reasons == ["bad_length", "out_of_range"]


def test_ingest_landed_creates_table_and_is_idempotent(spark, tmp_path, trial):
    # The second line is a synthetic malformed record.
    (tmp_path / "fetch.jsonl").write_text(f"{landing_json_line()}\r\n{{broken\n\n")
    args = (spark, str(tmp_path), trial.table, trial.quarantine)
    first = ingest.ingest_landed(*args)
    second = ingest.ingest_landed(*args)
    assert [(run.added_rows, run.quarantined) for run in (first, second)] == [
        (2, 2),
        (0, 0),
    ]
    quarantined = read_table(spark, trial.quarantine).select("body", "reason").collect()
    assert dict(quarantined) == {"": "blank", "{broken": "malformed"}


def test_validate_lines_requires_strict_json(spark):
    # These almost-valid JSON lines are synthetic test data.
    line = landing_json_line()
    bodies = [
        f"{line} x",
        f'{line},"seal":1}}',
        line.replace('"', "'"),
        line.replace("2.5", "NaN"),
    ]
    validated_df = validate_lines(
        spark.createDataFrame([(body,) for body in bodies], "body STRING")
    )
    assert values(validated_df, "verdict", "body") == ["malformed"] * 4


def test_backfill_is_idempotent_and_rewrites_only_affected_year(
    spark, source, stored, crash
):
    args = (spark, source, stored.table, stored.quarantine)
    before = Table.open(spark, stored.table)
    with crash(stored.table):
        ingest.backfill(*args)
    runs = [ingest.backfill(*args), ingest.backfill(*args)]
    assert [(run.filled_rows, run.inserted_rows) for run in runs] == [(1, 1), (0, 0)]
    after = Table.open(spark, stored.table)
    assert after.version == before.version + 1
    assert values(after.read(), "temperature_2m") == [30, 4, 1, 6, 7]
    assert values(after.written_since(before), "temperature_2m") == [1, 6, 7]


def test_ingest_reports_dropped_measures_until_legacy_table_is_migrated(
    spark, awkward_data, source, trial, caplog
):
    migration.import_table(spark, f"{awkward_data}/legacy_weather.parquet", trial.table)
    args = (spark, source, trial.table, trial.quarantine)
    assert ingest.ingest_responses(*args).dropped_measures == list(OPTIONAL_MEASURES)
    assert "a migration is due" in caplog.text
    assert migration.migrate(spark, trial.table).added_columns == list(
        OPTIONAL_MEASURES
    )
    assert migration.migrate(spark, trial.table).added_columns == []
    rerun = ingest.ingest_responses(*args)
    assert (rerun.added_rows, rerun.dropped_measures) == (0, [])


def test_migrate_adds_missing_columns_to_partially_migrated_table(spark, stored):
    table = Table.open(spark, stored.table)
    table.replace(table.read().drop(*OPTIONAL_MEASURES[2:]))
    report = migration.migrate(spark, stored.table)
    assert report.columns_after == [*report.columns_before, *OPTIONAL_MEASURES[2:]]


def test_consolidate_is_idempotent(spark, awkward_data, stored):
    args = (
        spark,
        f"{awkward_data}/legacy_weather.parquet",
        stored.table,
        stored.quarantine,
    )
    first = migration.consolidate(*args)
    second = migration.consolidate(*args)
    assert (first.quarantined, second.quarantined) == (len(UNPARSEABLE_DATES) + 1, 0)
    assert (stored.rows().count(), second.added_rows) == (
        len(STORED_ROWS) + first.added_rows,
        0,
    )


def test_store_seasonal_means_is_idempotent(spark, stored):
    seasonal.store_seasonal_means(spark, stored.table)
    first_run_df = stored.rows()
    seasonal.store_seasonal_means(spark, stored.table)
    assert values(first_run_df, SEASONAL_MEAN) == [30, 2.5, 2.5, 2.5]
    assert_same_rows(stored.rows(), first_run_df)


def test_refresh_updates_winter_across_year_boundary(spark, source, stored, crash):
    seasonal.store_seasonal_means(spark, stored.table)
    ingest.ingest_responses(spark, source, stored.table, stored.quarantine)
    before_refresh = Table.open(spark, stored.table)
    with crash(stored.table):
        seasonal.refresh_seasonal_means(spark, stored.table)
    changes = seasonal.refresh_seasonal_means(spark, stored.table)
    assert changes.collect() == [(1, 2024, "Hiver", 1, 2.5, 4.0)]
    assert values(stored.rows(), SEASONAL_MEAN) == [30, 4, 4, 4, 4]
    assert Table.open(spark, stored.table).written_since(before_refresh).count() == 4
    assert seasonal.refresh_seasonal_means(spark, stored.table).collect() == []


def test_refresh_includes_backfilled_rows(spark, source, stored):
    seasonal.update_seasonal_means(spark, stored.table)
    ingest.backfill(spark, source, stored.table, stored.quarantine)
    seasonal.update_seasonal_means(spark, stored.table)
    assert_same_rows(stored.rows(), with_seasonal_mean(stored.rows()))


def test_single_station_dump_converts_to_typed_table(spark, tmp_path, trial):
    dump = tmp_path / "dump.csv"
    dump.write_text(
        "date,temperature_2m,weather_code\n2024-03-31 02:00:00,1.5,3.0\n,,\n"
    )
    with pytest.raises(ValueError, match="Name a station"):
        migration.import_dump(spark, str(dump), trial.landing)
    migration.import_dump(spark, str(dump), trial.landing, station=7)
    migration.convert_legacy(spark, trial.landing, trial.table, trial.quarantine)
    expected = [(7, None, None, None), (7, parse_timestamp("2024-03-31 02:00"), 1.5, 3)]
    assert trial.rows().orderBy("date").collect() == expected


@pytest.mark.parametrize(
    ("period", "partition"), [("month", "202401"), ("day", "20240101")]
)
def test_ingest_uses_configured_partitioning(spark, source, trial, period, partition):
    migration.create_table(spark, trial.table, period, buckets=1)
    ingest.ingest_responses(spark, source, trial.table, trial.quarantine)
    assert Table.open(spark, trial.table).folder_counts() == {partition: 1}


def test_quarantine_records_original_file_name_and_duplicate_count(spark, trial):
    # The malformed lines are synthetic test data.
    lines = [("_a b+c%.jsonl", "{broken")] * 3 + [("../d.jsonl", "{broken")]
    land_lines(
        spark.createDataFrame(lines, "file_name STRING, body STRING"), trial.landing
    )
    ingest.ingest_landed(spark, trial.landing, trial.table, trial.quarantine)
    quarantined = (
        read_table(spark, trial.quarantine).select("file_name", "copies").collect()
    )
    assert dict(quarantined) == {"_a b+c%.jsonl": 3, "../d.jsonl": 1}


def test_updating_one_station_rewrites_only_its_bucket(spark, tmp_path, source, trial):
    rows = [make_reading(station, "2024-01-01 02:00") for station in range(1, 41)]
    migration.import_table(
        spark, write_parquet(tmp_path / "many.parquet", rows), trial.table
    )
    seasonal.store_seasonal_means(spark, trial.table)
    before = Table.open(spark, trial.table)
    ingest.backfill(spark, source, trial.table, trial.quarantine)
    seasonal.refresh_seasonal_means(spark, trial.table)
    after = Table.open(spark, trial.table)
    assert (len(before.folders), len(set(before.folders) - set(after.folders))) == (
        8,
        1,
    )
    assert values(after.read().dropna(subset=SEASONAL_MEAN), SEASONAL_MEAN) == [6, 6, 6]
    assert after.read().count() == 42
