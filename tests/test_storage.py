"""Test table storage, exports and scratch space."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from stationcast.jobs import upkeep
from stationcast.jobs.migration import import_table
from stationcast.schema import HOURLY_SCHEMA
from stationcast.sources.exports import FOREST_FORECAST, HOURLY_PROFILE
from stationcast.sources.scratch import make_scratch_folder, get_scratch_root
from stationcast.sources.table import Table, partition_by_time, read_table, write_table
from stationcast.sources.versions import StaleVersionError, VersionStore
from tests.compare import values
from tests.weather import write_parquet, create_df, make_reading

ROWS = [
    make_reading(1, None, 0.0),
    make_reading(1, "2023-05-01", 1.0),
    make_reading(1, "2024-05-01", 2.0),
]


@pytest.fixture(params=[False, True], ids=["copied", "in_place"])
def table(request, spark, tmp_path, trial) -> Table:
    source = write_parquet(tmp_path / "rows.parquet", ROWS)
    import_table(spark, source, trial.table, buckets=1, in_place=request.param)
    return Table.open(spark, trial.table)


def get_temperatures(df):
    return values(df, "temperature_2m")


def test_replace_partitions_preserves_other_partitions_and_old_version(
    spark, table, trial
):
    replacement_df = create_df(spark, [make_reading(1, "2024-06-01", 9.0)])
    after = table.replace_partitions(
        table.partitions_of(replacement_df), replacement_df
    )
    assert get_temperatures(trial.rows()) == [0, 1, 9]
    assert get_temperatures(after.written_since(table)) == [9]
    assert get_temperatures(after.read(["2023"])) == [1]
    assert get_temperatures(table.read()) == [0, 1, 2]


def test_date_range_read_prunes_partitions(spark, table):
    date_range = date(2022, 1, 1), date(2023, 1, 1)
    assert get_temperatures(read_table(spark, table.location, date_range)) == [1]


def test_read_days_of_returns_only_station_days_in_batch(spark, table):
    unmatched_rows = [make_reading(1, "2023-05-02"), make_reading(2, "2023-05-01")]
    batch = create_df(spark, [*unmatched_rows, make_reading(1, "2024-05-01 23:00")])
    assert get_temperatures(table.read_days_of(batch)) == [2]
    assert get_temperatures(table.read_days_of(batch.limit(0))) == []


def test_interrupted_write_leaves_table_unchanged(table, trial, crash):
    with crash(trial.table):
        table.replace(table.read().drop("rain").limit(1))
    assert trial.rows().columns == HOURLY_SCHEMA.names
    assert get_temperatures(trial.rows()) == [0, 1, 2]


def test_write_from_stale_version_is_rejected(spark, table):
    table.append(create_df(spark, ROWS))
    with pytest.raises(StaleVersionError):
        table.append(create_df(spark, ROWS))


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, table, trial):
    late_df = create_df(spark, [make_reading(1, "2024-07-01", 3.0)])
    fragmented_table = table.append(late_df).append(late_df)
    assert upkeep.compact(spark, trial.table, max_folders=1) == ["2024"]
    assert get_temperatures(trial.rows()) == [0, 1, 2, 3, 3]
    superseded = [
        f"{trial.table}/{folder}"
        for folder in fragmented_table.folders
        if folder.endswith("=2024")
    ]
    assert upkeep.superseded_folders(spark, trial.table) == sorted(superseded)


def test_open_or_new_rejects_folder_with_unrelated_files(spark, tmp_path):
    write_parquet(tmp_path / "rows.parquet", ROWS)
    with pytest.raises(ValueError, match="holds other files"):
        Table.open_or_new(spark, str(tmp_path), HOURLY_SCHEMA)


def test_export_writes_one_sorted_array_per_station_and_overwrites_on_rerun(
    spark, trial
):
    schema = f"station_id BIGINT, {HOURLY_PROFILE.fields}"
    records = spark.createDataFrame(
        [(1, 13, 2.5, None, 1.0), (2, 0, 0.0, 0.0, 0.0), (1, 2, 1.5, 80.0, None)],
        schema,
    )
    HOURLY_PROFILE.write(records, trial.output)
    HOURLY_PROFILE.write(records.filter("station_id = 1"), trial.output)
    exported_file, cleared_file = sorted(Path(trial.output).glob("*/*"))
    assert exported_file == Path(trial.output, "1", "hourly_profile.json")
    assert json.loads(cleared_file.read_text()) == []
    assert json.loads(exported_file.read_text()) == [
        {"heure": 2, "temp": 1.5, "humidite": 80.0, "vent": None},
        {"heure": 13, "temp": 2.5, "humidite": None, "vent": 1.0},
    ]
    assert values(HOURLY_PROFILE.read(spark, trial.output), "station_id", "heure") == [
        1,
        1,
    ]


def test_interrupted_export_publishes_no_partial_files(spark, trial):
    def publish(temperature: float) -> None:
        rows = [(station, 0, temperature, None, None) for station in range(12)]
        schema = f"station_id BIGINT, {HOURLY_PROFILE.fields}"
        HOURLY_PROFILE.write(spark.createDataFrame(rows, schema), trial.output)

    publish(1.0)
    Path(trial.output, "7", ".hourly_profile.json.0.draft").mkdir()
    with pytest.raises(Exception, match="draft"):
        publish(2.0)
    published = values(HOURLY_PROFILE.read(spark, trial.output), "temp", "station_id")
    assert len(published) == 12 and published[7] == 1 and set(published) <= {1, 2}


def test_date_range_read_includes_all_buckets_of_matching_periods(spark, trial):
    rows = [
        make_reading(n, f"{year}-05-01", year)
        for n in range(20)
        for year in (2023, 2024)
    ]
    write_table(create_df(spark, rows), trial.table, partition_by_time())
    in_range_df = read_table(spark, trial.table, (date(2024, 1, 1), date(2024, 1, 2)))
    assert get_temperatures(in_range_df) == [2024] * 20


def test_latest_version_is_found_for_any_version_count(spark, trial):
    version_store = VersionStore(spark, trial.table)
    for version in range(20):
        assert version_store.latest() == version
        version_store.publish(version + 1, {})


def test_export_without_stations_reads_back_empty(spark, trial):
    empty_df = spark.createDataFrame([], f"station_id BIGINT, {FOREST_FORECAST.fields}")
    FOREST_FORECAST.write(empty_df, trial.output)
    assert FOREST_FORECAST.read(spark, trial.output).collect() == []


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert make_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
