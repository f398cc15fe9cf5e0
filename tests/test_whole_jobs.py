"""End-to-end tests for the report, the daily pipeline and the CLI."""

import json
import math
from pathlib import Path

import pytest

from stationcast import cli
from stationcast.jobs import cleaning, regions, report
from stationcast.plans import exploration_sql, quality_sql
from stationcast.schema import STATION_SCHEMA
from stationcast.sources.table import read_table
from tests.compare import assert_same_rows, run_sql, values
from tests.weather import write_parquet, parse_timestamp, make_reading


def test_report_writes_dataset_for_every_chart(
    spark, awkward_data, trial, written_plans
):
    statements = vars(exploration_sql) | vars(quality_sql)
    statements["HEADLINE_FIGURES"] = exploration_sql.EXPLORATORY_REPORT
    output_paths = report.write_report(
        spark, f"{awkward_data}/hourly_weather.parquet", trial.output
    )
    assert len(output_paths) == 14
    assert "".join(written_plans).count("hourly_weather.parquet") == 8
    for path in output_paths:
        expected = run_sql(awkward_data, statements[Path(path).name.upper()])
        assert_same_rows(read_table(spark, path), expected)


def test_cleaning_interpolates_short_gaps_and_quarantines_null_dates(
    spark, tmp_path, trial
):
    rows = [
        make_reading(1, "2024-03-31 00:40", 9.0, rain=1.0),
        make_reading(1, "2024-03-31 00:10", 3.0),
        make_reading(1, "2024-03-31 00:10", 0.0),
        make_reading(1, "2024-03-31 01:30", math.nan),
        make_reading(1, "2024-03-31 03:00", 6.0, rain=2.0),
        make_reading(1, "2024-03-31 07:59", 10.0),
        *[make_reading(1, None, 5.0)] * 2,
    ]
    args = spark, write_parquet(tmp_path / "rows", rows), trial.table, trial.quarantine
    cleaning.clean_archive(*args)
    assert values(trial.rows(), "temperature_2m") == [0, 2, 4, 6, 7, 8, 9, 10]
    assert cleaning.clean_archive(*args, max_span=3) == cleaning.CleaningReport(8, 2)
    columns = "temperature_2m", "rain", "readings", "interpolated"
    cleaned_df = trial.rows().orderBy("date").select(*columns)
    short_gap_rows = [(0, 1, 3, 0), (2, None, 1, 1), (4, None, 0, 1), (6, 2, 1, 0)]
    assert cleaned_df.collect() == [
        *short_gap_rows,
        *[(None, None, 0, 0)] * 3,
        (10, None, 1, 0),
    ]
    assert values(read_table(spark, trial.quarantine), "reason") == ["undated"] * 2


@pytest.mark.parametrize(
    ("keys", "region"), [(["cell_lat", "cell_lon"], (45, -1)), (["commune"], ("Vale",))]
)
def test_regional_report_aggregates_readings_across_stations(
    spark, tmp_path, trial, keys, region
):
    locations = [(1, "Vale", 45.2, -0.5), (2, "Vale", 45.9, -1.0), (3, None, 95.0, 0.0)]
    stations = [dict(zip(STATION_SCHEMA.names, location)) for location in locations]
    rows = [
        make_reading(
            1,
            "2024-05-01 06:00",
            10.0,
            relative_humidity_2m=90.0,
            surface_pressure=1000.0,
        ),
        make_reading(
            2,
            "2024-05-01 15:00",
            20.0,
            relative_humidity_2m=70.0,
            surface_pressure=1010.0,
        ),
        make_reading(
            2,
            "2024-05-03 15:00",
            30.0,
            relative_humidity_2m=50.0,
            surface_pressure=1011.0,
        ),
        make_reading(1, None, 99.0),
        *[make_reading(station, "2024-05-01", 50.0) for station in (3, 4)],
    ]
    input_paths = write_parquet(tmp_path / "rows", rows), write_parquet(
        tmp_path / "list", stations, STATION_SCHEMA
    )
    result = regions.write_regional_report(spark, *input_paths, trial.output, keys)
    assert (len(result.datasets), result.stations_without_region) == (6, 2)
    (summary,) = read_table(spark, f"{trial.output}/headline_figures").collect()
    assert tuple(summary) == pytest.approx((*region, 2, 3, 1, 1008, 30, 15, -1))


def test_cli_prints_job_report(spark, awkward_data, trial, capsys):
    cli.main(
        f"plan-requests --stations {awkward_data}/stations.parquet --today 2026-06-15"
        f" --table {awkward_data}/hourly_weather.parquet --output {trial.output}".split()
    )
    assert json.loads(capsys.readouterr().out) == {"unusable_stations": 3}
    assert read_table(spark, f"{trial.output}/requests").count() == 4


def test_cli_runs_named_query(spark, small_data, trial):
    cli.main(
        [
            "query",
            "--name",
            "dry_spells",
            "--data",
            small_data,
            "--output",
            trial.output,
        ]
    )
    assert read_table(spark, trial.output).count() > 0


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: stationcast {command}" in capsys.readouterr().out
