"""Command-line interface: `python -m stationcast <command> --help`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import (
    cleaning,
    dashboard,
    exports,
    ingest,
    migration,
    regions,
    report,
    seasonal,
    upkeep,
)
from stationcast.plans import get_named_queries
from stationcast.session import build_session
from stationcast.sources.table import PERIOD_EXPRESSIONS, write_table
from stationcast.streaming import tables


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and write the result or show its first rows."""
    result = get_named_queries()[name](spark, data)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=False)


# Each command accepts the `OPTIONS` that match its function's parameter names.
COMMANDS: dict[str, Callable] = {
    "create": migration.create_table,
    "import": migration.import_table,
    "import-csv": migration.import_dump,
    "migrate": migration.migrate,
    "convert": migration.convert_legacy,
    "consolidate": migration.consolidate,
    "plan-requests": ingest.write_request_plan,
    "ingest": ingest.ingest_responses,
    "ingest-json": ingest.ingest_landed,
    "backfill": ingest.backfill,
    "seasonal-means": seasonal.update_seasonal_means,
    "clean": cleaning.clean_archive,
    "report": report.write_report,
    "report-regions": regions.write_regional_report,
    "export-profile": exports.export_hourly_profile,
    "export-additive": exports.export_additive_forecast,
    "export-forest": exports.export_forest_forecast,
    "train-forest": exports.train_forest,
    "publish": dashboard.publish_dashboard,
    "refresh": dashboard.refresh_dashboard,
    "stream-archive": tables.maintain_archive,
    "stream-daily": tables.maintain_daily_summary,
    "stream-profile": tables.maintain_hourly_profile,
    "stream-heatwaves": tables.maintain_heatwave_days,
    "stream-latest": tables.maintain_latest_conditions,
    "stream-forecast": tables.maintain_next_day_forecast,
    "compact": upkeep.compact,
    "superseded": upkeep.superseded_folders,
    "query": run_query,
}

OPTIONS: dict[str, dict] = {
    "source": {"help": "the input to read"},
    "table": {"help": "the stored table"},
    "quarantine": {"help": "the table that keeps unusable input"},
    "output": {"help": "the folder to publish into"},
    "stations": {"help": "the register of stations"},
    "landing": {"help": "the folder in which Parquet files land"},
    "checkpoint": {"help": "the shared folder in which the stream keeps its progress"},
    "model": {"help": "the saved forest"},
    "data": {"help": "a folder with one <table>.parquet per table"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": get_named_queries(),
        "metavar": "NAME",
    },
    "today": {
        "help": "the last day to request, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "files_per_batch": {"help": "the most files in one micro-batch", "type": int},
    "period": {
        "help": "the length of a new table's partitions",
        "choices": PERIOD_EXPRESSIONS,
    },
    "buckets": {
        "help": "into how many parts a new table hashes its stations",
        "type": int,
    },
    "max_span": {
        "help": "the most hours between two values that are bridged",
        "type": int,
    },
    "keys": {"help": "the columns that name a region", "nargs": "+"},
    "station": {"help": "the station of a dump that has no station_id", "type": int},
    "in_place": {
        "help": "read the source files where they are",
        "action": "store_true",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="stationcast")
    parser.add_argument(
        "--master", help="the Spark master, if the launcher does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[option],
                )
    return parser


def _report_metrics(job_report) -> dict:
    values = {
        f.name: getattr(job_report, f.name) for f in dataclasses.fields(job_report)
    }
    return {
        name: value
        for name, value in values.items()
        if not isinstance(value, DataFrame)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any, as JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    job = COMMANDS[options.pop("command")]
    spark = build_session(options.pop("master"))
    if (result := job(spark, **options)) is not None:
        print(json.dumps(result, default=_report_metrics, indent=2))
