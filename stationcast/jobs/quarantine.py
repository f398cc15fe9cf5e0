"""Quarantine invalid input with its rejection reason for manual review."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, count

from stationcast.sources.table import Table

log = logging.getLogger(__name__)


def quarantine_rows(rejected: DataFrame, location: str, keys: Sequence[str]) -> int:
    """Append `rejected` rows not already in the quarantine table and return the number added.

    Rows are deduplicated on `keys`, so reruns are idempotent. The `copies` column records how many
    times a row occurred in the load that first quarantined it.
    """
    non_key_aggs = [
        any_value(name).alias(name) for name in rejected.columns if name not in keys
    ]
    deduplicated = rejected.groupBy(*keys).agg(
        count("*").alias("copies"), *non_key_aggs
    )
    deduplicated = deduplicated.select(*rejected.columns, "copies")
    schema = deduplicated.schema.toNullable()
    table = Table.open_or_new(rejected.sparkSession, location, schema).add_columns(
        schema
    )
    existing = table.read().select(*keys)
    join_cond = [deduplicated[name].eqNullSafe(existing[name]) for name in keys]
    added_count = (
        table.append(deduplicated.join(existing, join_cond, "left_anti"))
        .written_since(table)
        .count()
    )
    if added_count:
        log.warning("Set aside %d unusable rows in %s", added_count, location)
    return added_count
