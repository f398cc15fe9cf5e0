"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries never modify the data directory. Those that run a job use a temporary copy in shared
scratch space to preview the job's effect on the real table.

Each module has a companion `_sql` module that reimplements its exact (non-approximate) queries in
DuckDB SQL, as an independent check on their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import (
    climate,
    exploration,
    features,
    forecasting,
    loading,
    quality,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            quality,
            exploration,
            climate,
            features,
            forecasting,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
