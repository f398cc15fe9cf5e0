"""Filter a large table to the stations and days in a batch before any shuffle."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr
from pyspark.sql.types import TimestampNTZType

from stationcast.sources.scratch import materialize

# The calendar day of a `date` column, which may be a timestamp or a string.
DAY = "try_cast(date AS DATE)"
# A block is a 20-byte record with a bitmask over 64 consecutive days of one station. Batches with
# more blocks than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BLOCKS = 2_000_000
_DAY_BLOCK = f"shiftright(unix_date({DAY}), 6)"
_DAY_BIT = f"shiftleft(1L, unix_date({DAY}) & 63)"


@dataclass(frozen=True)
class StationDays:
    """A materialized set of distinct (`station_id`, `date`) pairs at day granularity."""

    pairs: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize the distinct station-days in `df`, skipping null stations and dates."""
        pairs_df = df.selectExpr("station_id", f"{DAY} AS date").dropna().distinct()
        return cls(materialize(pairs_df, "station-days"))

    def select_from(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these station-days, pushing their min/max bounds down to the scan."""
        bound_exprs = (
            "min(station_id)",
            "max(station_id)",
            "string(min(date))",
            "string(max(date))",
        )
        stats = self.pairs.selectExpr("count(*)", *bound_exprs).first()
        count, min_station, max_station, min_day, max_day = stats
        if not count:
            return df.limit(0)
        in_range = col("station_id").between(min_station, max_station)
        if df.schema["date"].dataType == TimestampNTZType():
            in_range &= expr(
                f"date BETWEEN TIMESTAMP_NTZ '{min_day}' "
                f"AND TIMESTAMP_NTZ '{max_day} 23:59:59.999999'"
            )
        return self._join(df.filter(in_range), "left_semi")

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` outside these station-days, including rows with no date."""
        return self._join(df, "left_anti")

    @cached_property
    def are_broadcast(self) -> bool:
        """Whether there are few enough day blocks to use a broadcast join."""
        return self._runs().count() <= MAX_BROADCAST_BLOCKS

    def _runs(self) -> DataFrame:
        blocks_df = self.pairs.groupBy("station_id", expr(_DAY_BLOCK)).agg(
            bit_or(expr(_DAY_BIT))
        )
        return blocks_df.toDF("wanted_station", "wanted_run", "wanted_days")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        blocks_df = self._runs().hint("broadcast" if self.are_broadcast else "merge")
        same_block = f"station_id = wanted_station AND {_DAY_BLOCK} = wanted_run"
        return df.join(
            blocks_df, expr(f"{same_block} AND (wanted_days & {_DAY_BIT}) != 0"), how
        )
