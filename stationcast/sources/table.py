"""Versioned Parquet tables with atomic appends, overwrites and schema changes."""

import dataclasses
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, expr, lit, sequence
from pyspark.sql.types import StructField, StructType

from stationcast.session import unsorted_writes
from stationcast.sources import files
from stationcast.sources.station_days import DAY, StationDays
from stationcast.sources.versions import VersionStore

# Start and end dates, both inclusive.
DayRange = tuple[date, date]

_PARTITION_COLUMN = "part"


def _parse_partition(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_bucket(partition: str) -> str:
    return partition.partition("_")[2]


@dataclass(frozen=True)
class Layout:
    """The partitioning, bucketing and sort order of a table's files.

    `partition_by` is a low-cardinality integer SQL expression, such as a year or a month. Each
    value is split further by hashing `station_id` into `buckets`, giving partition names such as
    `2024_5`. Reads prune, and updates rewrite, whole partitions.
    """

    partition_by: str = "0"
    sort_by: tuple[str, ...] = ()
    buckets: int = 1

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        name_expr = f"coalesce(string(bigint({self.partition_by})), 'none')"
        return (
            concat_ws("_", expr(name_expr), self.bucket())
            if self.buckets > 1
            else expr(name_expr)
        )

    def bucket(self) -> Column:
        """Return an expression for each row's bucket number."""
        return expr(f"pmod(xxhash64(bigint(station_id)), {self.buckets})")


UNPARTITIONED = Layout()

# SQL templates that map a date to its partition value, by time granularity.
PERIOD_EXPRESSIONS = {
    "decade": "year({0}) div 10 * 10",
    "year": "year({0})",
    "month": "year({0}) * 100 + month({0})",
    "day": "year({0}) * 10000 + month({0}) * 100 + day({0})",
}
DEFAULT_PERIOD = "year"
DEFAULT_BUCKETS = 8


def partition_by_time(
    period: str = DEFAULT_PERIOD, buckets: int = DEFAULT_BUCKETS
) -> Layout:
    """Return a layout partitioned by `period` of `date` (timestamp or string) and by station."""
    return Layout(
        PERIOD_EXPRESSIONS[period].format(DAY), ("station_id", "date"), buckets
    )


def partition_by_station(buckets: int = DEFAULT_BUCKETS) -> Layout:
    """Return a layout bucketed by station only, for tables with few rows per station."""
    return Layout(sort_by=("station_id",), buckets=buckets)


@dataclass(frozen=True)
class Table:
    """A snapshot of a versioned table. Writes return the next version and leave this one readable.

    `notes` holds metadata committed atomically with the data, so a job can record its progress. A
    table may be initialized from existing Parquet files, its `base`, which are read in place and
    never modified. They supply the rows of every partition that is not listed in `rewritten`.
    """

    versions: VersionStore
    schema: StructType
    layout: Layout
    version: int = 0
    folders: tuple[str, ...] = ()
    notes: Mapping[str, int | str] = field(default_factory=dict)
    base: str | None = None
    rewritten: tuple[str, ...] = ()

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Self:
        """Open an existing table at `version`, defaulting to the latest."""
        versions = VersionStore(spark, location)
        version = version or versions.latest()
        manifest = versions.describe(version)
        return cls(
            versions,
            StructType.fromJson(manifest["schema"]),
            Layout(
                manifest["partition_by"],
                tuple(manifest["sort_by"]),
                manifest.get("buckets", 1),
            ),
            version,
            tuple(manifest["folders"]),
            manifest["notes"],
            manifest["base"],
            tuple(manifest["rewritten"]),
        )

    @classmethod
    def open_or_new(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: Layout = UNPARTITIONED,
    ) -> Self:
        """Open the table at `location`, or return an empty one that is created on first write."""
        versions = VersionStore(spark, location)
        if version := versions.latest():
            return cls.open(spark, location, version)
        if versions.holds_other_files():
            raise ValueError(
                f"{location} holds other files; import them into a table first"
            )
        return cls(versions, schema.toNullable(), layout)

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: Layout = UNPARTITIONED,
    ) -> Self:
        """Open the table at `location`, first committing an empty one if it does not exist."""
        table = cls.open_or_new(spark, location, schema, layout)
        return table if table.version else table._publish()

    @property
    def spark(self) -> SparkSession:
        return self.versions.spark

    @property
    def location(self) -> str:
        return self.versions.location

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._scan(self._folders_in(partitions))
        if not self.base:
            return df
        partition = self.layout.partition()
        base_filter = ~partition.isin(*self.rewritten)
        if partitions is not None:
            base_filter &= partition.isin(*partitions)
        base_df = self.spark.read.schema(self.schema).parquet(self.base)
        return df.unionByName(base_df.filter(base_filter))

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Read only the stored rows whose station-day appears in `rows`."""
        if not self.folders and not self.base:
            return self.read()
        station_days = StationDays.of(rows)
        return station_days.select_from(
            self.read(self.partitions_of(station_days.pairs))
        )

    def read_stations_of(self, rows: DataFrame) -> DataFrame:
        """Read all stored rows for the stations in `rows`, using bucket pruning."""
        stations_df = rows.select("station_id").distinct()
        buckets = set(map(_parse_bucket, self.partitions_of(rows)))
        partitions = [
            name for name in self.folder_counts() if _parse_bucket(name) in buckets
        ]
        stored_df = self.read(None if self.base else partitions)
        return stored_df.join(stations_df, "station_id", "left_semi")

    def read_periods_of(self, days: DataFrame) -> DataFrame:
        """Read the rows for all stations in the periods that contain a `date` from `days`."""
        period = dataclasses.replace(self.layout, buckets=1).partition()
        periods = {row[0] for row in days.select(period).distinct().collect()}
        partitions = [
            name for name in self.folder_counts() if name.partition("_")[0] in periods
        ]
        return (
            self.read().filter(period.isin(*periods))
            if self.base
            else self.read(partitions)
        )

    def written_since(self, snapshot: Self) -> DataFrame:
        """Read the rows written after an earlier `snapshot`, scanning only the new folders."""
        return self._scan(sorted(set(self.folders) - set(snapshot.folders)))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition names of `rows`. The layout bounds the result size."""
        return {
            row[0] for row in rows.select(self.layout.partition()).distinct().collect()
        }

    def folder_counts(self) -> Counter[str]:
        """Count the folders in each partition. Every append to a partition adds one."""
        return Counter(map(_parse_partition, self.folders))

    def append(self, rows: DataFrame) -> Self:
        """Append `rows`, which must have the table's columns.

        An empty append to an existing table does not create a new version.
        """
        new_folders = self._write(self._arranged(rows.to(self.schema)))
        if self.version and not new_folders:
            return self
        return self._publish(folders=self.folders + new_folders)

    def replace(
        self, rows: DataFrame, arranged: bool = False, **notes: int | str
    ) -> Self:
        """Overwrite the data, schema and notes. `rows` may be derived from this table.

        Set `arranged` to skip the shuffle if `rows` is already sorted and each task holds only a
        few table partitions.
        """
        if arranged:
            with unsorted_writes(rows.sparkSession):
                folders = self._write(self._labelled(rows))
        else:
            folders = self._write(self._arranged(rows))
        schema = rows.schema.toNullable()
        return self._publish(schema=schema, folders=folders, notes=notes, base=None)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, **notes: int | str
    ) -> Self:
        """Overwrite the given partitions with `rows`, leaving other partitions' files untouched."""
        return self._rewrite(partitions, self._arranged(rows.to(self.schema)), notes)

    def replace_days(
        self, days: StationDays, rows: DataFrame, **notes: int | str
    ) -> Self:
        """Overwrite the station-days in `days` with `rows`, which must all fall within them.

        The remaining rows in the affected partitions are copied without a shuffle, unless they
        come from `base` and still need partitioning, or `days` is too large to broadcast.
        """
        partitions = self.partitions_of(days.pairs)
        rows = rows.to(self.schema)
        unchanged_df = days.drop_from(self.read(partitions))
        reads_from_base = self.base and not partitions.issubset(self.rewritten)
        if reads_from_base or not days.are_broadcast:
            return self.replace_partitions(
                partitions, unchanged_df.unionByName(rows), **notes
            )
        merged_df = self._labelled(unchanged_df).unionByName(self._arranged(rows))
        with unsorted_writes(self.spark):
            return self._rewrite(partitions, merged_df, notes)

    def _rewrite(
        self,
        partitions: Collection[str],
        df_with_partition: DataFrame,
        notes: Mapping[str, int | str],
    ) -> Self:
        replaced_folders = set(self._folders_in(partitions))
        retained_folders = tuple(
            folder for folder in self.folders if folder not in replaced_folders
        )
        return self._publish(
            folders=retained_folders + self._write(df_with_partition),
            notes={**self.notes, **notes},
            rewritten=tuple(sorted({*self.rewritten, *partitions})),
        )

    def adopt(self, base: str) -> Self:
        """Initialize this new table from the Parquet files at `base`, without copying them."""
        return self._publish(base=files.qualify_path(self.spark, base))

    def add_columns(self, fields: Iterable[StructField]) -> Self:
        """Add any missing `fields` without rewriting data. Existing rows read them as null."""
        missing_fields = [f for f in fields if f.name not in self.columns]
        return (
            self._publish(schema=StructType([*self.schema, *missing_fields]))
            if missing_fields
            else self
        )

    def _folders_in(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return list(self.folders)
        return [
            folder for folder in self.folders if _parse_partition(folder) in partitions
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.range(1).limit(0).select().to(self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.versions.path, folders)
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_PARTITION_COLUMN, self.layout.partition())

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = self._labelled(rows)
        if self.layout == UNPARTITIONED:
            return rows
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        rows = rows.hint("rebalance", _PARTITION_COLUMN)
        return rows.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.sort_by)

    def _write(self, df_with_partition: DataFrame) -> tuple[str, ...]:
        folder = self.versions.new_folder()
        df_with_partition.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.versions.path(folder)
        )
        names = files.list_names(self.spark, self.versions.path(folder))
        return tuple(
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )

    def _publish(self, **changes) -> Self:
        table = dataclasses.replace(self, version=self.version + 1, **changes)
        manifest = {
            "folders": table.folders,
            "notes": table.notes,
            "base": table.base,
            "rewritten": table.rewritten,
            "schema": table.schema.jsonValue(),
            **dataclasses.asdict(table.layout),
        }
        self.versions.publish(table.version, manifest)
        return table


def write_table(
    rows: DataFrame,
    location: str,
    layout: Layout = UNPARTITIONED,
    arranged: bool = False,
) -> Table:
    """Overwrite the table at `location` with `rows`, creating it if it does not exist."""
    table = Table.open_or_new(rows.sparkSession, location, rows.schema)
    return dataclasses.replace(table, layout=layout).replace(rows, arranged)


def read_table(
    spark: SparkSession, location: str, days: DayRange | None = None
) -> DataFrame:
    """Read a versioned table, or a plain Parquet file or folder.

    For a time-partitioned table, `days` prunes the partitions outside that range, which Spark
    cannot do from a TIMESTAMP_NTZ filter. Rows in the remaining partitions are not filtered.
    """
    version = VersionStore(spark, location).latest()
    if not version:
        return spark.read.parquet(location)
    table = Table.open(spark, location, version)
    if not days:
        return table.read()
    dates_df = spark.range(1).select(explode(sequence(*map(lit, days))).alias("date"))
    return table.read_periods_of(dates_df)
