"""Dashboard exports: one sorted JSON array of records per station, at a fixed path.

For example, station 42's `forecast` export is always the single file
`<output_dir>/42/forecast.json`. Tasks write to a hidden temporary file and then rename it, so
readers never see a partial write.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    collect_list,
    element_at,
    sort_array,
    split,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from stationcast.session import get_shuffle_partitions
from stationcast.sources import files


@dataclass(frozen=True)
class ExportSpec:
    """An export's name, schema and formatting. Records are sorted by the first of `fields`."""

    name: str
    fields: str
    indented: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.name}.json"

    def write(self, records_df: DataFrame, output_dir: str) -> int:
        """Write one JSON file per station and return the number of files written.

        Expects a small, fixed number of records per station. If a station no longer has records,
        its existing file is overwritten with an empty array to avoid serving stale data.
        """
        spark = records_df.sparkSession
        root = files.make_folder(spark, output_dir)
        file_name = self.file_name
        record_col = struct(*StructType.fromDDL(self.fields).names).alias("record")
        existing_stations_df = self._files(
            spark.read.format("binaryFile"), root
        ).select("station_id")
        json_options = {
            "ignoreNullFields": "false",
            "pretty": str(self.indented).lower(),
        }
        # File creation dominates the write cost, so repartition stations across all tasks.
        documents_df = (
            records_df.select("station_id", record_col)
            .unionByName(existing_stations_df, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(spark), "station_id")
            .groupBy("station_id")
            .agg(
                to_json(sort_array(collect_list("record")), json_options).alias(
                    "document"
                )
            )
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = files.open_arrow_filesystem(root)
            tmp_name = f".{file_name}.{TaskContext.get().attemptNumber()}.draft"
            for batch in batches:
                for station_id, document in zip(*batch.to_pydict().values()):
                    fs.create_dir(f"{base_path}/{station_id}")
                    with fs.open_output_stream(
                        f"{base_path}/{station_id}/{tmp_name}"
                    ) as file:
                        file.write(document.encode())
                    fs.move(
                        f"{base_path}/{station_id}/{tmp_name}",
                        f"{base_path}/{station_id}/{file_name}",
                    )
                yield batch.select(["station_id"])

        return documents_df.mapInArrow(write_partition, "station_id BIGINT").count()

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the published records, deriving `station_id` from each file's path."""
        reader = spark.read.format("json").schema(self.fields)
        return self._files(reader.options(multiLine=True, mode="FAILFAST"), output_dir)

    def _files(self, reader: DataFrameReader, output_dir: str) -> DataFrame:
        df = reader.load(
            output_dir, recursiveFileLookup=True, pathGlobFilter=self.file_name
        )
        return df.select(_station_id_from_path(), "*").dropna(subset="station_id")


def _station_id_from_path() -> Column:
    parent_dir = element_at(split("_metadata.file_path", "/"), -2)
    return parent_dir.try_cast("bigint").alias("station_id")


# The three exports, with the field names that the dashboard expects.
HOURLY_PROFILE = ExportSpec(
    "hourly_profile", "heure INT, temp DOUBLE, humidite DOUBLE, vent DOUBLE"
)
ADDITIVE_FORECAST = ExportSpec(
    "forecast",
    "date STRING, tempMax DOUBLE, tempMin DOUBLE, tempMax_pire_cas DOUBLE, normale DOUBLE, "
    "seuilAlerte INT",
)
FOREST_FORECAST = ExportSpec(
    "forecast_rf",
    "date STRING, tempMax DOUBLE, tempMin DOUBLE, normale DOUBLE, seuilAlerte INT, "
    "ecartNormale DOUBLE",
    indented=True,
)
