"""Derived tables stored at fixed paths, accessible to any Parquet reader."""

from collections.abc import Mapping
from secrets import randbelow

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallywright.session import map_concurrently, resolve_store_dir
from tallywright.sources import files

MARKER_FILE = "_tallywright"

# Regardless of session config, an overwrite must drop partitions that have no new rows and write a _SUCCESS marker.
OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class TableFolder:
    """One layer of a store, such as 'raw' or 'marts', with the same layout as a source directory.

    Its tables can be rebuilt from their sources, so an interrupted job can simply be rerun. Because tables
    are overwritten, writing to a non-empty directory without the marker file raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, store_dir: str | None, layer: str):
        self.spark = spark
        self.store = resolve_store_dir(spark, store_dir)
        self.root = f"{self.store}/{layer}"

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{name}.parquet"

    def holds(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a stored table with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        writer = _create_writer(df, "overwrite").options(**OVERWRITE_OPTIONS)
        writer.parquet(self._own_path(name), partitionBy=partition_by)
        return self.read(name, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them as read back from storage."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table without modifying its existing files."""
        # Randomize the attempt ID; with a shared ID, this write would also commit files staged by a killed writer.
        writer = _create_writer(df, "append").option(
            "mapreduce.job.application.attempt.id", randbelow(2**31)
        )
        writer.parquet(self._own_path(name), partitionBy=partition_by)

    def partitions(self, name: str, column: str, pattern: str) -> list[str]:
        """List the values of a table's partition ``column`` that match the glob ``pattern``."""
        partition_dirs = files.list_names(
            self.spark, self.path(name), f"{column}={pattern}"
        )
        return [
            partition_dir.removeprefix(f"{column}=") for partition_dir in partition_dirs
        ]

    def partition_files(self, name: str, column: str, value: str) -> list[str]:
        """List the data file names in one partition. Every write generates new file names."""
        return files.list_names(
            self.spark, f"{self.path(name)}/{column}={value}", "part-*"
        )

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: str
    ) -> None:
        """Overwrite one partition with the matching rows of ``df``, leaving it empty if there are none."""
        partition_df = df.where(df[column] == value).drop(column)
        _create_writer(partition_df, "overwrite").parquet(
            f"{self._own_path(name)}/{column}={value}"
        )

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = _create_writer(df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._own_path(name), partitionBy=column)

    def _own_path(self, name: str) -> str:
        marker_path = f"{self.root}/{MARKER_FILE}"
        if not files.exists(self.spark, marker_path):
            existing_names = files.list_names(self.spark, self.root, "*")
            if existing_names and MARKER_FILE not in existing_names:
                raise FileExistsError(
                    f"{self.root} is in use, and not as a layer of a store."
                )
            files.make_folder(self.spark, marker_path)
        return self.path(name)


def _create_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).options(**files.PARQUET_WRITE_OPTIONS)
