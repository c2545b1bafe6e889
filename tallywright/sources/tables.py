"""Readers for the raw operational source tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywright.operators.joins import join_lookup
from tallywright.operators.versions import get_latest_by_cursor
from tallywright.sources import files
from tallywright.sources.schemas import (
    ENTITY_KEYS,
    ENTRY_COLUMNS,
    ENTRY_FIELDS,
    SOURCE_SCHEMAS,
)


class SchemaMismatch(ValueError):
    """Raised when a source table's columns or types do not match its declared schema."""


class Tables:
    """A source directory with one Parquet file or folder per table, named ``<table>.parquet``."""

    schemas = SOURCE_SCHEMAS

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.root}/{name}.parquet"

    def is_delivered(self, name: str) -> bool:
        """Return whether a table exists in the source directory. Only the tables that jobs read are required."""
        return files.exists(self.spark, self.path(name))

    def holds(self, name: str) -> bool:
        """Return whether jobs have stored a table with this name. Always false for raw source tables."""
        return False

    def was_given_out(self, name: str, row_id: Column) -> Column:
        """Return a column indicating whether a load assigned this id in a table. Always false for raw source tables."""
        return lit(False)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Later reads reuse the file listing from the first read."""
        return self._delivered(name)

    def _delivered(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans.setdefault(
                name,
                self.spark.read.schema(self.schemas[name]).parquet(self.path(name)),
            )
        return self._scans[name]

    def delivered_files(self, name: str) -> dict[str, list[int]]:
        """Return the size and modification time of each of a table's files, keyed by path relative to the table."""
        table_path = files.qualify_path(self.spark, self.path(name))
        return {
            path.removeprefix(table_path): metadata
            for path, metadata in files.get_input_files(self._delivered(name)).items()
        }

    def read_files(self, name: str, relative_paths: Iterable[str]) -> DataFrame:
        """Read a subset of a table's ``delivered_files`` with its declared schema."""
        return files.read_parquet(
            self.spark,
            [self.path(name) + file for file in relative_paths],
            self.schemas[name],
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream. Its folder must exist but may be empty."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(self.path(name))
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{self.root}/{{{name}}}.parquet"
        )

    def verify(self, name: str, file: str = "") -> None:
        """Raise if a table or one of its files has missing, extra or mistyped columns, which ``read`` does not check."""
        # Timestamps without a time zone are read as UTC, so they count as compatible.
        expected_columns, actual_columns = (
            {
                f"{field.name} {field.dataType.simpleString().removesuffix('_ntz')}"
                for field in schema
            }
            for schema in (
                SOURCE_SCHEMAS[name],
                files.read_parquet(self.spark, [self.path(name) + file]).schema,
            )
        )
        if expected_columns != actual_columns:
            raise SchemaMismatch(
                f"{name}{file} lacks {sorted(expected_columns - actual_columns)} and has undeclared {sorted(actual_columns - expected_columns)}."
            )

    def members(self, entity: str, *columns: str) -> DataFrame:
        """Return one master data entity: its id, aliased to its foreign key name, and the given SQL expressions."""
        entity_df = self.read("master_entry").where(f"entity = '{entity}'")
        return entity_df.selectExpr(f"master_id AS {ENTITY_KEYS[entity]}", *columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return the latest version of each customer, with its id and ``columns``, or all columns if none are given."""
        feed_df = self.read("customer_feed")
        if not columns:
            return get_latest_by_cursor(feed_df, "customer_id", "change_no")
        versions_df = feed_df.select("customer_id", "change_no", *columns)
        return get_latest_by_cursor(versions_df, "customer_id", "change_no").drop(
            "change_no"
        )

    def sold_lines(
        self, *columns: str, customers: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join sale lines to their headers, adding the given header ``columns``.

        ``customers`` is an optional lookup, keyed by ``customer_id``, that the headers must match. It is joined to the
        headers because they have fewer rows than the lines.
        """
        headers_df = self.read("sale_header").select("sale_id", *columns)
        if customers is not None:
            headers_df = join_lookup(headers_df, customers, "customer_id")
        return join_lookup(self.read("sale_detail"), headers_df, "sale_id")

    def entries(self, *kinds: str) -> DataFrame:
        """Return the distinct load entries of the given kinds, with the columns that those kinds use."""
        fields = dict.fromkeys(field for kind in kinds for field in ENTRY_FIELDS[kind])
        entries_df = self.read("load_entry").where(col("kind").isin(*kinds))
        return entries_df.select(*ENTRY_COLUMNS, *fields).distinct()


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Return ``source`` if it is already a ``Tables`` instance, such as the books; otherwise open that directory."""
    return source if isinstance(source, Tables) else Tables(spark, source)
