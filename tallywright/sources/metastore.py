"""Publish a store as schemas, views and external tables in the session's catalog.

Catalog objects reference the store's files but do not own them. Once a store is published, every job that modifies it
repoints them to the new files, provided that its session uses the same catalog.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallywright.sources import files

# The base layers of operational tables, and the downstream schemas built on one of them.
BOOKS, RAW = "books", "raw"
STAGING, MARTS, REPORTS = SCHEMAS = ("staging", "marts", "reports")

_PUBLISHED_FOLDER = "_published"
_DESCRIPTION_PREFIX = "Tallywright store "


def claim_schemas(spark: SparkSession, store: str, layer: str = BOOKS) -> None:
    """Create a store's schemas or reassign them from another store. Raise if one exists but belongs to no store."""
    for schema in (layer, *SCHEMAS):
        if spark.catalog.databaseExists(schema) and not _get_schema_description(
            spark, schema
        ).startswith(_DESCRIPTION_PREFIX):
            raise FileExistsError(
                f"The schema {schema} is in use, and not for a store."
            )
    files.make_folder(spark, f"{store}/{_PUBLISHED_FOLDER}")
    description = quote_sql_literal(
        _DESCRIPTION_PREFIX + files.qualify_path(spark, store)
    )
    for schema in (layer, *SCHEMAS):
        location = quote_sql_literal(
            files.qualify_path(spark, f"{store}/{_PUBLISHED_FOLDER}/{schema}")
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {description} LOCATION {location}"
        )
        spark.sql(f"COMMENT ON SCHEMA {schema} IS {description}")


def is_published(spark: SparkSession, store: str, schema: str) -> bool:
    """Return whether a schema belongs to this store. Skips the catalog lookup if the store was never published."""
    return (
        files.exists(spark, f"{store}/{_PUBLISHED_FOLDER}")
        and spark.catalog.databaseExists(schema)
        and _get_schema_description(spark, schema)
        == _DESCRIPTION_PREFIX + files.qualify_path(spark, store)
    )


def scan_query(
    spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
) -> str:
    """Build a SQL query that reads zero or more Parquet ``folders`` under ``root`` with the declared schema."""
    existing_columns, source_clause = [], "WHERE false"
    if folders:
        glob_alternatives = ",".join(
            folder.removeprefix(f"{root}/") for folder in folders
        )
        pattern = f"{files.as_pattern(files.qualify_path(spark, root))}/{{{glob_alternatives}}}"
        existing_columns, source_clause = (
            spark.read.parquet(pattern).columns,
            f"FROM parquet.`{pattern.replace('`', '``')}`",
        )
    select_exprs = [
        f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"SELECT {', '.join(select_exprs)} {source_clause}"


def define_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a persistent view over ``query``, unless its definition is unchanged."""
    version = f"Definition {sha256(query.encode()).hexdigest()[:32]}"
    if not (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == version
    ):
        spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{version}' AS {query}")


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str, partition: str | None
) -> None:
    """Register a mart as an external table over the files and partitions currently under ``path``."""
    table = f"{MARTS}.{name}"
    if spark.catalog.tableExists(table):
        # Dropping a non-external table would delete its files.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise FileExistsError(f"{table} is in use, and not for a mart.")
        spark.sql(f"DROP TABLE {table}")
    partition_clause = f"PARTITIONED BY ({partition})" if partition else ""
    columns_ddl = schema.toNullable().toDDL()
    location = quote_sql_literal(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition:
        spark.catalog.recoverPartitions(table)


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_schema_description(spark: SparkSession, schema: str) -> str:
    return spark.catalog.getDatabase(schema).description or ""
