"""The star schema, either computed from the operational tables or read from storage."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallywright.operators.joins import estimate_input_bytes
from tallywright.session import map_concurrently, cut_lineage
from tallywright.sources import metastore
from tallywright.sources.folder import TableFolder
from tallywright.sources.tables import Tables, open_tables
from tallywright.warehouse import dimensions, facts
from tallywright.warehouse.schemas import MART_SCHEMAS

REPARTITION_LIMIT_SETTING = "spark.tallywright.gatherLimitBytes"
REPARTITION_LIMIT = 64 * 2**20

MART_BUILDERS = {
    "fact_sales": facts.sales,
    "fact_production": facts.production,
    "fact_inventory": facts.inventory,
    "fact_expenses": facts.expenses,
    "dim_date": dimensions.dates,
    "dim_customer": dimensions.customers,
    "dim_product": dimensions.products,
    "dim_material": dimensions.materials,
    "dim_supplier": dimensions.suppliers,
    "dim_user": dimensions.users,
    "dim_expense_category": dimensions.expense_categories,
    "dim_destination": dimensions.destinations,
    "dim_sale_type": dimensions.sale_types,
}

# Cheaper fact builders that give the same totals, provided the query does not use the listed dimension.
FAST_PATH_BUILDERS = {
    "fact_sales": ("dim_product", facts.sales_per_ticket),
    "fact_production": ("dim_user", facts.production_without_owner),
    "fact_inventory": ("dim_supplier", facts.inventory_without_supplier),
}


class Star(ABC):
    """Provides access by name to the nine dimension tables and four fact tables."""

    @abstractmethod
    def mart(self, name: str) -> DataFrame:
        """Return a dimension or fact table with all its columns."""

    def rows_to_total(self, name: str, required_keys: set[str]) -> DataFrame:
        """Return the rows to aggregate for a query that uses the dimensions and counted ids in ``required_keys``.

        The rows may be pre-aggregated, in which case a ``distinct_<id>`` column holds each row's distinct id count.
        """
        return self.mart(name)


class LiveStarSchema(Star):
    """Marts as views over the operational tables: always current, and recomputed for each query."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self._built: dict[object, DataFrame] = {}

    def mart(self, name: str) -> DataFrame:
        """Return the mart as a view over the operational tables."""
        return self._build(MART_BUILDERS[name])

    def rows_to_total(self, name: str, required_keys: set[str]) -> DataFrame:
        """Return the fact's fast-path build if the query allows it, otherwise the full mart."""
        omitted_dimension, fast_builder = FAST_PATH_BUILDERS.get(name, (None, None))
        return (
            self._build(fast_builder)
            if fast_builder and omitted_dimension not in required_keys
            else self.mart(name)
        )

    def _build(self, builder) -> DataFrame:
        if builder not in self._built:
            self._built[builder] = builder(self.tables)
        return self._built[builder]


class StoredStar(Star):
    """Marts materialized in the 'marts' layer of a store. Fact tables are partitioned by month."""

    def __init__(self, spark: SparkSession, store_dir: str | None):
        self.folder = TableFolder(spark, store_dir, "marts")
        self._opened: dict[str, DataFrame] = {}

    def mart(self, name: str) -> DataFrame:
        """Read a stored mart with its declared schema. Raise FileNotFoundError if it is missing or incomplete."""
        if name not in self._opened:
            if not self.folder.holds(name):
                raise FileNotFoundError(
                    f"{self.folder.path(name)} has not been built to its end."
                )
            self._opened[name] = self.folder.read(name, MART_SCHEMAS[name])
        return self._opened[name]

    def version(self, name: str) -> str:
        """Return a hash of the mart's file paths. It changes on every write, since writes use new file names."""
        return sha256(
            " ".join(sorted(self.mart(name).inputFiles())).encode()
        ).hexdigest()

    def replace(self, name: str, df: DataFrame) -> None:
        """Write a mart, overwriting any previous build."""
        if facts.PARTITION_COLUMN in df.columns:
            self.folder.replace(name, _repartition_by_month(df), facts.PARTITION_COLUMN)
        else:
            self.folder.replace(name, df)
        self._reopen(name)

    def replace_months(self, name: str, df: DataFrame, months: Iterable[date]) -> None:
        """Overwrite the given month partitions of a fact table with ``df``, leaving other months unchanged.

        A listed month with no rows in ``df`` is emptied. ``df`` is evaluated once and must not read from the fact itself.
        """
        list_files = partial(self.folder.partition_files, name, facts.PARTITION_COLUMN)
        old_files_by_month = {
            month: list_files(month)
            for month in map(date.isoformat, filter(None, months))
        }
        self.folder.replace_partitions(
            name, _repartition_by_month(df), facts.PARTITION_COLUMN
        )
        for month, old_files in old_files_by_month.items():
            if list_files(month) == old_files:
                self.folder.replace_partition(
                    name, df.limit(0), facts.PARTITION_COLUMN, month
                )
        self._reopen(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a fact table. Partitions that receive no rows are left unchanged."""
        self.folder.append(name, _repartition_by_month(df), facts.PARTITION_COLUMN)
        self._reopen(name)

    def rebuild(self, tables: Tables) -> None:
        """Build and write all thirteen marts. They do not depend on each other, so they run concurrently."""
        map_concurrently(
            tables.spark,
            lambda name: self.replace(name, MART_BUILDERS[name](tables)),
            MART_BUILDERS,
        )

    def publish(self, name: str) -> None:
        """Register the mart as an external table in the metastore, reflecting its current files."""
        schema = MART_SCHEMAS[name]
        partition_column = (
            facts.PARTITION_COLUMN if facts.PARTITION_COLUMN in schema.names else None
        )
        metastore.register_external_table(
            self.folder.spark, name, schema, self.folder.path(name), partition_column
        )

    def _reopen(self, name: str) -> None:
        self._opened.pop(name, None)
        if metastore.is_published(
            self.folder.spark, self.folder.store, metastore.MARTS
        ):
            self.publish(name)


class PreaggregatedStarSchema(Star):
    """A star schema with sales pre-aggregated by day, so that many queries share one scan of the sale lines."""

    def __init__(self, star: Star):
        self.star = star
        sales_df = star.mart("fact_sales")
        sums = [
            F.sum(name).alias(name) for name in ("quantity", "subtotal", "total_cost")
        ]
        sale_count = count_distinct("sale_id").alias("distinct_sale_id")
        summaries = {
            frozenset({"dim_date", "dim_product"}): sales_df.groupBy(
                *facts.TIME_COLUMNS, "product_id"
            ).agg(*sums),
            frozenset({"dim_date", "dim_user", "dim_sale_type", "sale_id"}): (
                sales_df.groupBy(*facts.TIME_COLUMNS, "user_id", "sale_type_id").agg(
                    *sums, sale_count
                )
            ),
        }
        self._summaries = map_concurrently(
            sales_df.sparkSession, lambda keys: cut_lineage(summaries[keys]), summaries
        )

    def mart(self, name: str) -> DataFrame:
        """Return the mart from the underlying star schema."""
        return self.star.mart(name)

    def rows_to_total(self, name: str, required_keys: set[str]) -> DataFrame:
        """Return a pre-aggregated summary if one covers the query, otherwise delegate to the underlying schema."""
        candidates = [
            df
            for keys, df in self._summaries.items()
            if name == "fact_sales" and required_keys <= keys
        ]
        return (
            candidates[0]
            if candidates
            else self.star.rows_to_total(name, required_keys)
        )


def _repartition_by_month(fact_df: DataFrame) -> DataFrame:
    """Rebalance a small fact table by month to avoid writing many small files.

    Large tables skip the extra shuffle, since each task already has enough rows for one file per month.
    """
    limit_bytes = int(
        fact_df.sparkSession.conf.get(REPARTITION_LIMIT_SETTING, str(REPARTITION_LIMIT))
    )
    return (
        fact_df.hint("rebalance", facts.PARTITION_COLUMN)
        if estimate_input_bytes(fact_df) <= limit_bytes
        else fact_df
    )


StarSource = str | Tables | Star


def open_star_schema(spark: SparkSession, source: StarSource) -> Star:
    """Return ``source`` if it is already a Star, otherwise live views over the given tables or directory."""
    return (
        source
        if isinstance(source, Star)
        else LiveStarSchema(open_tables(spark, source))
    )
