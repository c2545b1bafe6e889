"""Full-refresh jobs. Each rebuilds one mart, overwrites any previous build and returns the stored table.

Builds include any data loaded into the operational store under the same ``store_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywright.sources.books import OperationalStore
from tallywright.warehouse.facts import PARTITION_COLUMN, TIME_COLUMNS
from tallywright.warehouse.star import MART_BUILDERS, StoredStar


def _rebuild_mart(
    mart: str, spark: SparkSession, source_dir: str, store_dir: str | None
) -> DataFrame:
    star = StoredStar(spark, store_dir)
    star.replace(
        mart, MART_BUILDERS[mart](OperationalStore(spark, source_dir, store_dir))
    )
    stored_df = star.mart(mart)
    return (
        stored_df.drop(*TIME_COLUMNS)
        if PARTITION_COLUMN in stored_df.columns
        else stored_df
    )


def dim_date(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from the dates of sales, production batches, material movements and expenses."""
    return _rebuild_mart("dim_date", spark, source_dir, store_dir)


def dim_product(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with the standard margin at retail and at wholesale price."""
    return _rebuild_mart("dim_product", spark, source_dir, store_dir)


def dim_customer(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from each customer's latest version in the change feed."""
    return _rebuild_mart("dim_customer", spark, source_dir, store_dir)


def dim_material(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the material dimension, with each material's unit and minimum stock."""
    return _rebuild_mart("dim_material", spark, source_dir, store_dir)


def fact_sales(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact: each sale line that has a header and a product, with its cost and margin."""
    return _rebuild_mart("fact_sales", spark, source_dir, store_dir)


def fact_production(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the production fact: each batch with its costs and its order's number and owner."""
    return _rebuild_mart("fact_production", spark, source_dir, store_dir)


def fact_inventory(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the inventory fact: each material movement, with the supplier of the purchase it references."""
    return _rebuild_mart("fact_inventory", spark, source_dir, store_dir)


def fact_expenses(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the expense fact: each expense with its date key and accounting period."""
    return _rebuild_mart("fact_expenses", spark, source_dir, store_dir)
