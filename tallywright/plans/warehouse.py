"""Build the marts from the operational tables, then test and reconcile them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.functions.money import MONEY_TYPE
from tallywright.operators.joins import union_all
from tallywright.quality.reconciliation import (
    CONTROL_AMOUNTS,
    compute_monthly_fact_totals,
    reconcile,
)
from tallywright.quality.suites import mart_test_suite
from tallywright.session import cut_lineage, run_concurrently, create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.sources.folder import TableFolder
from tallywright.sources.tables import Tables
from tallywright.warehouse.schemas import MART_SCHEMAS
from tallywright.warehouse.star import Star, StoredStar


def compute_mart_totals(
    star: Star, monthly_totals: DataFrame | None = None
) -> DataFrame:
    """Return each mart's row count and each fact's control amount. Pass ``monthly_totals`` to avoid reading the facts."""
    dimension_counts = [
        star.mart(name).selectExpr(f"'{name}' AS table_name", "1L AS row_count")
        for name in MART_SCHEMAS
        if name not in CONTROL_AMOUNTS
    ]
    monthly_totals = (
        compute_monthly_fact_totals(star) if monthly_totals is None else monthly_totals
    )
    zero_counts = create_small_df(
        monthly_totals.sparkSession,
        [(name, 0) for name in MART_SCHEMAS],
        "table_name string, row_count long",
    )
    aggregations = F.sum("row_count").alias("row_count"), F.sum("amount").cast(
        MONEY_TYPE
    ).alias("amount")
    return (
        union_all([monthly_totals, *dimension_counts, zero_counts])
        .groupBy("table_name")
        .agg(*aggregations)
    )


def build_and_verify(tables: Tables, store_dir: str) -> tuple[StoredStar, DataFrame]:
    """Rebuild the marts, test them, reconcile them against ``tables``, and store the results.

    Returns the marts and their monthly fact totals, read back from storage.
    """
    spark = tables.spark
    marts = StoredStar(spark, store_dir)
    marts.rebuild(tables)

    def reconcile_monthly_totals() -> DataFrame:
        monthly_totals = cut_lineage(compute_monthly_fact_totals(marts))
        TableFolder(spark, store_dir, "quality").replace(
            "reconciliation", reconcile(tables, monthly_totals)
        )
        return monthly_totals

    monthly_totals, _ = run_concurrently(
        spark,
        reconcile_monthly_totals,
        lambda: mart_test_suite(spark, marts, store_dir),
    )
    return marts, monthly_totals


def warehouse_build(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine dimensions and four facts, test them and reconcile them with their sources.

    The source may have grown or been replaced since the last build. Data loaded into the operational store in the
    same ``store_dir`` is included. Test and reconciliation results are written to the store's 'quality' layer.
    Returns each mart's row count and control amount, read back from storage.
    """
    op_store = OperationalStore(spark, source_dir, store_dir)
    marts, monthly_totals = build_and_verify(op_store, op_store.store)
    op_store.commit_deliveries()
    return compute_mart_totals(marts, monthly_totals)
