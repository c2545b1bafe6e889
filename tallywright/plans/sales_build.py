"""Build the outputs that join sale lines to headers from one co-bucketed copy of both tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallywright.functions.money import money_sum
from tallywright.operators.joins import union_all
from tallywright.reports.sales import sales_by_product, sales_detail_report
from tallywright.session import run_concurrently, resolve_store_dir
from tallywright.sources.colocated import ColocatedSales
from tallywright.sources.folder import TableFolder
from tallywright.warehouse import facts
from tallywright.warehouse.star import StoredStar

REVENUE_COLUMNS = {
    "fact_sales": "subtotal",
    "sales_detail_report": "subtotal",
    "sales_by_product": "revenue",
}


def colocated_sales_build(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Co-bucket the source sale headers and lines, and build the sales fact and both sales reports from them.

    Lines are shuffled by sale once, when the bucketed copy is written, rather than once per output. Later runs on the
    same sales, e.g. after a cost or customer change, skip that shuffle entirely. The operational store is not read.
    Returns the row count and revenue of each of the three outputs, read back from storage.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    tables = ColocatedSales(spark, source_dir, store_dir, buckets)
    star = StoredStar(spark, store_dir)
    reports = {
        build_report.__name__: build_report(spark, tables)
        for build_report in (sales_detail_report, sales_by_product)
    }
    outputs, _ = run_concurrently(
        spark,
        lambda: TableFolder(spark, store_dir, "reports").replace_all(reports),
        lambda: star.replace("fact_sales", facts.sales(tables)),
    )
    outputs["fact_sales"] = star.mart("fact_sales")
    return union_all(
        outputs[name]
        .agg(lit(name), count("*"), money_sum(revenue_column))
        .toDF("table_name", "row_count", "revenue")
        for name, revenue_column in REVENUE_COLUMNS.items()
    )
