"""Apply sale line corrections and propagate them to downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from tallywright.functions.money import money_or_zero
from tallywright.ledgers.finished_stock import init_finished_stock
from tallywright.loads.corrections import apply_pending_corrections
from tallywright.operators.joins import join_lookup, prefilter_by_keys, union_all
from tallywright.sources.books import OperationalStore
from tallywright.warehouse import facts
from tallywright.warehouse.incremental import rebuild_changed_sales_months
from tallywright.warehouse.star import StoredStar


def post_sale_corrections(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending corrections to the stored sale lines, header totals, stock and sales fact.

    Missing tables are initialized first. After that, only the id ranges and months affected by a correction are
    rewritten, so nothing is rewritten if none is pending. Entries with no matching sale line are quarantined.

    Returns one row per sale that has ever been corrected: its original and current totals, its line count, and its
    line count, revenue and gross margin in the sales fact.
    """
    op_store = OperationalStore(spark, source_dir, store_dir)
    star = StoredStar(spark, op_store.store)
    if not star.folder.holds("fact_sales"):
        star.replace("fact_sales", facts.sales(op_store))
    op_store.keep_copy("sale_header", "sale_detail")
    init_finished_stock(op_store)
    apply_pending_corrections(op_store)
    op_store.commit()
    rebuild_changed_sales_months(op_store, star)

    original_total = min_by("old_total", "changed_in_run").alias("old_total")
    changed_sales = op_store.read("changed_sale").groupBy("sale_id").agg(original_total)
    sales_dfs = [
        op_store.read("sale_header").select("sale_id", "total"),
        op_store.read("sale_detail").select("sale_id", "line_id"),
        star.mart("fact_sales").select(
            "sale_id", "sale_line_id", "subtotal", "gross_margin"
        ),
    ]
    return (
        join_lookup(
            prefilter_by_keys(union_all(sales_dfs), changed_sales, "sale_id"),
            changed_sales,
            "sale_id",
        )
        .groupBy("sale_id", "old_total")
        .agg(
            F.max("total").alias("new_total"),
            count("line_id").alias("line_count"),
            count("sale_line_id").alias("fact_lines"),
            money_or_zero(F.sum("subtotal")).alias("revenue"),
            money_or_zero(F.sum("gross_margin")).alias("gross_margin"),
        )
        .where("new_total IS NOT NULL")
    )
