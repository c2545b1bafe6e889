"""Reconcile each sale header's total with the sum of its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.joins import join_lookup
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.warehouse.staging import staged


def refresh_totals(
    store: OperationalStore, sales: DataFrame | None = None
) -> DataFrame:
    """Recompute the totals of the given stored headers (default: all) from their lines and return the stale ones."""
    lines = staged(store, "stg_sale_lines")
    if sales is None:
        sales = store.read("sale_header")
    else:
        lines = join_lookup(lines, sales.select("sale_id"), "sale_id", "left_semi")
    line_totals = lines.groupBy("sale_id").agg(
        F.sum("subtotal").alias("amount"), count("*").alias("line_count")
    )
    recomputed = sales.join(line_totals, "sale_id", "left").withColumn(
        "new_total", money_or_zero("amount")
    )
    stale = cut_lineage(recomputed.where("new_total != total"))
    store.revise("sale_header", stale, stale.withColumn("total", col("new_total")))
    return stale.select(
        "sale_id",
        to_money("total").alias("old_total"),
        "new_total",
        to_money("new_total - total").alias("difference"),
        zeroifnull("line_count").alias("line_count"),
    )


def recompute_sale_totals(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute and store every sale's total from its lines, and return the sales whose total was stale."""
    store = OperationalStore(spark, source_dir, store_dir)
    stale = refresh_totals(store)
    store.commit()
    return stale
