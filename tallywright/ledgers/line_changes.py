"""Validation of sale line corrections and sale cancellations, and their net effect on stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tallywright.operators.joins import join_lookup, prefilter_by_keys
from tallywright.operators.stock import build_stock_events
from tallywright.operators.versions import last_non_null
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import ACCEPTED, existed_at_load_sql, first_failed_rule

CORRECTION_KINDS = ("line_update", "line_delete")


def _join_target_rows(entries: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join entries to their target rows in ``table``. ``found`` flags targets that existed at load time."""
    targets = table.withColumnRenamed("load_period", "loaded_in").withColumn(
        "found", lit(True)
    )
    joined = join_lookup(entries, prefilter_by_keys(targets, entries, key), key, "left")
    return joined.withColumn(
        "found", expr(f"found AND {existed_at_load_sql('loaded_in')}")
    )


def _with_first_entry_id(
    entries: DataFrame, key: str, condition: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the lowest entry id per ``key`` among entries that match the SQL ``condition``."""
    first_entries = (
        entries.where(condition).groupBy(key).agg(F.min("entry_id").alias(output_col))
    )
    return join_lookup(entries, first_entries, key, "left")


def check_cancellations(
    store: OperationalStore, entries: DataFrame, keep_billed_sales: bool = False
) -> DataFrame:
    """Accept the first cancellation per sale. With ``keep_billed_sales``, reject it if the sale has a receivable."""
    sales = store.read("sale_header").select("sale_id", "load_period")
    if keep_billed_sales:
        sales = sales.join(
            store.read("receivable").selectExpr("sale_id", "true AS billed"),
            "sale_id",
            "left",
        )
    else:
        sales = sales.withColumn("billed", lit(False))
    joined = cut_lineage(_join_target_rows(entries, sales, "sale_id"))
    rules = {
        "no such sale": "found AND (billed OR entry_id = cancelled_by)",
        "sale has a receivable": "billed IS NOT TRUE",
    }
    return _with_first_entry_id(joined, "sale_id", "found", "cancelled_by").withColumn(
        "reason", first_failed_rule(rules)
    )


def get_cancelled_sales(cancellations: DataFrame) -> DataFrame:
    """Return each cancelled sale with the load period of its cancellation as ``cancelled_in``."""
    return cancellations.where(ACCEPTED).selectExpr(
        "sale_id", "load_period AS cancelled_in"
    )


def check_corrections(
    store: OperationalStore, entries: DataFrame, cancellations: DataFrame | None = None
) -> DataFrame:
    """Accept updates and deletes whose target line still exists when the entry is applied.

    Values are not validated. ``cancellations`` must be validated but not yet posted; within a month they are
    applied after the corrections.
    """
    lines = store.read("sale_detail").selectExpr(
        "line_id",
        "sale_id",
        "product_id AS old_product_id",
        "quantity AS old_quantity",
        "load_period",
    )
    joined = _join_target_rows(entries, lines, "line_id")
    if cancellations is not None:
        joined = join_lookup(
            joined, get_cancelled_sales(cancellations), "sale_id", "left"
        ).withColumn(
            "found",
            expr("found AND (cancelled_in IS NULL OR load_period <= cancelled_in)"),
        )
    joined = _with_first_entry_id(
        cut_lineage(joined), "line_id", "found AND kind = 'line_delete'", "deleted_by"
    )
    rules = {"no such line": "found AND (deleted_by IS NULL OR entry_id <= deleted_by)"}
    return joined.withColumn("reason", first_failed_rule(rules))


def compute_net_corrections(corrections: DataFrame) -> DataFrame:
    """Return one row per corrected line, with a ``deleted`` flag and its old and new values."""
    return (
        corrections.where(ACCEPTED)
        .groupBy("line_id", "old_product_id", "old_quantity")
        .agg(
            expr("bool_or(kind = 'line_delete') AS deleted"),
            coalesce(last_non_null("product_id", "entry_id"), "old_product_id").alias(
                "new_product_id"
            ),
            coalesce(last_non_null("units", "entry_id"), "old_quantity").alias(
                "new_quantity"
            ),
            last_non_null("unit_price", "entry_id").alias("new_unit_price"),
        )
    )


def build_correction_stock_events(corrections: DataFrame) -> DataFrame:
    """Build events that restock each line's old quantity and deduct its final one; intermediate changes cancel out."""
    stock_deltas = compute_net_corrections(corrections).selectExpr(
        """stack(2, old_product_id, CAST(old_quantity AS BIGINT),
                    new_product_id, IF(deleted, 0L, -CAST(new_quantity AS BIGINT))) AS (product_id, quantity)"""
    )
    return build_stock_events(stock_deltas, "corrected")
