"""Apply sale line corrections and sale cancellations to the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallywright.functions.money import line_amount
from tallywright.ledgers.finished_stock import post_stock_events
from tallywright.ledgers.line_changes import (
    CORRECTION_KINDS,
    get_cancelled_sales,
    check_cancellations,
    check_corrections,
    build_correction_stock_events,
    compute_net_corrections,
)
from tallywright.ledgers.receivables import void_receivables
from tallywright.ledgers.returns import reverse_returns
from tallywright.ledgers.sale_totals import refresh_totals
from tallywright.operators.joins import join_lookup, prefilter_by_keys
from tallywright.operators.stock import build_stock_events
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import pending_entries, record_outcomes


def _track_changed_sales(books: OperationalStore, sale_ids: DataFrame) -> DataFrame:
    """Return the headers of sales about to change, and log them to 'changed_sale' for the downstream marts."""
    distinct_ids = sale_ids.select("sale_id").distinct()
    sales = cut_lineage(
        join_lookup(
            books.read("sale_header"),
            distinct_ids,
            "sale_id",
            "left_semi",
            skewed=False,
        )
    )
    books.append(
        "changed_sale",
        sales.selectExpr(
            "*", "total AS old_total", f"{books.journal.run} AS changed_in_run"
        ),
    )
    return sales


def post_corrections(books: OperationalStore, checked: DataFrame) -> None:
    """Apply the net effect of the accepted corrections to the sale lines, and update totals, returns and stock."""
    candidate_lines = prefilter_by_keys(books.read("sale_detail"), checked, "line_id")
    lines = cut_lineage(
        join_lookup(
            candidate_lines, compute_net_corrections(checked), "line_id", skewed=False
        )
    )
    updated_lines = (
        lines.where("NOT deleted")
        .withColumns(
            {
                name: coalesce(f"new_{name}", name)
                for name in ("product_id", "quantity", "unit_price")
            }
        )
        .withColumns({"subtotal": line_amount(), "corrected": lit(True)})
    )
    books.revise("sale_detail", lines, updated_lines)
    refresh_totals(books, _track_changed_sales(books, lines))
    post_stock_events(books, build_correction_stock_events(checked))
    reverse_returns(books, lines.where("deleted"))
    record_outcomes(books, checked, "line_update")


def apply_pending_corrections(books: OperationalStore) -> None:
    """Validate and post all unprocessed corrections. This is a no-op if there are none."""
    entries = pending_entries(books, *CORRECTION_KINDS)
    if not entries.isEmpty():
        post_corrections(books, cut_lineage(check_corrections(books, entries)))


def merge_line_corrections(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge pending updates and deletes into the stored sale lines, and return all remaining lines.

    Each field takes its latest non-null update, subtotals of updated lines are recomputed, and deletes are final.
    Header totals are refreshed in the same run. Entries with no matching line are quarantined.
    """
    books = OperationalStore(spark, source_dir, store_dir)
    books.keep_copy("sale_detail")
    apply_pending_corrections(books)
    books.commit()
    return books.read("sale_detail").selectExpr(
        "line_id",
        "sale_id",
        "product_id",
        "quantity",
        "unit_price",
        "subtotal",
        "corrected IS TRUE AS corrected",
    )


def post_cancellations(books: OperationalStore, checked: DataFrame) -> None:
    """Delete the cancelled sales along with their lines, returns and receivables, and restock their units."""
    sales = _track_changed_sales(books, get_cancelled_sales(checked))
    lines = cut_lineage(
        join_lookup(
            books.read("sale_detail"), sales.select("sale_id"), "sale_id", "left_semi"
        )
    )
    books.revise("sale_header", sales)
    books.revise("sale_detail", lines)
    post_stock_events(books, build_stock_events(lines, "corrected"))
    reverse_returns(books, lines)
    void_receivables(books, sales)
    record_outcomes(books, checked, "sale_delete")


def cancel_sales_cascade(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    keep_billed_sales: bool = False,
) -> DataFrame:
    """Cascade-delete the sales cancelled by pending entries. Headers and lines are updated atomically.

    Their returns, receivables and allocated payments move to the 'voided_' ledgers, and their point-of-sale payments
    move to 'unmatched_payments'. With ``keep_billed_sales``, sales that have a receivable are retained instead.
    Returns a summary for each sale id remaining in either table. Pre-existing orphan lines are left untouched.
    """
    books = OperationalStore(spark, source_dir, store_dir)
    books.keep_copy("sale_header", "sale_detail")
    entries = pending_entries(books, "sale_delete")
    if not entries.isEmpty():
        post_cancellations(
            books, check_cancellations(books, entries, keep_billed_sales)
        )
    books.commit()
    line_totals = (
        books.read("sale_detail")
        .groupBy("sale_id")
        .agg(count("*").alias("n"), F.sum("quantity").alias("units"))
    )
    return (
        books.read("sale_header")
        .join(line_totals, "sale_id", "full")
        .selectExpr(
            "sale_id",
            "total IS NOT NULL AS has_header",
            "CAST(total AS DECIMAL(12, 2)) AS total",
            "zeroifnull(n) AS line_count",
            "zeroifnull(units) AS units",
        )
    )
