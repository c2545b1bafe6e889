"""Load sale documents as headers and lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallywright.defaults import RUN_TIME
from tallywright.functions.money import line_amount, money_or_zero
from tallywright.ledgers.finished_stock import post_stock_events
from tallywright.ledgers.receivables import open_missing_receivables
from tallywright.operators.ordered import with_sequential_ids
from tallywright.operators.stock import build_stock_events
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import (
    ACCEPTED,
    first_failed_rule,
    pending_entries,
    record_outcomes,
    resolve_customer,
    resolve_master,
    resolve_product,
    resolve_user,
    with_new_ids,
)

DOCUMENT_RULES = {
    "unknown customer": "customer_id IS NOT NULL",
    "unknown sale type": "sale_type_id IS NOT NULL",
    "a line lacks a positive quantity or a price": "bad_line IS NOT TRUE",
}


def _with_checked_lines(books: OperationalStore, entries: DataFrame) -> DataFrame:
    """Add each document's ``lines`` with product ids and subtotals, its ``total`` and a ``bad_line`` flag.

    The document is attached to its first line only, so it is shuffled once and needs no join back to its lines.
    """
    exploded = entries.selectExpr(
        "entry_id",
        "struct(*) AS document",
        "posexplode_outer(doc_lines) AS (place, line)",
    )
    lines = exploded.selectExpr(
        "entry_id",
        "IF(place > 0, NULL, document) document",
        "place + 1 line_no",
        "line.*",
    )
    lines = resolve_product(lines, "product_name", books)
    line_struct = "(line_no, product_name, product_id, quantity, unit_price, subtotal)"
    # collect_list is bounded by the size of the document's original doc_lines array.
    return (
        lines.withColumn("subtotal", when(col("product_id").isNotNull(), line_amount()))
        .groupBy("entry_id")
        .agg(
            expr("any_value(document, true) AS document"),
            expr(f"collect_list(IF(line_no IS NULL, NULL, {line_struct})) AS lines"),
            expr("sum(subtotal) AS total"),
            expr(
                "bool_or(product_id IS NOT NULL AND (quantity > 0 AND unit_price >= 0) IS NOT TRUE) AS bad_line"
            ),
        )
        .select("document.*", "lines", "total", "bad_line")
    )


def check_sales(books: OperationalStore, entries: DataFrame) -> DataFrame:
    """Validate sale documents: the customer and sale type must exist, and all lines of known products be valid."""
    documents = resolve_master(
        resolve_customer(entries, books), "type_name", books, "sale_type"
    )
    documents = _with_checked_lines(books, resolve_user(documents, books))
    checked = documents.withColumns(
        {"total": money_or_zero("total"), "reason": first_failed_rule(DOCUMENT_RULES)}
    )
    # Skip ids still referenced by orphaned lines, which would otherwise be linked to a new sale.
    max_sale_id = max(
        books.last_id("sale_header"), *books.greatest("sale_detail", "sale_id")
    )
    return with_new_ids(checked, "sale_id", max_sale_id)


def post_sales(books: OperationalStore, checked: DataFrame) -> None:
    """Append the accepted documents as headers and lines, deduct their stock and open their receivables."""
    documents = checked.where(ACCEPTED).withColumn("sale_date", col("entry_date"))
    exploded = documents.selectExpr(
        "entry_id", "load_period", "kind", "sale_id", "inline(lines)"
    )
    lines = with_sequential_ids(
        exploded.where("product_id IS NOT NULL"),
        "line_id",
        ["entry_id", "line_no"],
        books.last_id("sale_detail"),
    )
    books.append("sale_header", documents)
    books.append("sale_detail", lines)
    post_stock_events(books, build_stock_events(lines, "sold"))
    open_missing_receivables(books, documents)

    record_outcomes(books, checked, "sale")
    rejected_lines = exploded.where("product_id IS NULL").selectExpr(
        "*",
        "'unknown product' AS reason",
        "to_json((product_name, quantity, unit_price)) AS content",
    )
    books.append("quarantine", rejected_lines)


def load_sale_documents(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Load the pending sale documents as headers and lines, with new ids, subtotals and totals.

    A line with an unknown product is dropped; any other error rejects the whole document. Both are quarantined.
    Returns each loaded line with its header, and a row with ``line_no`` 0 for a document left without lines.
    """
    books = OperationalStore(spark, source_dir, store_dir, run_time)
    checked = check_sales(books, pending_entries(books, "sale"))
    post_sales(books, checked)
    books.commit()
    lines = checked.where(ACCEPTED).selectExpr(
        "*", "inline_outer(filter(lines, line -> line.product_id IS NOT NULL))"
    )
    return lines.selectExpr(
        "entry_id",
        "zeroifnull(line_no) AS line_no",
        "sale_id",
        "entry_date AS sale_date",
        "customer_id",
        "sale_type_id",
        "user_id",
        "product_id",
        "quantity",
        "unit_price",
        "subtotal",
        "total",
    )
