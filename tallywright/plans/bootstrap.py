"""Build the operational store and the data marts from scratch, using the source tables and the load entries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywright.defaults import RUN_TIME
from tallywright.ledgers.cash import (
    CASH_KINDS,
    carry_forward_balances,
    build_cash_sessions,
    check_cash_entries,
    post_sessions,
    with_cash_flows,
)
from tallywright.ledgers.consumption import post_pending_consumption
from tallywright.ledgers.finished_stock import init_finished_stock
from tallywright.ledgers.line_changes import (
    CORRECTION_KINDS,
    check_cancellations,
    check_corrections,
)
from tallywright.ledgers.receipts import check_receipts, post_receipts
from tallywright.ledgers.receivables import (
    adjust_receivables,
    open_missing_receivables,
    post_customer_balances,
    post_payments,
)
from tallywright.ledgers.returns import check_returns, post_returns
from tallywright.loads.cleaning import remap_order_number
from tallywright.loads.corrections import post_cancellations, post_corrections
from tallywright.loads.customers import check_customers, post_customers
from tallywright.loads.production import (
    check_order_patches,
    check_orders,
    post_order_patches,
    post_orders,
)
from tallywright.plans.monthly_load import (
    TRANSACTION_TABLES,
    TRANSACTION_STEPS,
    LoadStep,
    get_pending_periods,
    chunk_periods,
    load_concurrently,
)
from tallywright.plans.warehouse import build_and_verify
from tallywright.quality.audit import audit_operational_store
from tallywright.session import cut_lineage, run_concurrently, resolve_store_dir
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import pending_entries, record_outcomes
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import ENTRY_FIELDS

MASTER_DATA_STEPS = {
    "customer": LoadStep(check_customers, post_customers),
    "order": LoadStep(check_orders, post_orders),
}
PATCH_STEPS = {"order_patch": LoadStep(check_order_patches, post_order_patches)}


def compute_opening_balances(books: OperationalStore) -> None:
    """Initialize finished stock and receivables from the source tables."""
    init_finished_stock(books)
    open_missing_receivables(books, books.read("sale_header"))
    books.commit(bootstrap="under way")


def apply_months(
    books: OperationalStore, months: Sequence[str], keep_billed_sales: bool = False
) -> None:
    """Apply all entries for a batch of consecutive months and update the affected ledgers.

    Within a month, customers and orders are loaded first, then transactions, then amendments and settlements.
    An entry only sees data from its own and earlier months, so a batch can share one pass over the large tables
    and still give the same result as loading one month at a time.
    """

    def read_entries(*kinds: str) -> DataFrame:
        pending = pending_entries(books, *kinds, periods=months)
        has_order_number = "order_number" in pending.columns
        return (
            pending.withColumn("order_number", remap_order_number())
            if has_order_number
            else pending
        )

    load_concurrently(books, MASTER_DATA_STEPS, read_entries)
    load_concurrently(books, PATCH_STEPS | TRANSACTION_STEPS, read_entries)
    books.flush()

    cash_entries = books.read("load_entry").where(col("kind").isin(*CASH_KINDS))
    cash_entries = cash_entries.where(
        col("load_period") <= books.journal.progress["last_month"]
    )
    cancellations = cut_lineage(
        check_cancellations(books, read_entries("sale_delete"), keep_billed_sales)
    )

    def check_amendments() -> tuple[DataFrame, DataFrame]:
        checked = cut_lineage(
            check_corrections(books, read_entries(*CORRECTION_KINDS), cancellations)
        )
        return checked, check_returns(
            books, read_entries("return"), checked, cancellations
        )

    (corrections, returns), receipts, sessions = run_concurrently(
        books.spark,
        check_amendments,
        lambda: check_receipts(
            books, read_entries("receipt"), books.read("receivable"), cancellations
        ),
        lambda: carry_forward_balances(
            with_cash_flows(
                build_cash_sessions(cash_entries), books.read("cash_movement")
            )
        ),
    )
    post_pending_consumption(books)
    post_receipts(books, receipts)
    post_sessions(books, sessions)
    record_outcomes(
        books, check_cash_entries(read_entries(*CASH_KINDS), cash_entries), "cash_open"
    )
    # Post returns first, because deletions in later months reverse them.
    post_returns(books, returns)
    post_corrections(books, corrections)
    post_cancellations(books, cancellations)
    books.keep_copy("customer_feed", *TRANSACTION_TABLES)


def compute_closing_balances(books: OperationalStore) -> None:
    """Update receivables to match the corrected sales, post payments and compute each customer's balance."""
    adjust_receivables(books)
    open_missing_receivables(books, books.read("sale_header"))
    post_payments(books)
    books.flush()
    post_customer_balances(books, books.read("receivable"))
    books.flush()


def datamart_bootstrap(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    months_per_run: int | None = None,
    run_time: datetime | str = RUN_TIME,
    keep_billed_sales: bool = False,
) -> DataFrame:
    """Reset the operational store, apply every load entry month by month, rebuild the marts and verify the result.

    Progress is committed after every ``months_per_run`` months; by default all months form one batch. An
    interrupted job resumes from its last commit, while rerunning a finished job starts from scratch. With
    ``keep_billed_sales``, entries that cancel a sale with a receivable are rejected.

    Returns the audit: one row per check, with its expected and actual value. The job fails on any mismatch.
    The mart tests and the reconciliation also report issues in the source data, so they do not fail the job;
    their results are written to the store's 'quality' layer.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    resuming = (
        JournalStore(spark, store_dir, "books").progress.get("bootstrap") == "under way"
    )
    books = OperationalStore(spark, source_dir, store_dir, run_time, reset=not resuming)
    if not resuming:
        compute_opening_balances(books)

    # Run at least one batch even without entries, to post anything still pending in the source tables.
    for months in chunk_periods(
        get_pending_periods(books, col("kind").isin(*ENTRY_FIELDS)), months_per_run
    ) or [[]]:
        books.journal.progress["last_month"] = max(
            [books.journal.progress.get("last_month", ""), *months]
        )
        apply_months(books, months, keep_billed_sales)
        books.commit()

    compute_closing_balances(books)
    marts, _ = build_and_verify(books, store_dir)
    audit = TableFolder(spark, store_dir, "quality").replace(
        "audit", audit_operational_store(books, marts)
    )
    if failed_checks := [
        check.subject for check in audit.where("NOT passed").collect()
    ]:
        raise RuntimeError(
            f"The books in {store_dir} fail their audit: {', '.join(failed_checks)}."
        )
    books.commit(bootstrap="finished")
    return audit
