"""Allocation of customer receipts that do not reference a specific sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywright.functions.money import money_or_zero
from tallywright.ledgers.allocation import PAGE_ROWS, allocate
from tallywright.ledgers.line_changes import get_cancelled_sales
from tallywright.ledgers.receivables import (
    adjust_receivables,
    get_all_payments,
    get_all_receivables,
    post_payments,
    settle_receivables,
)
from tallywright.operators.joins import join_lookup
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import (
    ACCEPTED,
    first_failed_rule,
    pending_entries,
    record_outcomes,
    resolve_customer,
)

RECEIPT_RULES = {
    "amount is not above 0": "amount > 0",
    "unknown customer": "customer_id IS NOT NULL",
    "nothing open": "sale_id IS NOT NULL",
}


def check_receipts(
    store: OperationalStore,
    entries: DataFrame,
    receivables: DataFrame,
    cancellations: DataFrame | None = None,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Validate receipts and match each one to the receivable it pays.

    Given the validated ``cancellations`` from the same loads, receipts are allocated one load period at a time.
    Each can then only match receivables loaded up to that period and not cancelled by an earlier load.
    """
    receipts = cut_lineage(resolve_customer(entries, store))
    valid_receipts = receipts.where("amount > 0 AND customer_id IS NOT NULL")
    payer_receivables = join_lookup(
        receivables,
        valid_receipts.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    debts = settle_receivables(payer_receivables, get_all_payments(store)).where(
        "balance > 0"
    )

    round_sql = "'' AS turn"
    last_round_sql = "string(NULL) AS last_turn"
    if cancellations is not None:
        debts = join_lookup(
            debts, get_cancelled_sales(cancellations), "sale_id", "left", skewed=False
        )
        round_sql = "coalesce(load_period, '') AS turn"
        last_round_sql = "cancelled_in AS last_turn"
    allocations = allocate(
        debts.selectExpr(
            "sale_id AS id",
            "customer_id",
            "issue_date AS date",
            "balance AS amount",
            round_sql,
            last_round_sql,
        ),
        valid_receipts.selectExpr(
            "entry_id AS id", "customer_id", "entry_date AS date", "amount", round_sql
        ),
        page_rows,
    ).withColumnsRenamed({"receipt_id": "entry_id", "debt_id": "sale_id"})
    return cut_lineage(
        receipts.join(allocations, "entry_id", "left").withColumn(
            "reason", first_failed_rule(RECEIPT_RULES)
        )
    )


def post_receipts(store: OperationalStore, validated: DataFrame) -> None:
    """Record a payment for each allocated receipt, and settle the stored receivables if that table exists."""
    payments = validated.where(ACCEPTED).withColumnsRenamed(
        {"entry_date": "paid_on", "type_name": "pay_method"}
    )
    store.append("payment", payments)
    if store.holds("receivable"):
        post_payments(store)
    record_outcomes(store, validated, "receipt")


def allocate_receipts(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Allocate each pending receipt, in date order, to its customer's oldest open receivable.

    Stores a payment for each allocated receipt and quarantines those with no open receivable. Returns every
    receipt with a positive amount, along with the amount ``applied`` and the receivable's remaining balance.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    adjust_receivables(store)
    validated = check_receipts(
        store,
        pending_entries(store, "receipt"),
        get_all_receivables(store),
        page_rows=page_rows,
    )
    post_receipts(store, validated)
    store.commit()
    return validated.where(col("amount") > 0).select(
        "entry_id",
        "customer_id",
        "sale_id",
        money_or_zero("applied").alias("applied"),
        "balance_after",
    )
