"""Accounts receivable for credit sales, and the application of customer payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, zeroifnull

from tallywright.defaults import CREDIT_SALE_TYPE, CREDIT_TERMS_DAYS
from tallywright.functions.dates import DateLike, date_literal, utc_date
from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.changes import diff_rows, filter_by_keys
from tallywright.operators.joins import join_lookup, union_all
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.tables import Tables

IS_PAYMENT = "ref_table = 'receivable' AND amount > 0"

# Inclusive (start, end) sale dates covered by a run; None leaves that end unbounded.
DateRange = tuple[DateLike | None, DateLike | None]


def build_receivables(
    tables: Tables, sales: DataFrame | None = None, terms_days: int = CREDIT_TERMS_DAYS
) -> DataFrame:
    """Build an unpaid, single-instalment receivable per positive credit sale in ``sales`` (default: all sales)."""
    sales = tables.read("sale_header") if sales is None else sales
    credit_sale_types = tables.members("sale_type", "entry_name").where(
        col("entry_name") == CREDIT_SALE_TYPE
    )
    return join_lookup(
        sales.where("total > 0"), credit_sale_types, "sale_type_id", "left_semi"
    ).selectExpr(
        "*",
        "sale_date AS issue_date",
        f"date_add(sale_date, {terms_days:d}) AS due_date",
        "CAST(total AS DECIMAL(18, 2)) AS amount",
        "0L AS payments",
        "0 AS paid",
        "total AS balance",
        "'pending' AS status",
        "1 AS instalment",
        "1 AS instalments",
    )


def get_all_receivables(tables: Tables) -> DataFrame:
    """Return an unpaid receivable for each credit sale's current total, preserving any stored payment terms."""
    derived = build_receivables(tables)
    if not tables.holds("receivable"):
        return derived
    terms = tables.read("receivable").selectExpr(
        "sale_id", "datediff(due_date, issue_date) AS days", "opened_in_run"
    )
    due_date = expr("coalesce(date_add(issue_date, days), due_date)")
    return (
        derived.join(terms, "sale_id", "left")
        .withColumn("due_date", due_date)
        .drop("days")
    )


def get_all_payments(tables: Tables) -> DataFrame:
    """Return deduplicated till payments for credit sales, regardless of flow direction, plus all allocated receipts.

    Tills do not know the sale ids generated by loads, so a movement referencing one is a false match and is excluded.
    """
    till_payments = (
        tables.read("cash_movement")
        .where(expr(IS_PAYMENT) & ~tables.was_given_out("sale_header", col("ref_id")))
        .select(
            "cash_id",
            expr("ref_id AS sale_id"),
            "amount",
            utc_date("moved_at").alias("paid_on"),
        )
        .distinct()
    )
    return (
        union_all([till_payments, tables.read("payment")])
        if tables.holds("payment")
        else till_payments
    )


def with_balance(receivables: DataFrame) -> DataFrame:
    """Derive ``balance`` and ``status`` from ``paid``. Overpayments are ignored, so the balance is never negative."""
    status_sql = "CASE WHEN paid >= amount THEN 'paid' WHEN paid > 0 THEN 'partial' ELSE 'pending' END"
    return receivables.withColumn("paid", money_or_zero("paid")).withColumns(
        {"balance": to_money("greatest(amount - paid, 0)"), "status": expr(status_sql)}
    )


def settle_receivables(receivables: DataFrame, payments: DataFrame) -> DataFrame:
    """Recompute ``receivables`` from ``payments``, which must contain their full payment history."""
    payment_totals = payments.groupBy("sale_id").agg(
        count("*").alias("payments"), F.sum("amount").alias("paid")
    )
    joined = receivables.drop("payments", "paid").join(
        payment_totals, "sale_id", "left"
    )
    return with_balance(joined.withColumn("payments", zeroifnull("payments")))


def open_missing_receivables(
    store: OperationalStore, sales: DataFrame, terms_days: int = CREDIT_TERMS_DAYS
) -> None:
    """Append a receivable for each credit sale in ``sales`` that does not have one yet."""
    missing = build_receivables(store, sales, terms_days)
    if store.holds("receivable"):
        missing = missing.join(store.read("receivable"), "sale_id", "left_anti")
    store.append(
        "receivable", missing.withColumn("opened_in_run", lit(store.journal.run))
    )


def open_receivables(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    periods: Sequence[DateRange] = ((None, "2026-03-31"), (None, None)),
    terms_days: int = CREDIT_TERMS_DAYS,
) -> DataFrame:
    """Create missing receivables in one run per sale date range, and return all stored receivables.

    Existing receivables are never modified, so the job is idempotent and periods may overlap.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    for start_date, end_date in periods:
        sales = store.read("sale_header")
        if start_date:
            sales = sales.where(col("sale_date") >= date_literal(start_date))
        if end_date:
            sales = sales.where(col("sale_date") <= date_literal(end_date))
        open_missing_receivables(store, sales, terms_days)
        store.commit()
    return store.read("receivable").selectExpr(
        "sale_id",
        "customer_id",
        "issue_date",
        "due_date",
        "CAST(amount AS DECIMAL(12, 2)) AS amount",
        "CAST(balance AS DECIMAL(12, 2)) AS balance",
        "status",
        "instalment",
        "instalments",
        "opened_in_run",
    )


def unmatched_payments(tables: Tables, receivables: DataFrame) -> DataFrame:
    """Return the deduplicated till payments that match none of ``receivables``."""
    return _join_till_payments(tables, receivables, "left_anti")


def _join_till_payments(tables: Tables, receivables: DataFrame, how: str) -> DataFrame:
    source_sale_ids = receivables.where(
        ~tables.was_given_out("sale_header", col("sale_id"))
    ).selectExpr("sale_id AS ref_id")
    return join_lookup(
        tables.read("cash_movement").where(IS_PAYMENT), source_sale_ids, "ref_id", how
    ).distinct()


def post_payments(store: OperationalStore) -> None:
    """Apply payments to the stored receivables, and write those that match none to 'unmatched_payments'.

    Only receivables whose payment state has changed are updated.
    """
    receivables = store.read("receivable")
    payment_state = struct("payments", "paid", "balance", "status")
    store.replace("unmatched_payments", unmatched_payments(store, receivables))
    settled = settle_receivables(
        receivables.withColumn("before", payment_state), get_all_payments(store)
    )
    changed = cut_lineage(settled.where(payment_state != col("before")).drop("before"))
    if not changed.isEmpty():
        store.revise("receivable", changed, changed)


def void_receivables(store: OperationalStore, cancelled_sales: DataFrame) -> None:
    """Void the sales' receivables and allocated receipts, and record their till payments as unmatched for refund."""
    store.void("payment", cancelled_sales.select("sale_id"))
    if (
        voided := store.void("receivable", cancelled_sales.select("sale_id"))
    ) is not None:
        store.append(
            "unmatched_payments", _join_till_payments(store, voided, "left_semi")
        )


def adjust_receivables(store: OperationalStore) -> None:
    """Sync the stored receivables with current sale totals, logging amount changes in 'receivable_adjustment'.

    A receivable is removed if its sale was deleted, is no longer on credit or no longer has a positive total, and
    the receipts allocated to it are voided. Paid amounts for the rest are recomputed by ``post_payments``.
    """
    if not store.holds("receivable"):
        return
    stored = store.read("receivable")
    billing_cols = ("sale_id", "customer_id", "issue_date", "amount")
    current = get_all_receivables(store).join(stored, "sale_id", "left_semi")
    changes = cut_lineage(diff_rows(stored, current.select(*billing_cols), "sale_id"))
    if changes.isEmpty():
        return
    amount_exprs = "old.amount AS old_amount", "zeroifnull(new.amount) AS new_amount"
    adjustments = changes.selectExpr(
        "sale_id", *amount_exprs, f"{store.journal.run} AS adjusted_in_run"
    )
    store.append("receivable_adjustment", adjustments.where("old_amount != new_amount"))
    store.void("payment", changes.where("new IS NULL").select("sale_id"))
    store.revise(
        "receivable", changes, cut_lineage(filter_by_keys(current, changes, "sale_id"))
    )


def apply_payments(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each credit sale's receivable with its paid amount, balance and status.

    Payments that match no receivable are written to 'unmatched_payments'. Balances are recomputed from the full
    payment history and each sale's current total, so the job is idempotent and does not depend on payment order
    or on whether a sale was corrected before or after billing. Only sale ranges that contain a changed
    receivable are rewritten.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    adjust_receivables(store)
    open_missing_receivables(store, store.read("sale_header"))
    post_payments(store)
    store.commit()
    return store.read("receivable").select(
        "sale_id", "amount", "payments", "paid", "balance", "status"
    )


def post_customer_balances(store: OperationalStore, settled: DataFrame) -> None:
    """Overwrite 'customer' with the current customers, deducting the amounts paid on their ``settled`` receivables."""
    paid_totals = (
        settled.where("paid > 0")
        .groupBy("customer_id")
        .agg(F.sum("paid").alias("paid"))
    )
    updates = {
        "opening_balance": to_money("balance"),
        "paid": money_or_zero("paid"),
        "balance": to_money("IF(paid IS NULL, balance, greatest(balance - paid, 0))"),
        "status": expr("IF(paid >= balance, 'active', status)"),
        "updated_at": when(col("paid").isNull(), col("updated_at")).otherwise(
            store.now
        ),
    }
    store.replace(
        "customer",
        store.customers().join(paid_totals, "customer_id", "left").withColumns(updates),
    )


def customer_balances(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reduce each customer's balance by the total paid on their credit sales, with a floor of 0.

    Customers who have paid in full are reactivated. Customers without payments are unchanged.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    post_customer_balances(
        store, settle_receivables(get_all_receivables(store), get_all_payments(store))
    )
    store.commit()
    return store.read("customer").select(
        "customer_id", "opening_balance", "paid", "balance", "status"
    )
