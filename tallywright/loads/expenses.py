"""Validate and load expenses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywright.defaults import RUN_TIME
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import (
    ACCEPTED,
    first_failed_rule,
    pending_entries,
    record_outcomes,
    resolve_master,
    resolve_user,
    with_new_ids,
)

EXPENSE_RULES = {
    "unknown category": "category_id IS NOT NULL",
    "amount is missing or negative": "amount >= 0",
}


def check_expenses(books: OperationalStore, entries: DataFrame) -> DataFrame:
    """Validate the entries, accepting those with a known category and a non-negative amount."""
    resolved = resolve_user(
        resolve_master(entries, "type_name", books, "expense_category"), books
    )
    checked = resolved.withColumn("reason", first_failed_rule(EXPENSE_RULES))
    return with_new_ids(checked, "expense_id", books.last_id("expense"))


def post_expenses(books: OperationalStore, checked: DataFrame) -> DataFrame:
    """Append and return the accepted expenses, deriving each one's accounting month from its entry date."""
    expenses = checked.where(ACCEPTED).selectExpr(
        "entry_id",
        "expense_id",
        "entry_date AS expense_date",
        "category_id",
        "user_id",
        "year(entry_date) AS expense_year",
        "month(entry_date) AS expense_month",
        "amount",
        "notes AS detail",
        "load_period",
    )
    books.append("expense", expenses)
    record_outcomes(books, checked, "expense")
    return expenses


def load_expenses(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Append the pending expenses to a stored copy of the expense table, and return them.

    New ids continue from the last existing id without gaps. Invalid entries are quarantined.
    """
    books = OperationalStore(spark, source_dir, store_dir, run_time)
    books.keep_copy("expense")
    expenses = post_expenses(
        books, check_expenses(books, pending_entries(books, "expense"))
    )
    books.commit()
    return expenses.drop("load_period")
