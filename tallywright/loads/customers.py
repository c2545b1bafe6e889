"""Validate and load new customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywright.defaults import RUN_TIME
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import (
    ACCEPTED,
    OUTCOME_SQL,
    first_failed_rule,
    pending_entries,
    record_outcomes,
    resolve_master,
    skip_duplicate_keys,
    with_new_ids,
)

CUSTOMER_RULES = {
    "no name": "party_name IS NOT NULL",
    "unknown customer type": "customer_type_id IS NOT NULL",
}

NEW_CUSTOMER_COLUMNS = {
    "customer_id": "customer_id",
    "customer_type_id": "customer_type_id",
    "credit_limit": "zeroifnull(amount)",
    "balance": "CAST(0 AS DECIMAL(12, 2))",
    "status": "'active'",
}


def check_customers(books: OperationalStore, entries: DataFrame) -> DataFrame:
    """Validate the entries, accepting the first valid one per ``id_number`` that no customer currently uses."""
    resolved = resolve_master(entries, "type_name", books, "customer_type")
    checked = resolved.withColumn("reason", first_failed_rule(CUSTOMER_RULES))
    checked = skip_duplicate_keys(checked, books.customers("id_number"), "id_number")
    return with_new_ids(checked, "customer_id", books.last_id("customer_feed"))


def post_customers(books: OperationalStore, checked: DataFrame) -> None:
    """Append the accepted entries to the customer feed as the initial version of each new customer."""
    max_customer_id, max_change_no = books.greatest(
        "customer_feed", "customer_id", "change_no"
    )
    customers = checked.where(ACCEPTED).selectExpr(
        *[f"{expr} AS {name}" for name, expr in NEW_CUSTOMER_COLUMNS.items()],
        f"customer_id + {max_change_no - max_customer_id} AS change_no",
        "id_number",
        "party_name AS customer_name",
        "true AS active",
        "entry_id",
        "load_period",
    )
    books.append("customer_feed", customers)
    record_outcomes(books, checked, "customer")


def load_customers(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Insert pending customers into a stored copy of the customer table, skipping duplicates on ``id_number``.

    Returns each entry's outcome ('inserted', 'skipped' or 'rejected'), with the new customer's values for inserted
    entries. Entries with a null ``id_number`` are never treated as duplicates.
    """
    books = OperationalStore(spark, source_dir, store_dir, run_time)
    checked = check_customers(books, pending_entries(books, "customer"))
    books.keep_copy("customer_feed")
    post_customers(books, checked)
    books.commit()
    return checked.selectExpr(
        "entry_id",
        f"IF({ACCEPTED}, 'inserted', {OUTCOME_SQL}) AS outcome",
        *[
            f"IF({ACCEPTED}, {expr}, NULL) AS {name}"
            for name, expr in NEW_CUSTOMER_COLUMNS.items()
        ],
    )
