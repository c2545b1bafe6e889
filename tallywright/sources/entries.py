"""Helpers for loading entries: find pending entries, resolve names to IDs and record each outcome.

Every kind of entry is processed in two steps. Its ``check_`` function returns all entries with their resolved IDs and
a ``reason`` column, which is null for accepted entries. Its ``post_`` function then updates the operational store.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, min_by

from tallywright.operators.joins import join_lookup
from tallywright.operators.ordered import with_sequential_ids
from tallywright.operators.versions import flag_new_keys
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.schemas import ENTRY_FIELDS
from tallywright.sources.tables import Tables

ACCEPTED = "reason IS NULL"

# The only reason that is not an error: the entry is a no-op, so it is skipped rather than rejected.
ALREADY_PRESENT = "already present"
OUTCOME_SQL = f"CASE WHEN {ACCEPTED} THEN 'loaded' WHEN reason = '{ALREADY_PRESENT}' THEN 'skipped' ELSE 'rejected' END"


def pending_entries(
    books: OperationalStore, *kinds: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Return unprocessed entries of the given kinds, optionally filtered by load period."""
    predicate = col("kind").isin(*kinds)
    if periods is not None:
        predicate &= col("load_period").isin(list(periods))
    return cut_lineage(exclude_logged_entries(books, books.entries(*kinds), predicate))


def exclude_logged_entries(
    books: OperationalStore, entries: DataFrame, predicate: Column
) -> DataFrame:
    """Return the entries that match ``predicate``, a filter on kind and period, and are not in the entry log."""
    if not books.holds("entry_log"):
        return entries.where(predicate)
    return entries.where(predicate).join(
        books.read("entry_log").where(predicate), "entry_id", "left_anti"
    )


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule whose SQL condition is false or null, or null if all rules pass."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def resolve_id(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Add the ID for the text in ``column``, or null if unmatched. ``lookup_df`` has the columns (ID, text).

    Matching is exact and nulls never match. If several rows have the same text, the lowest ID is used.
    """
    id_column, text_column = lookup_df.columns
    id_lookup = lookup_df.groupBy(col(text_column).alias(column)).agg(
        F.min(id_column).alias(id_column)
    )
    return join_lookup(df, id_lookup, column, "left")


def resolve_master(
    df: DataFrame, column: str, tables: Tables, entity: str
) -> DataFrame:
    """Add the ID of the master data record whose name matches ``column``."""
    return resolve_id(df, column, tables.members(entity, "entry_name"))


def resolve_product(df: DataFrame, column: str, tables: Tables) -> DataFrame:
    """Add ``product_id`` by looking up the product name in ``column``."""
    return resolve_id(
        df, column, tables.read("product").select("product_id", "product_name")
    )


def resolve_user(entries: DataFrame, tables: Tables) -> DataFrame:
    """Add ``user_id`` by looking up the email of the user who submitted each entry."""
    return resolve_id(entries, "user_email", tables.members("user", "email"))


def resolve_customer(entries: DataFrame, books: OperationalStore) -> DataFrame:
    """Add ``customer_id`` by looking up each entry's identity number as of its load period."""
    return _resolve_as_of_load(
        entries, "customer_id", "id_number", books.customers("id_number", "load_period")
    )


def resolve_order(entries: DataFrame, books: OperationalStore) -> DataFrame:
    """Add ``order_id`` by looking up each entry's order number as of its load period."""
    return _resolve_as_of_load(
        entries, "order_id", "order_number", books.read("production_order")
    )


def existed_at_load_sql(period_column: str) -> str:
    """Return a SQL predicate that is true if a referenced row existed as of the entry's load period.

    ``period_column`` holds the row's load period and is null for source rows. This point-in-time check makes loading
    several months in one batch equivalent to loading them sequentially.
    """
    return f"({period_column} IS NULL OR {period_column} <= load_period)"


def _resolve_as_of_load(
    entries: DataFrame, id_column: str, natural_key: str, lookup_df: DataFrame
) -> DataFrame:
    id_lookup = lookup_df.groupBy(natural_key).agg(
        F.min(id_column).alias(id_column),
        min_by("load_period", id_column).alias("_loaded_in"),
    )
    joined_df = join_lookup(entries, id_lookup, natural_key, "left")
    return joined_df.withColumn(
        id_column, expr(f"IF({existed_at_load_sql('_loaded_in')}, {id_column}, NULL)")
    ).drop("_loaded_in")


def skip_duplicate_keys(
    checked_df: DataFrame, existing_df: DataFrame, key: str, order_by: str = "entry_id"
) -> DataFrame:
    """Mark accepted entries as skipped if ``key`` is in ``existing_df`` or was accepted earlier by ``order_by``."""
    flagged_df = flag_new_keys(
        checked_df, existing_df, key, order_by, eligible=expr(ACCEPTED)
    )
    return flagged_df.withColumn(
        "reason", coalesce("reason", first_failed_rule({ALREADY_PRESENT: "is_new"}))
    )


def with_new_ids(
    checked_df: DataFrame, id_column: str, after: int, order_by: str = "entry_id"
) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1`` to accepted entries, ordered by ``order_by``."""
    numbered_df = with_sequential_ids(
        checked_df, id_column, [col("reason").isNotNull(), order_by], after
    )
    return numbered_df.withColumn(id_column, expr(f"IF({ACCEPTED}, {id_column}, NULL)"))


def record_outcomes(books: OperationalStore, checked_df: DataFrame, kind: str) -> None:
    """Log the outcome of every checked entry, and quarantine rejected entries with their raw input as JSON."""
    outcomes_df = checked_df.withColumn("outcome", expr(OUTCOME_SQL))
    books.append("entry_log", outcomes_df)
    raw_columns = ", ".join(["entry_date", "user_email", *ENTRY_FIELDS[kind], "notes"])
    rejected_df = outcomes_df.where("outcome = 'rejected'")
    books.append(
        "quarantine",
        rejected_df.withColumn("content", expr(f"to_json(struct({raw_columns}))")),
    )
