"""Load material purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col

from tallywright.defaults import RUN_TIME
from tallywright.functions.money import line_amount, to_money
from tallywright.ledgers.material_stock import post_movements
from tallywright.operators.joins import join_lookup
from tallywright.operators.ordered import with_running_total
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
from tallywright.sources.ids import PURCHASE_REFERENCE

PURCHASE_RULES = {
    "unknown supplier": "supplier_id IS NOT NULL",
    "unknown material": "material_id IS NOT NULL",
    "quantity is not above 0": "quantity > 0",
    "price is missing or negative": "unit_price >= 0",
}


def check_purchases(books: OperationalStore, entries: DataFrame) -> DataFrame:
    """Validate purchases against ``PURCHASE_RULES`` and number the accepted ones from 1 in ``serial``."""
    resolved = resolve_master(entries, "party_name", books, "supplier")
    resolved = resolve_user(
        resolve_master(resolved, "item_name", books, "material"), books
    )
    return with_new_ids(
        resolved.withColumn("reason", first_failed_rule(PURCHASE_RULES)),
        "serial",
        after=0,
    )


def post_purchases(books: OperationalStore, checked: DataFrame) -> DataFrame:
    """Append the accepted purchases, post an 'in' movement referencing each one, and return the movements."""
    max_movement_id, max_ref_id = books.greatest(
        "material_movement", "movement_id", PURCHASE_REFERENCE
    )
    max_purchase_id = max(books.last_id("material_purchase"), max_ref_id)
    purchases = checked.where(ACCEPTED).withColumns(
        {
            "purchase_id": col("serial") + max_purchase_id,
            "purchase_date": col("entry_date"),
            "total": line_amount(),
        }
    )
    movements = purchases.selectExpr(
        f"serial + {max_movement_id} AS movement_id",
        "entry_id",
        "purchase_id AS ref_id",
        "purchase_date AS movement_date",
        "supplier_id",
        "material_id",
        "'in' AS movement_type",
        "quantity",
        "unit_price",
        "total AS total_value",
        "'purchase' AS ref_table",
    )
    books.append("material_purchase", purchases)
    post_movements(books, movements)
    record_outcomes(books, checked, "purchase")
    return movements


def load_purchases(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Load the pending purchases, post a ledger movement for each and increase the material stock.

    Returns the new movements, each with the resulting stock of its material. Invalid entries are quarantined.
    """
    books = OperationalStore(spark, source_dir, store_dir, run_time)
    movements = post_purchases(
        books, check_purchases(books, pending_entries(books, "purchase"))
    )
    books.commit()

    # Work backwards from the stock just committed to avoid a second scan of the whole ledger.
    output_df = movements.drop("movement_id", "ref_table")
    newest_first = output_df.withColumn("age", bitwise_not("entry_id"))
    running_totals = with_running_total(
        newest_first, "since", "quantity", ["material_id"], ["age"]
    )
    with_stock = join_lookup(
        running_totals,
        books.read("material_stock").select("material_id", "stock"),
        "material_id",
    )
    return with_stock.select(
        *output_df.columns, to_money("stock - since + quantity").alias("stock_after")
    )
