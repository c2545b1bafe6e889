"""Maintenance of finished goods stock in the operational store."""

from pyspark.sql import DataFrame

from tallywright.operators.stock import compute_finished_stock, build_ledger_events
from tallywright.sources.books import OperationalStore
from tallywright.sources.tables import Tables


def get_stock_history(tables: Tables) -> DataFrame:
    """Return stock events for all batches, sale lines (including those without a header) and recorded returns."""
    table_names = [
        "production_batch",
        "sale_detail",
        *filter(tables.holds, ["sale_return"]),
    ]
    return build_ledger_events({name: tables.read(name) for name in table_names})


def init_finished_stock(store: OperationalStore) -> None:
    """Backfill 'product_stock' from the stock history if the table does not exist yet."""
    if not store.holds("product_stock"):
        store.replace(
            "product_stock",
            compute_finished_stock(store.read("product"), get_stock_history(store)),
        )


def post_stock_events(store: OperationalStore, events: DataFrame) -> None:
    """Apply ``events`` to 'product_stock' if the table exists."""
    if store.holds("product_stock"):
        opening_events = build_ledger_events({}, store.read("product_stock"))
        store.replace(
            "product_stock",
            compute_finished_stock(
                store.read("product"), opening_events.unionByName(events)
            ),
        )
