"""Jobs that update finished goods stock, each for one event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.defaults import REORDER_POINT
from tallywright.ledgers.finished_stock import init_finished_stock, get_stock_history
from tallywright.ledgers.line_changes import (
    CORRECTION_KINDS,
    check_corrections,
    build_correction_stock_events,
)
from tallywright.ledgers.returns import check_returns, post_returns
from tallywright.operators.stock import compute_finished_stock
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import pending_entries
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables


def add_production(stock: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert the quantities in ``batches`` into ``stock``, inserting a row for any product that has none."""
    produced = batches.groupBy("product_id").agg(F.sum("quantity").alias("made"))
    return stock.join(produced, "product_id", "full").selectExpr(
        "product_id",
        "zeroifnull(produced) + zeroifnull(made) AS produced",
        "zeroifnull(available) + zeroifnull(made) AS available",
        "zeroifnull(reserved) AS reserved",
        f"coalesce(reorder_point, {REORDER_POINT}) AS reorder_point",
        "coalesce(inserted, true) AS inserted",
    )


def stock_after_production(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add unposted production batches to a persisted stock table that excludes sales.

    The stock and the posted batch IDs are committed together, which makes the job idempotent.
    ``inserted`` flags products that had no stock row before their first batch.
    """
    tables = Tables(spark, source_dir)
    journal = JournalStore(spark, store_dir, "production_stock")
    batches = tables.read("production_batch")
    if journal.holds("stock"):
        stock = journal.read("stock")
        batches = batches.join(journal.read("posted"), "batch_id", "left_anti")
    else:
        stock = tables.read("product").where("available IS NOT NULL")
        stock = stock.selectExpr("*", "0 AS produced", "false AS inserted")
    journal.replace("stock", add_production(stock, batches))
    journal.append("posted", batches.select("batch_id"))
    journal.commit()
    return journal.read("stock")


def stock_after_sale_changes(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute and store each stocked product's stock level after pending sale line corrections.

    ``corrected`` is the net stock gain from lines that are updated, reassigned to or from the product, or deleted.
    The lines themselves are updated separately by ``merge_line_corrections``.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    corrections = check_corrections(store, pending_entries(store, *CORRECTION_KINDS))
    events = get_stock_history(store).union(build_correction_stock_events(corrections))
    stock = _select_stocked_products(
        compute_finished_stock(store.read("product"), events), "corrected"
    )
    return TableFolder(spark, store_dir, "ledgers").replace(
        "stock_after_sale_changes", stock
    )


def stock_after_returns(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Post pending returns and report each stocked product's stock level after production, sales and returns."""
    store = OperationalStore(spark, source_dir, store_dir)
    post_returns(store, check_returns(store, pending_entries(store, "return")))
    init_finished_stock(store)
    store.commit()
    return _select_stocked_products(store.read("product_stock"), "returned")


def _select_stocked_products(stock: DataFrame, counter_col: str) -> DataFrame:
    return stock.where("opening IS NOT NULL").selectExpr(
        "product_id",
        "zeroifnull(produced) AS produced",
        "sold",
        counter_col,
        "available",
    )
