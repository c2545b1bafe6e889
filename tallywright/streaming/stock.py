"""Streaming jobs that keep stock levels up to date as events arrive.

Spark's state store holds one running total per id, on disk. Each micro-batch emits and writes only the items it has
events for, using the same plan regardless of item count. Events are pre-aggregated before the shuffle, which avoids
hot keys. Totals are also kept for ids missing from the item table, so an item added later includes its earlier events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywright.operators.joins import join_lookup
from tallywright.operators.stock import (
    compute_finished_stock,
    compute_material_flows,
    material_stock,
    stock_alert,
    build_stock_events,
    aggregate_stock_events,
)
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.streaming.change_log import ChangeLog
from tallywright.streaming.runner import (
    FILES_PER_BATCH,
    STATE_PARTITIONS,
    run_stream,
    create_stateful_session,
)


def stream_product_stock(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain a table of finished-goods stock and alerts from streams of production batches and sale lines.

    A product appears once it has an opening stock or a production batch; earlier sale lines are still counted.
    """
    sources = Tables(create_stateful_session(spark, state_partitions), source_dir)
    produced_df = build_stock_events(
        sources.stream("production_batch", files_per_batch), "produced"
    )
    sold_df = build_stock_events(sources.stream("sale_detail", files_per_batch), "sold")

    def compute_stock(tables: Tables, totals_df: DataFrame) -> DataFrame:
        tracked_df = (
            compute_finished_stock(tables.read("product"), totals_df)
            .where("available IS NOT NULL")
            .fillna({"produced": 0})
        )
        alert = stock_alert("available", "reorder_point").alias("alert")
        return tracked_df.select("product_id", "produced", "sold", "available", alert)

    journal = JournalStore(spark, store_dir, "product_stock_stream")
    return _maintain_stock(
        aggregate_stock_events(produced_df.union(sold_df)),
        journal,
        source_dir,
        "product",
        compute_stock,
        trigger_interval,
    )


def stream_material_stock(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain a table of inflow, outflow and stock per material from the stream of material movements."""
    sources = Tables(create_stateful_session(spark, state_partitions), source_dir)
    flows_df = compute_material_flows(
        sources.stream("material_movement", files_per_batch)
    )

    def compute_stock(tables: Tables, totals_df: DataFrame) -> DataFrame:
        stock_df = material_stock(tables.members("material", "stock"), totals_df)
        return stock_df.select(
            "material_id", "received", "consumed", "stock", "last_movement_date"
        )

    journal = JournalStore(spark, store_dir, "material_stock_stream")
    return _maintain_stock(
        flows_df, journal, source_dir, "master_entry", compute_stock, trigger_interval
    )


def _maintain_stock(
    running_totals_df: DataFrame,
    journal: JournalStore,
    source_dir: str,
    item_table: str,
    compute_stock: Callable[[Tables, DataFrame], DataFrame],
    trigger_interval: str | None,
) -> DataFrame:
    """Upsert the changed totals and their items' stock. All items are rewritten only when ``item_table`` changes."""
    key = running_totals_df.columns[0]
    totals_log = ChangeLog(journal, "sums", key)
    stock_log = ChangeLog(journal, "stock", key)

    def rebuild_if_items_changed(tables: Tables) -> bool:
        item_files = tables.delivered_files(item_table)
        if journal.progress.get("items") == item_files:
            return False
        stock_log.replace(compute_stock(tables, totals_log.read()))
        journal.progress["items"] = item_files
        return True

    def write_batch(changed_df: DataFrame) -> None:
        # Reopen the tables for each batch so that a long-running stream picks up newly added items.
        tables = Tables(journal.spark, source_dir)
        totals_log.update(changed_df)
        if not rebuild_if_items_changed(tables):
            stock_log.update(
                join_lookup(
                    compute_stock(tables, changed_df),
                    changed_df.select(key),
                    key,
                    "left_semi",
                    skewed=False,
                )
            )

    run_stream(
        running_totals_df, journal, write_batch, trigger_interval, is_aggregate=True
    )
    if rebuild_if_items_changed(Tables(journal.spark, source_dir)):
        journal.commit()
    return stock_log.read()
