"""Monthly load of the production cycle, from orders to finished stock."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, struct, zeroifnull

from tallywright.arguments import as_list
from tallywright.defaults import RUN_TIME
from tallywright.functions.money import money_or_zero
from tallywright.ledgers.consumption import get_batch_components, consume_materials
from tallywright.ledgers.finished_stock import init_finished_stock
from tallywright.loads.cleaning import remap_order_number
from tallywright.loads.production import (
    check_batches,
    check_order_patches,
    check_orders,
    post_batches,
    post_order_patches,
    post_orders,
)
from tallywright.operators.joins import join_lookup, union_all
from tallywright.plans.monthly_load import chunk_periods
from tallywright.session import cut_lineage, run_concurrently
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import ACCEPTED, exclude_logged_entries

AMENDING_KINDS = ("order_patch", "batch")

# Follow-up entry ids can collide with other entry ids, so follow-ups are logged and quarantined under prefixed kinds.
FOLLOWUP_PREFIX = "followup_"


def production_cycle_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    periods: Sequence[str] | None = None,
    periods_per_run: int | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Load production orders, patches, batches and material consumption for ``periods`` (yyyy-MM, default all).

    Each period's orders are inserted first, with remapped order numbers and their bills of materials from
    ``order_material``. Its patches and batches, including those in ``followup_entry``, are then matched against the
    orders stored so far; unmatched ones are not retried. A batch increases finished stock and consumes its order's
    bill of materials, with one 'out' movement per component. Rejected entries, unmatched patches and dropped
    components are quarantined with a reason.

    Each run processes ``periods_per_run`` periods (default all) and commits atomically. Entries that were already
    processed are skipped, so the job is idempotent and resumable.
    Returns each order entry's outcome ('inserted', 'skipped' or 'rejected') and the current state of its order.
    """
    op_store = OperationalStore(spark, source_dir, store_dir, run_time)
    scope_filter = (
        lit(True) if periods is None else col("load_period").isin(as_list(periods))
    )
    pending_df = cut_lineage(_get_pending_entries(op_store, scope_filter))
    for run_periods in chunk_periods(
        sorted(row[0] for row in pending_df.select("load_period").distinct().collect()),
        periods_per_run,
    ):
        _load_entries(op_store, pending_df.where(col("load_period").isin(run_periods)))
        op_store.commit()
    return _get_order_outcomes(op_store, scope_filter & expr("kind = 'order'"))


def _get_pending_entries(op_store: OperationalStore, scope_filter: Column) -> DataFrame:
    """Return unprocessed load and follow-up entries, with a ``turn`` column giving their processing order."""
    kinds = ("order", *AMENDING_KINDS)
    followups = (
        op_store.read("followup_entry")
        .distinct()
        .withColumn("kind", concat(lit(FOLLOWUP_PREFIX), "kind"))
    )
    pending_dfs = [
        exclude_logged_entries(
            op_store, op_store.entries(*kinds), scope_filter & col("kind").isin(*kinds)
        ),
        exclude_logged_entries(
            op_store,
            followups,
            scope_filter
            & col("kind").isin([FOLLOWUP_PREFIX + kind for kind in AMENDING_KINDS]),
        ),
    ]
    is_followup = col("kind").startswith(FOLLOWUP_PREFIX).alias("is_followup")
    return union_all(pending_dfs).withColumn(
        "turn", struct("load_period", "entry_id", is_followup)
    )


def _load_entries(op_store: OperationalStore, entries: DataFrame) -> None:
    """Apply the entries of consecutive periods in one pass. An entry never matches an order from a later period."""

    def filter_by_kind(kind: str) -> DataFrame:
        return entries.where(col("kind").isin(kind, FOLLOWUP_PREFIX + kind))

    orders = join_lookup(
        filter_by_kind("order"),
        op_store.read("order_material"),
        "entry_id",
        "left",
        skewed=False,
    )
    post_orders(
        op_store,
        check_orders(
            op_store, orders.withColumn("order_number", remap_order_number()), "turn"
        ),
    )
    validated_patches, validated_batches = run_concurrently(
        op_store.spark,
        lambda: check_order_patches(op_store, filter_by_kind("order_patch")),
        lambda: check_batches(op_store, filter_by_kind("batch"), "turn"),
    )
    consume_materials(op_store, post_batches(op_store, validated_batches))
    _quarantine_dropped_elements(op_store, validated_batches.where(ACCEPTED))
    post_order_patches(op_store, validated_patches, "turn")
    init_finished_stock(op_store)


def _quarantine_dropped_elements(
    op_store: OperationalStore, batches: DataFrame
) -> None:
    components = get_batch_components(
        batches.select("entry_id", "load_period", "kind", "order_id"), op_store
    )
    content = expr("to_json(struct(material_name, quantity, unit_cost))")
    op_store.append(
        "quarantine", components.where(f"NOT {ACCEPTED}").withColumn("content", content)
    )


def _get_order_outcomes(op_store: OperationalStore, scope_filter: Column) -> DataFrame:
    entries = (
        op_store.read("load_entry")
        .where(scope_filter)
        .select("entry_id", remap_order_number().alias("order_number"))
    )
    outcomes = (
        op_store.read("entry_log").where(scope_filter).select("entry_id", "outcome")
    )
    orders = (
        op_store.read("production_order")
        .where("entry_id IS NOT NULL")
        .drop("order_number")
    )
    batch_costs = (
        op_store.read("consumption")
        .groupBy("batch_id")
        .agg(F.sum("total_cost").alias("value"))
    )
    order_totals = (
        join_lookup(
            op_store.read("production_batch"),
            orders.select("order_id"),
            "order_id",
            "left_semi",
        )
        .join(batch_costs, "batch_id", "left")
        .groupBy("order_id")
        .agg(count("*").alias("batches"), F.sum("value").alias("value"))
    )
    inserted_orders = orders.join(order_totals, "order_id", "left").select(
        "entry_id",
        "order_id",
        "status",
        "produced_quantity",
        "actual_end",
        zeroifnull("batches").alias("batches"),
        money_or_zero("value").alias("consumed_value"),
    )
    entry_outcomes = entries.distinct().join(
        outcomes.replace("loaded", "inserted", "outcome"), "entry_id"
    )
    return entry_outcomes.join(inserted_orders, "entry_id", "left")
