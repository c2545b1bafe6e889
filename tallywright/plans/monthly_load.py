"""Monthly load of sales, purchases, batches and expenses."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallywright.arguments import as_list
from tallywright.defaults import RUN_TIME
from tallywright.ledgers.finished_stock import init_finished_stock
from tallywright.loads.expenses import check_expenses, post_expenses
from tallywright.loads.production import check_batches, post_batches
from tallywright.loads.purchases import check_purchases, post_purchases
from tallywright.loads.sales import check_sales, post_sales
from tallywright.session import map_concurrently
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import pending_entries, exclude_logged_entries


class LoadStep(NamedTuple):
    """The validation and posting functions for one entry kind."""

    check: Callable[[OperationalStore, DataFrame], DataFrame]
    post: Callable[[OperationalStore, DataFrame], object]


# None of these validations depends on another kind being posted first, so they can run concurrently.
TRANSACTION_STEPS = {
    "purchase": LoadStep(check_purchases, post_purchases),
    "batch": LoadStep(check_batches, post_batches),
    "sale": LoadStep(check_sales, post_sales),
    "expense": LoadStep(check_expenses, post_expenses),
}
TRANSACTION_TABLES = (
    "sale_header",
    "sale_detail",
    "material_purchase",
    "material_movement",
    "production_batch",
    "expense",
)


def load_concurrently(
    op_store: OperationalStore,
    steps: Mapping[str, LoadStep],
    get_entries: Callable[[str], DataFrame],
) -> None:
    """Validate independent entry kinds concurrently, then post them sequentially."""
    validated_by_kind = map_concurrently(
        op_store.spark,
        lambda kind: steps[kind].check(op_store, get_entries(kind)),
        steps,
    )
    for kind, step in steps.items():
        step.post(op_store, validated_by_kind[kind])


def get_pending_periods(op_store: OperationalStore, scope_filter: Column) -> list[str]:
    """Return the load periods with unprocessed entries matching ``scope_filter``, oldest first."""
    entries = (
        op_store.read("load_entry").select("entry_id", "load_period", "kind").distinct()
    )
    return sorted(
        row[0]
        for row in exclude_logged_entries(op_store, entries, scope_filter)
        .select("load_period")
        .distinct()
        .collect()
    )


def chunk_periods(periods: Sequence[str], chunk_size: int | None) -> list[list[str]]:
    """Split ``periods`` into chunks of ``chunk_size``, or into a single chunk if no size is given."""
    size = chunk_size or max(len(periods), 1)
    return [
        list(periods[start : start + size]) for start in range(0, len(periods), size)
    ]


def period_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    periods: Sequence[str] | None = None,
    periods_per_run: int | None = None,
    run_time: datetime | str = RUN_TIME,
) -> DataFrame:
    """Load sales, purchases, batches and expenses for ``periods`` (yyyy-MM, default all) into the operational store.

    Valid entries are appended to stored copies of the operational tables and applied to stock, the material ledger
    and receivables; invalid entries are quarantined. Each run processes ``periods_per_run`` periods (default all)
    and commits atomically together with the list of finished periods. Later runs skip finished periods unless new
    entries have arrived for them. Returns the loaded and rejected entry counts per period and kind.
    """
    op_store = OperationalStore(spark, source_dir, store_dir, run_time)
    scope_filter = col("kind").isin(*TRANSACTION_STEPS)
    if periods is not None:
        scope_filter &= col("load_period").isin(as_list(periods))
    finished_periods = op_store.journal.progress.get("finished_periods", [])
    for run_periods in chunk_periods(
        get_pending_periods(op_store, scope_filter), periods_per_run
    ):
        op_store.keep_copy(*TRANSACTION_TABLES)
        load_concurrently(
            op_store,
            TRANSACTION_STEPS,
            partial(pending_entries, op_store, periods=run_periods),
        )
        init_finished_stock(op_store)
        finished_periods = sorted({*finished_periods, *run_periods})
        op_store.commit(finished_periods=finished_periods)

    return (
        op_store.read("entry_log")
        .where(scope_filter)
        .groupBy("load_period", "kind")
        .agg(
            expr("count(*) AS entries"),
            expr("count_if(outcome = 'loaded') AS loaded"),
            expr("count_if(outcome = 'rejected') AS rejected"),
        )
    )
