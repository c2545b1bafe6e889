"""Refresh the marts incrementally using snapshot-based change data capture."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywright.functions.money import MONEY_TYPE
from tallywright.operators.changes import (
    diff_rows,
    apply_row_changes,
    prune_unchanged_blocks,
)
from tallywright.quality.reconciliation import CONTROL_AMOUNTS
from tallywright.replication.snapshots import WAREHOUSE_SOURCES
from tallywright.session import map_concurrently, cut_lineage, create_small_df
from tallywright.sources.intake import merge_changes
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import get_id_column
from tallywright.sources.tables import Tables
from tallywright.warehouse.capture import (
    FACT_LINEAGE,
    get_changed_months,
    mart_changes,
    compute_snapshot_digests,
    get_source_tables,
)
from tallywright.warehouse.star import MART_BUILDERS, StoredStar

_MART_CHANGE_SCHEMA = f"run_no int, table_name string, row_id long, change_type string, old_amount {MONEY_TYPE}, new_amount {MONEY_TYPE}"


def snapshot_refresh(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored marts from a full snapshot of the ten source tables and return the mart changes.

    Changes are detected by diffing against the previous snapshot, without cursors, timestamps or load entries. Every
    insert, update and delete propagates to the marts, including changes to parent rows such as a product's cost, so
    the result matches a full rebuild. Unchanged marts and months are not rewritten. A missing mart is built and reports
    no changes; a mart written by another job since the last refresh is diffed in full. A snapshot with a schema
    mismatch, or with duplicate ids outside the customer feed, is rejected before anything is modified.

    The 'snapshot_sync' journal logs each run's changed ids in 'source_changes' and 'mart_changes'. To recover from an
    interruption, rerun the job: it completes the interrupted run and returns the changes of both runs.
    Fact changes include the old and new control amounts.
    """
    snapshot = Tables(spark, source_dir)
    star = StoredStar(spark, store_dir)
    journal = JournalStore(spark, star.folder.store, "snapshot_sync")
    map_concurrently(spark, snapshot.verify, WAREHOUSE_SOURCES)
    _write_planned_updates(journal, star)
    if not journal.holds("mart_changes"):
        journal.append("mart_changes", create_small_df(spark, [], _MART_CHANGE_SCHEMA))

    captured_ids = map_concurrently(
        spark, partial(_capture_table_changes, journal, snapshot), WAREHOUSE_SOURCES
    )
    changed_ids = {name: ids for name, ids in captured_ids.items() if ids is not None}
    plans = map_concurrently(
        spark,
        partial(_plan_mart_update, journal, star, snapshot, changed_ids),
        MART_BUILDERS,
    )
    # The marts cannot be updated atomically, so their new rows are committed to the journal first and then written
    # idempotently. Until those writes finish, no mart is known to match the digests.
    journal.commit(
        planned={mart: months for mart, months in plans.items() if months is not None},
        versions={},
    )
    _write_planned_updates(journal, star)

    last_run_no = journal.progress.get("refreshes", 0)
    journal.commit(
        planned={},
        versions=map_concurrently(spark, star.version, MART_BUILDERS),
        refreshes=last_run_no + 1,
    )
    return (
        journal.read("mart_changes").where(col("run_no") > last_run_no).drop("run_no")
    )


def _to_change_log_rows(
    journal: JournalStore, name: str, changes: DataFrame, *extra_exprs: str
) -> DataFrame:
    run_no = journal.progress.get("refreshes", 0) + 1
    row_id_expr = f"bigint({changes.columns[0]}) AS row_id"
    return changes.selectExpr(
        f"{run_no} AS run_no",
        f"'{name}' AS table_name",
        row_id_expr,
        "change_type",
        *extra_exprs,
    )


def _capture_table_changes(
    journal: JournalStore, snapshot: Tables, name: str
) -> DataFrame | None:
    """Store a table's new digests and log its changes. Returns the changed ids, or None if there are none."""
    digest_table = f"{name}_digests"
    key = get_id_column(name)
    digests = compute_snapshot_digests(snapshot, name)
    if not journal.holds(digest_table):
        journal.upsert(digest_table, snapshot.read(name), key, lambda _: digests)
        return None
    changes = cut_lineage(
        diff_rows(
            *prune_unchanged_blocks(journal.read(digest_table), digests, key), key
        )
    )
    if changes.isEmpty():
        return None
    merge_changes(journal, digest_table, changes)
    journal.append("source_changes", _to_change_log_rows(journal, name, changes))
    return changes.select(key)


def _plan_mart_update(
    journal: JournalStore,
    star: StoredStar,
    snapshot: Tables,
    changed_ids: dict[str, DataFrame],
    mart: str,
) -> list[str] | None:
    """Log a mart's changes and stage its new rows. Returns the months to overwrite, or None if nothing changed."""
    if not star.folder.holds(mart):
        star.replace(mart, MART_BUILDERS[mart](snapshot))
        return None
    matches_digests = journal.progress.get("versions", {}).get(mart) == star.version(
        mart
    )
    if matches_digests and not get_source_tables(mart) & changed_ids.keys():
        return None
    changes = mart_changes(
        star, mart, snapshot, changed_ids if matches_digests else None
    )
    if changes.isEmpty():
        return None

    if mart in FACT_LINEAGE:
        updated_df, months = get_changed_months(star.mart(mart), changes)
        amount_exprs = [
            f"{side}.{CONTROL_AMOUNTS[mart]} AS {side}_amount"
            for side in ("old", "new")
        ]
    else:
        updated_df, months = apply_row_changes(star.mart(mart), changes), []
        amount_exprs = [
            f"CAST(NULL AS {MONEY_TYPE}) AS {side}_amount" for side in ("old", "new")
        ]
    journal.append(
        "mart_changes", _to_change_log_rows(journal, mart, changes, *amount_exprs)
    )
    journal.replace(f"next_{mart}", updated_df)
    return [month.isoformat() for month in months]


def _write_planned_updates(journal: JournalStore, star: StoredStar) -> None:
    planned_months = journal.progress.get("planned", {})

    def write_mart(mart: str) -> None:
        staged_df = journal.read(f"next_{mart}")
        if mart in FACT_LINEAGE:
            star.replace_months(
                mart, staged_df, map(date.fromisoformat, planned_months[mart])
            )
        else:
            star.replace(mart, staged_df)

    map_concurrently(journal.spark, write_mart, planned_months)
