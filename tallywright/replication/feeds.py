"""Sync a change feed into a table that holds the latest version of each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from tallywright.operators.changes import row_hash
from tallywright.operators.versions import get_latest_by_order
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables


def upsert_versions(
    journal: JournalStore,
    table_name: str,
    versions_df: DataFrame,
    key: str,
    cursor: str,
) -> None:
    """Upsert ``versions_df`` into a table. The result is unaffected by input order or duplicates.

    For each key, the row with the highest cursor is kept, with nulls ranked lowest. Ties are broken by row hash.
    """
    journal.upsert(
        table_name,
        versions_df,
        key,
        lambda df: get_latest_by_order(df, key, cursor, row_hash(df)),
    )


def find_unsynced_files(
    journal: JournalStore, tables: Tables, feed: str
) -> dict[str, list[int]]:
    """Return the feed's ``delivered_files`` that are new or modified relative to the journal's ``files`` checkpoint."""
    synced_files = journal.progress.get("files", {})
    return {
        file: fingerprint
        for file, fingerprint in tables.delivered_files(feed).items()
        if synced_files.get(file) != fingerprint
    }


def sync_feed(
    journal: JournalStore,
    table_name: str,
    tables: Tables,
    feed: str,
    key: str,
    cursor: str,
    runs: int,
) -> None:
    """Upsert the unprocessed files of a ``feed`` in up to ``runs`` batches of roughly equal size.

    Versions arrive out of order and moved files keep their modification times, so neither the cursor nor a timestamp
    can serve as a watermark for new data. The cursor is only used to split the backlog into batches and to checkpoint
    progress so that an interrupted job can resume. Rows with a null cursor go in the first batch.
    """
    backlog = find_unsynced_files(journal, tables, feed)
    if not backlog and journal.holds(table_name):
        return
    backlog_df = tables.read_files(feed, backlog)

    def get_rows_after(position: str | None) -> DataFrame:
        return (
            backlog_df
            if position is None
            else backlog_df.where(col(cursor) > lit(position).cast(cursor_type))
        )

    cursor_type = backlog_df.schema[cursor].dataType
    checkpoint = (
        journal.progress["position"]
        if journal.progress.get("backlog") == backlog
        else None
    )
    bound_exprs = [
        *(percentile_approx(cursor, run / runs) for run in range(1, runs)),
        F.max(cursor),
    ]
    *upper_bounds, max_cursor = dict.fromkeys(
        get_rows_after(checkpoint)
        .agg(*[expr.cast("string") for expr in bound_exprs])
        .first()
    )
    for upper_bound in upper_bounds:
        batch_filter = col(cursor).isNull() | (
            col(cursor) <= lit(upper_bound).cast(cursor_type)
        )
        upsert_versions(
            journal,
            table_name,
            get_rows_after(checkpoint).where(batch_filter),
            key,
            cursor,
        )
        journal.commit(backlog=backlog, position=upper_bound)
        checkpoint = upper_bound
    upsert_versions(journal, table_name, get_rows_after(checkpoint), key, cursor)
    journal.commit(
        backlog=None,
        position=max_cursor,
        files=journal.progress.get("files", {}) | backlog,
    )


def replicate_incremental_dedup(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    feed: str = "customer_feed",
    key: str = "customer_id",
    cursor: str = "change_no",
    runs: int = 2,
) -> DataFrame:
    """Sync a change feed into a stored table with the latest version of each ``key``, and return that table.

    The backlog is processed in up to ``runs`` batches. An interrupted job resumes after its last committed batch,
    and subsequent jobs read only new or modified files.
    """
    journal = JournalStore(spark, store_dir, f"{feed}_sync")
    sync_feed(journal, "current", Tables(spark, source_dir), feed, key, cursor, runs)
    return journal.read("current")
