"""Incremental refresh of the stored sales fact."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, month, trunc, year

from tallywright.functions.money import money_sum
from tallywright.operators.joins import join_lookup, union_all, filter_to_key_range
from tallywright.session import cut_lineage
from tallywright.sources import files
from tallywright.sources.books import OperationalStore
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse.capture import (
    get_changed_months,
    mart_changes,
    get_source_tables,
)
from tallywright.warehouse.facts import (
    PARTITION_COLUMN,
    build_sales_fact_rows,
    join_sale_lines,
)
from tallywright.warehouse.staging import fill_computed_columns, staged
from tallywright.warehouse.star import StoredStar

FIRST_BUILD_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def append_missing_sales(star: StoredStar, candidates_df: DataFrame) -> DataFrame:
    """Append the rows of ``candidates_df`` that are not yet in the sales fact, and return them.

    Only the candidates' month partitions and id range are read. The anti join against the stored fact makes
    the append idempotent, so the next run completes a write that was interrupted.
    """
    months, min_id = candidates_df.agg(
        collect_set(PARTITION_COLUMN), F.min("sale_line_id")
    ).first()
    if not months:
        return candidates_df
    stored_df = (
        star.mart("fact_sales")
        .where(col(PARTITION_COLUMN).isin(months))
        .where(f"sale_line_id >= {min_id}")
    )
    missing_df = cut_lineage(
        candidates_df.join(
            stored_df.select("sale_line_id"), "sale_line_id", "left_anti"
        )
    )
    star.append("fact_sales", missing_df)
    return missing_df


def rebuild_sales_months(
    star: StoredStar, tables: Tables, months: Sequence[date]
) -> None:
    """Rebuild the given month partitions of the sales fact, reading only the lines in their sale id range."""
    headers_df = tables.read("sale_header").where(
        trunc("sale_date", "month").isin(list(months))
    )
    lines = filter_to_key_range(headers_df, staged(tables, "stg_sale_lines"), "sale_id")
    rebuilt_df = build_sales_fact_rows(join_sale_lines(lines, tables)).where(
        col(PARTITION_COLUMN).isin(list(months))
    )
    star.replace_months("fact_sales", rebuilt_df, months)


def rebuild_changed_sales_months(store: OperationalStore, star: StoredStar) -> None:
    """Rebuild the sales fact partitions that contain sales corrected or cancelled since the last refresh.

    The operational store's changes are committed first and this progress marker last, so a failure in between
    only causes the same months to be rebuilt on the next run.
    """
    changed_df = store.read("changed_sale").where(
        col("changed_in_run") > store.journal.progress.get("fact_run", 0)
    )
    if months := [
        row[0]
        for row in changed_df.select(trunc("sale_date", "month")).distinct().collect()
    ]:
        rebuild_sales_months(star, store, months)
        store.commit(fact_run=store.journal.run)


def _revise_stored_sales(star: StoredStar, tables: Tables) -> None:
    """Update or delete the stored sales fact rows that differ from a full rebuild."""
    changes_df = mart_changes(star, "fact_sales", tables).where("old IS NOT NULL")
    updated_df, months = get_changed_months(star.mart("fact_sales"), changes_df)
    if months:
        star.replace_months("fact_sales", cut_lineage(updated_df), months)


def _get_unprocessed_lines(
    journal: JournalStore, lines: DataFrame, current_files: dict[str, list[int]]
) -> DataFrame:
    """Return the lines from unprocessed files, plus pending lines whose header or product had not yet arrived."""
    processed_files = journal.progress["files"]
    new_files = [
        path
        for path, fingerprint in current_files.items()
        if processed_files.get(path) != fingerprint
    ]
    new_lines_df = fill_computed_columns(
        files.read_parquet(
            journal.spark, new_files, OperationalStore.schemas["sale_detail"]
        ),
        "stg_sale_lines",
    )
    pending_df = journal.read("waiting")
    if all(
        current_files.get(path) == fingerprint
        for path, fingerprint in processed_files.items()
    ):
        return new_lines_df.unionByName(pending_df)
    # Files were rewritten, so pending lines may have been updated or deleted, or may also appear in the new files.
    current_pending_df = join_lookup(
        lines, pending_df.select("line_id"), "line_id", "left_semi", skewed=False
    )
    return new_lines_df.unionByName(current_pending_df).distinct()


def fact_sales_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    since: datetime | str = FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Append missing sale lines to the sales fact and apply all other changes, so that it matches a full rebuild.

    Only files that are new since the last refresh are read, and each line goes to the partition of its sale's month.
    A line stays pending until its header and product arrive. Corrections and cancellations trigger a rebuild of their
    months. The whole fact is compared only if existing source rows were updated or deleted. If the fact does not exist
    yet, an initial load first builds it from the lines created before ``since`` or with no creation time.
    Returns the line count, revenue and margin per month after the refresh, with the number of lines it added.
    """
    tables = OperationalStore(spark, source_dir, store_dir)
    star = StoredStar(spark, tables.store)
    journal = JournalStore(spark, tables.store, "fact_sales_refresh")
    tables.commit_deliveries(*get_source_tables("fact_sales"))
    lines = staged(tables, "stg_sale_lines")
    revision = tables.last_revision(*get_source_tables("fact_sales"))
    current_files = files.get_input_files(lines)
    fact_exists = star.folder.holds("fact_sales")
    is_append_only = fact_exists and journal.progress.get("revision") == revision
    if is_append_only:
        candidates_df = _get_unprocessed_lines(journal, lines, current_files)
    else:
        if fact_exists:
            _revise_stored_sales(star, tables)
        else:
            journal.commit(revision=None)
            initial_lines_df = lines.where(
                ~(col("created_at") >= lit(since).cast("timestamp")).eqNullSafe(True)
            )
            star.replace(
                "fact_sales",
                build_sales_fact_rows(join_sale_lines(initial_lines_df, tables)),
            )
        stored_ids_df = star.mart("fact_sales").selectExpr("sale_line_id AS line_id")
        candidates_df = cut_lineage(
            join_lookup(lines, stored_ids_df, "line_id", "left_anti", skewed=False)
        )

    joined_df = cut_lineage(
        join_sale_lines(candidates_df, tables, "left", increment=True)
    )
    is_complete = expr("sale_date IS NOT NULL AND standard_cost IS NOT NULL")
    appended_df = append_missing_sales(
        star, build_sales_fact_rows(joined_df.where(is_complete))
    )
    if (
        not is_append_only
        or current_files != journal.progress["files"]
        or not appended_df.isEmpty()
    ):
        journal.replace("waiting", joined_df.where(~is_complete).select(*lines.columns))
        journal.commit(files=current_files, revision=revision)
    rebuild_changed_sales_months(tables, star)

    stored_df = star.mart("fact_sales").selectExpr(
        PARTITION_COLUMN, "subtotal", "gross_margin", "false AS added"
    )
    return (
        union_all(
            [stored_df, appended_df.selectExpr(PARTITION_COLUMN, "true AS added")]
        )
        .groupBy(
            year(PARTITION_COLUMN).alias("year"), month(PARTITION_COLUMN).alias("month")
        )
        .agg(
            expr("count_if(NOT added) AS line_count"),
            expr("count_if(added) AS new_lines"),
            money_sum("subtotal").alias("revenue"),
            money_sum("gross_margin").alias("gross_margin"),
        )
    )
