"""Tests that marts refreshed incrementally from snapshot diffs match a full rebuild."""

from pathlib import Path

import pytest

from tallywright import loads, plans, warehouse
from tallywright.operators.changes import diff_rows, row_hash, apply_row_changes
from tallywright.session import map_concurrently
from tallywright.sources.books import OperationalStore
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse.star import MART_BUILDERS, LiveStarSchema, StoredStar
from tests.awkward import generate_edge_case_tables
from tests.building import ANN, SAWMILL, write_table_file, write_tables
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

APRIL_DATE = "2026-04-01"
TWO_MONTH_TABLES = dict(
    sale_header=[{}, dict(sale_date=APRIL_DATE)], sale_detail=[{}, dict(sale_id=2)]
)


def assert_matches_full_rebuild(store: str, tables: Tables, *marts: str) -> None:
    stored = StoredStar(tables.spark, store)
    rebuilt = LiveStarSchema(tables)
    map_concurrently(
        tables.spark,
        lambda mart: assert_tables_equal(stored.mart(mart), rebuilt.mart(mart)),
        marts or MART_BUILDERS,
    )


def test_row_hash_distinguishes_null_positions(spark):
    arrays = [None, [], [None], [(1, None)], [(None, 1)]]
    df = spark.createDataFrame(
        [
            (*pair, array)
            for pair in [("a", None), (None, "a"), ("", "a"), ("a", "")]
            for array in arrays
        ],
        "left string, right string, listed array<struct<x int, y int>>",
    )
    assert df.select(row_hash(df)).distinct().count() == 20


def test_applying_diff_produces_new_snapshot_and_is_idempotent(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (4, "a")], "id long, text string"
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "A"), (5, None)], old_df.schema
    )
    changes_df = diff_rows(old_df, new_df, "id")
    assert rows(changes_df, "id", "change_type") == [
        (2, "update"),
        (3, "update"),
        (4, "delete"),
        (5, "insert"),
    ]
    assert_tables_equal(
        apply_row_changes(apply_row_changes(old_df, changes_df), changes_df), new_df
    )


def test_snapshot_refresh_matches_full_rebuild_and_rerun_is_noop(
    spark, awkward, tmp_path, store
):
    plans.snapshot_refresh(spark, awkward, store)
    new_source = write_tables(tmp_path / "other", **generate_edge_case_tables(seed=3))
    assert not plans.snapshot_refresh(spark, new_source, store).isEmpty()
    assert_matches_full_rebuild(store, Tables(spark, new_source))
    files_before = list_data_files(store)
    assert plans.snapshot_refresh(spark, new_source, store).isEmpty()
    assert list_data_files(store) == files_before


def test_parent_changes_propagate_to_facts_with_unchanged_source_rows(
    spark, business, store
):
    child_tables = dict(
        sale_detail=[{}, dict(product_id=2), dict(sale_id=2, product_id=2)],
        production_batch=[dict(material_cost=3)],
        material_movement=[
            dict(ref_table=table, ref_id=1, total_value=4)
            for table in ("purchase", "consumption")
        ],
    )
    plans.snapshot_refresh(
        spark,
        business("old", product=[{}, {}], sale_header=[{}], **child_tables),
        store,
    )
    new_source = business(
        "new",
        product=[dict(standard_cost=7), dict(available=5)],
        sale_header=[dict(notes="Shown in no mart"), {}],
        production_order=[dict(owner_id=ANN)],
        material_purchase=[dict(supplier_id=SAWMILL)],
        **child_tables,
    )
    assert rows(plans.snapshot_refresh(spark, new_source, store)) == [
        ("dim_product", 1, "update", None, None),
        ("fact_inventory", 1, "update", 4, 4),
        ("fact_production", 1, "update", 3, 3),
        ("fact_sales", 1, "update", 10, 10),
        ("fact_sales", 3, "insert", None, 10),
    ]
    assert rows(JournalStore(spark, store, "snapshot_sync").read("source_changes")) == [
        (2, "material_purchase", 1, "insert"),
        (2, "product", 1, "update"),
        (2, "product", 2, "update"),
        (2, "production_order", 1, "insert"),
        (2, "sale_header", 1, "update"),
        (2, "sale_header", 2, "insert"),
    ]


def test_rewrites_only_changed_month_partitions(spark, business, store):
    plans.snapshot_refresh(
        spark, business("old", expense=[{}], **TWO_MONTH_TABLES), store
    )
    files_before = list_data_files(f"{store}/marts")
    new_source = business(
        "new",
        expense=[{}],
        **TWO_MONTH_TABLES | dict(sale_detail=[{}, dict(sale_id=2, quantity=2)]),
    )
    assert rows(plans.snapshot_refresh(spark, new_source, store)) == [
        ("fact_sales", 2, "update", 10, 20)
    ]
    changed_partitions = {
        str(Path(path).parent)
        for path in list_data_files(f"{store}/marts") ^ files_before
    }
    assert changed_partitions == {f"fact_sales.parquet/month_start={APRIL_DATE}"}


@pytest.mark.parametrize(("commit", "after"), [(1, False), (1, True), (2, False)])
def test_interrupted_refresh_applies_changes_exactly_once(
    spark, business, store, commit, after
):
    expenses = [{}, dict(expense_date=APRIL_DATE), dict(expense_date=APRIL_DATE)]
    plans.snapshot_refresh(spark, business("old", expense=expenses), store)
    new_source = business("new", expense=expenses[1:])
    with stopping_at_commit(commit, after):
        plans.snapshot_refresh(spark, new_source, store)
    if after:
        # Simulate a crash between deleting a month partition's old files and moving in the new ones.
        empty_df = StoredStar(spark, store).mart("fact_expenses").limit(0)
        TableFolder(spark, store, "marts").replace_partition(
            "fact_expenses", empty_df, "month_start", APRIL_DATE
        )
    assert rows(
        plans.snapshot_refresh(spark, new_source, store),
        "table_name",
        "row_id",
        "change_type",
    ) == [
        ("dim_date", 20260310, "delete"),
        ("fact_expenses", 1, "update"),
        ("fact_expenses", 3, "delete"),
    ]
    assert (
        JournalStore(spark, store, "snapshot_sync").read("source_changes").count() == 2
    )
    assert_matches_full_rebuild(
        store, Tables(spark, new_source), "fact_expenses", "dim_date"
    )


def test_mart_overwritten_by_another_job_is_diffed_in_full(spark, business, store):
    source = business(expense=[{}])
    plans.snapshot_refresh(spark, source, store)
    warehouse.fact_expenses(spark, business("other", expense=[dict(amount=9)]), store)
    assert rows(plans.snapshot_refresh(spark, source, store)) == [
        ("fact_expenses", 1, "update", 9, 1)
    ]


def test_snapshot_with_duplicate_ids_is_rejected_before_writing_marts(
    spark, business, store
):
    with pytest.raises(Exception, match="expense has several rows with the id 1"):
        plans.snapshot_refresh(spark, business(expense=[{}, dict(expense_id=1)]), store)
    assert not list_data_files(f"{store}/marts")


def test_incremental_refresh_applies_cancellations_and_source_updates(
    spark, business, store
):
    source = business(
        **TWO_MONTH_TABLES, load_entry=[dict(kind="sale_delete", sale_id=2)]
    )

    def refresh_and_verify() -> list[tuple]:
        monthly_rows = rows(
            warehouse.fact_sales_incremental_refresh(spark, source, store),
            "new_lines",
            "gross_margin",
        )
        assert_matches_full_rebuild(
            store, OperationalStore(spark, source, store), "fact_sales"
        )
        return monthly_rows

    refresh_and_verify()
    loads.cancel_sales_cascade(spark, source, store)
    assert refresh_and_verify() == [(0, 4)]
    write_table_file(source, "product", [dict(standard_cost=1)])
    write_table_file(source, "sale_detail", [dict(line_id=5)])
    assert refresh_and_verify() == [(1, 18)]
