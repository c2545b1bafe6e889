"""Tests that rows are deduplicated across files, regardless of when the operational store first ingests the table."""

import pytest

from tallywright import ledgers, warehouse
from tallywright.sources import intake, metastore
from tallywright.sources.books import OperationalStore
from tests.building import write_table_file
from tests.running import list_data_files, rows


def test_new_store_matches_incrementally_loaded_store(spark, business, store):
    source = business(sale_header=[{}], sale_detail=[{}, {}])
    OperationalStore(spark, source, store).commit_deliveries(
        "sale_header", "sale_detail"
    )
    write_table_file(source, "sale_header", [{}])
    write_table_file(
        source, "sale_detail", [dict(line_id=2, quantity=5), dict(line_id=900)]
    )
    for store_dir in (store, None):
        fact_df = warehouse.fact_sales(spark, source, store_dir)
        assert rows(fact_df, "sale_line_id", "quantity") == [(1, 1), (2, 5), (900, 1)]


def test_overlapping_snapshot_files_are_deduplicated_in_stock_and_sql_views(
    spark, business, store
):
    ledgers.stock_after_returns(spark, business("old", sale_detail=[{}]), store)
    source = business("new", sale_detail=[{}, {}])
    write_table_file(source, "sale_detail", [dict(line_id=2, quantity=3)])
    assert rows(ledgers.stock_after_returns(spark, source, store), "available") == [
        (6,)
    ]
    metastore.claim_schemas(spark, store, metastore.BOOKS)
    OperationalStore(spark, source, store).point_views()
    assert rows(spark.table("books.sale_detail"), "line_id", "quantity") == [
        (1, 1),
        (2, 3),
    ]


def test_keeps_latest_version_of_adjacent_extreme_and_skewed_ids(
    spark, business, as_if_large
):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    source = business(expense=[dict(expense_id=row_id) for row_id in ids])
    write_table_file(
        source, "expense", [dict(expense_id=row_id, amount=2) for row_id in ids[::2]]
    )
    write_table_file(
        source, "expense", [dict(expense_id=63, amount=amount) for amount in range(500)]
    )
    expected = dict.fromkeys(ids, 1) | dict.fromkeys(ids[::2], 2) | {63: 499}
    assert rows(
        OperationalStore(spark, source).read("expense"), "expense_id", "amount"
    ) == list(expected.items())


def test_files_with_disjoint_ids_are_checked_for_duplicates_once_and_not_copied(
    spark, business, store, monkeypatch
):
    source = business(expense=[{}, dict(expense_id=3)])
    write_table_file(source, "expense", [dict(expense_id=2)])
    OperationalStore(spark, source, store).commit_deliveries("expense")
    assert list_data_files(store) == set()
    monkeypatch.setattr(
        intake, "find_repeats", lambda *_: pytest.fail("The files were searched again.")
    )
    assert OperationalStore(spark, source, store).read("expense").count() == 3
    write_table_file(source, "expense", [dict(expense_id=4)])
    assert OperationalStore(spark, source, store).read("expense").count() == 4
