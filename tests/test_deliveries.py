"""Test that incremental runs ingest each new source row exactly once, or report why they cannot."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallywright import ledgers, loads, plans, replication, warehouse
from tallywright.sources.books import OperationalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse.star import LiveStarSchema, StoredStar
from tests.building import OAK, write_table_file
from tests.comparing import assert_tables_equal
from tests.running import rows, stopping_at_commit

SALE_DOCUMENT = dict(
    kind="sale", id_number="007", type_name="Credit", doc_lines=[("Chair", 2, 7)]
)
RENT_DOCUMENT = dict(kind="expense", type_name="Rent", amount=5)
PURCHASE_DOCUMENT = dict(
    kind="purchase", party_name="Sawmill", item_name="Oak", quantity=4, unit_price=2
)


def list_table_files(source: str, table_name: str) -> set[Path]:
    return set(Path(source, f"{table_name}.parquet").iterdir())


def test_operational_store_and_stock_reflect_new_source_files(spark, business, store):
    source = business(
        sale_header=[{}],
        sale_detail=[{}],
        load_entry=[SALE_DOCUMENT, PURCHASE_DOCUMENT],
    )
    plans.period_load(spark, source, store)
    write_table_file(source, "sale_header", [dict(sale_id=7)])
    write_table_file(source, "sale_detail", [dict(line_id=8, sale_id=7, quantity=3)])
    write_table_file(source, "material_movement", [dict(movement_id=9, quantity=100)])
    assert rows(warehouse.fact_sales(spark, source, store), "sale_line_id") == [
        (1,),
        (2,),
        (8,),
    ]

    write_table_file(source, "load_entry", [SALE_DOCUMENT | dict(entry_id=3)])
    assert ("sale", 2) in rows(
        plans.period_load(spark, source, store), "kind", "loaded"
    )
    operational_store = OperationalStore(spark, source, store)
    assert rows(operational_store.read("sale_detail"), "line_id", "sale_id") == [
        (1, 1),
        (2, 2),
        (8, 7),
        (9, 8),
    ]
    assert rows(operational_store.read("product_stock"), "available") == [(2,)]
    assert (OAK, 114) in rows(
        operational_store.read("material_stock"), "material_id", "stock"
    )


def test_orphan_payment_is_not_applied_to_loaded_sale_with_same_id(
    spark, business, store
):
    source = business(
        cash_movement=[dict(ref_table="receivable", ref_id=1, amount=14)],
        load_entry=[SALE_DOCUMENT],
    )
    loads.load_sale_documents(spark, source, store)
    assert rows(ledgers.apply_payments(spark, source, store), "sale_id", "balance") == [
        (1, 14)
    ]
    assert (
        OperationalStore(spark, source, store).read("unmatched_payments").count() == 1
    )


def test_period_is_reloaded_for_late_arriving_entries(spark, business, store):
    source = business()
    assert plans.period_load(spark, source, store, periods="2026-03").isEmpty()
    for count in (1, 2):
        write_table_file(source, "load_entry", [RENT_DOCUMENT | dict(entry_id=count)])
        assert rows(
            plans.period_load(spark, source, store, periods="2026-03"),
            "entries",
            "loaded",
        ) == [(count, count)]


def test_incremental_refresh_handles_late_arriving_lines_and_headers(
    spark, business, store
):
    source = business(sale_header=[{}], sale_detail=[{}, dict(sale_id=2)])
    warehouse.fact_sales_incremental_refresh(spark, source, store)
    late_lines = [
        dict(line_id=3),
        dict(line_id=4, created_at="2026-04-30"),
        dict(line_id=5, sale_id=2),
    ]
    write_table_file(source, "sale_detail", late_lines)
    assert rows(
        warehouse.fact_sales_incremental_refresh(spark, source, store),
        "line_count",
        "new_lines",
    ) == [(3, 2)]
    write_table_file(source, "sale_header", [dict(sale_id=2)])
    with stopping_at_commit(2):
        warehouse.fact_sales_incremental_refresh(spark, source, store)
    warehouse.fact_sales_incremental_refresh(spark, source, store)
    assert_tables_equal(
        StoredStar(spark, store).mart("fact_sales"),
        LiveStarSchema(Tables(spark, source)).mart("fact_sales"),
    )


def test_incremental_refresh_includes_correction_made_before_header_arrives(
    spark, business, store
):
    source = business(
        sale_detail=[{}], load_entry=[dict(kind="line_update", line_id=1, units=3)]
    )
    warehouse.fact_sales_incremental_refresh(spark, source, store)
    loads.merge_line_corrections(spark, source, store)
    write_table_file(source, "sale_header", [{}])
    assert rows(
        warehouse.fact_sales_incremental_refresh(spark, source, store),
        "line_count",
        "revenue",
    ) == [(1, 30)]


def test_replication_syncs_new_file_with_old_mtime_and_cursor(spark, business, store):
    source = business(customer_feed=[dict(change_no=9)])
    replication.replicate_incremental_dedup(spark, source, store)
    files_before = list_table_files(source, "customer_feed")
    write_table_file(source, "customer_feed", [dict(customer_id=2, change_no=5)])
    os.utime(*list_table_files(source, "customer_feed") - files_before, (0, 0))
    assert rows(
        replication.replicate_incremental_dedup(spark, source, store), "change_no"
    ) == [(5,), (9,)]


def test_replication_with_null_and_tied_cursors_is_independent_of_batching(
    spark, business
):
    timestamps = [
        None,
        "2026-01-01",
        "2026-01-01",
        None,
        "2026-02-01",
        "2026-03-01",
        None,
    ]
    versions = [
        dict(customer_id=n % 5, customer_name=f"v{n}", updated_at=timestamps[n % 7])
        for n in range(20)
    ]
    source = business(
        customer_feed=[
            *versions,
            dict(customer_id=7),
            dict(customer_id=7, customer_name="Al"),
        ]
    )
    single_run_df, *multi_run_dfs = (
        replication.replicate_incremental_dedup(
            spark, source, cursor="updated_at", runs=runs
        )
        for runs in (1, 2, 5)
    )
    assert rows(single_run_df, "customer_id", "month(updated_at)") == [
        (0, 3),
        (1, 2),
        (2, 3),
        (3, 2),
        (4, 3),
        (7, None),
    ]
    assert single_run_df.where("customer_name IS NULL").isEmpty()
    for df in multi_run_dfs:
        assert_tables_equal(df, single_run_df)


@pytest.mark.parametrize("stopped", [False, True])
def test_line_with_late_arriving_header_is_not_duplicated(
    spark, business, store, stopped
):
    source = business(sale_detail=[dict(sale_id=1), dict(sale_id=2)])
    plans.history_year_reload(spark, source, store)
    write_table_file(source, "sale_header", [dict(sale_date="2025-06-01")])
    if stopped:
        with stopping_at_commit(1, after=True):
            plans.history_year_reload(spark, source, store)
    assert ("sale_detail", 1, 1, 2) in rows(
        plans.history_year_reload(spark, source, store)
    )
