"""Test ingestion into the operational store: new snapshots, redelivered rows and quarantine of ID collisions."""

import shutil
from pathlib import Path

import pytest

from tallywright import ledgers, loads, plans, quality, warehouse
from tallywright.sources.books import OperationalStore
from tallywright.sources.journal import KEYS_PER_RANGE
from tests.awkward import generate_edge_case_tables
from tests.building import OAK, write_table_file, write_tables
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

SALE_DOCUMENT = dict(
    kind="sale", id_number="007", type_name="Credit", doc_lines=[("Chair", 2, 7)]
)
PURCHASE_DOCUMENT = dict(
    kind="purchase", party_name="Sawmill", item_name="Oak", quantity=4, unit_price=2
)


def copy_tables(spark, source: str, store: str, *table_names: str) -> None:
    op_store = OperationalStore(spark, source, store)
    op_store.keep_copy(*table_names)
    op_store.commit()


def test_file_rewritten_with_same_size_is_ingested(spark, business, store):
    source = business(sale_header=[{}])
    write_table_file(source, "sale_detail", [dict(quantity=1)], file="lines")
    size = Path(source, "sale_detail.parquet", "lines.parquet").stat().st_size
    loads.merge_line_corrections(spark, source, store)
    write_table_file(source, "sale_detail", [dict(quantity=7)], file="lines")
    assert Path(source, "sale_detail.parquet", "lines.parquet").stat().st_size == size
    assert rows(warehouse.fact_sales(spark, source, store), "quantity") == [(7,)]


def test_file_rewritten_mid_run_is_ingested_by_next_run(spark, business, store):
    source = business()
    write_table_file(source, "sale_detail", [dict(quantity=1)], file="lines 100%")
    op_store = OperationalStore(spark, source, store)
    op_store.keep_copy("sale_detail")
    op_store.flush()
    write_table_file(source, "sale_detail", [dict(quantity=7)], file="lines 100%")
    op_store.commit()
    assert rows(
        OperationalStore(spark, source, store).read("sale_detail"), "quantity"
    ) == [(7,)]


def test_new_snapshot_preserves_job_changes_unless_it_modifies_the_same_row(
    spark, business, store
):
    entries = [dict(kind="line_update", line_id=line_id, units=3) for line_id in (1, 2)]
    entries += [dict(kind="line_delete", line_id=3), SALE_DOCUMENT]
    old_source = business(
        "old", sale_header=[{}], sale_detail=[{}] * 4, load_entry=entries
    )
    plans.period_load(spark, old_source, store)
    loads.merge_line_corrections(spark, old_source, store)

    lines = [{}, dict(quantity=20), dict(quantity=30), dict(line_id=9, quantity=90)]
    new_source = business(
        "new", sale_header=[{}], sale_detail=lines, load_entry=entries
    )
    with stopping_at_commit(1):
        quality.check_deliveries(spark, new_source, store)
    assert quality.check_deliveries(spark, new_source, store).isEmpty()
    op_store = OperationalStore(spark, new_source, store)
    assert rows(op_store.read("sale_detail"), "line_id", "quantity") == [
        (1, 3),
        (2, 20),
        (5, 2),
        (9, 90),
    ]
    assert rows(op_store.read("product_stock"), "available") == [(10 - 115,)]


def test_copied_tables_sync_with_new_snapshot(
    spark, awkward, tmp_path, store, as_if_large
):
    table_names = (
        "production_order",
        "sale_detail",
        "master_entry",
        "cash_movement",
        "customer_feed",
    )
    copy_tables(spark, awkward, store, *table_names)
    old_tables = generate_edge_case_tables(seed=1)
    new_tables = generate_edge_case_tables(seed=3)
    changed = {name: new_tables[name] for name in table_names} | {
        "sale_detail": old_tables["sale_detail"][40:]
    }
    source = write_tables(tmp_path / "next", **old_tables | changed)
    OperationalStore(spark, source, store).commit()
    op_store = OperationalStore(spark, source, store)
    source_view = OperationalStore(spark, source)
    for name in table_names[:-1]:
        assert_tables_equal(
            op_store.read(name).distinct(), source_view.read(name).distinct()
        )
    assert_tables_equal(op_store.customers(), source_view.customers())


def test_stock_is_recomputed_from_snapshot_read_in_place(spark, business, store):
    ledgers.stock_after_returns(spark, business("old", sale_detail=[{}]), store)
    assert rows(
        ledgers.stock_after_returns(
            spark, business("new", sale_detail=[{}, {}]), store
        ),
        "available",
    ) == [(8,)]


def test_copied_source_rewrites_nothing_and_changed_row_rewrites_only_its_partition(
    spark, business, store, tmp_path
):
    source = business(expense=[{}, dict(expense_id=KEYS_PER_RANGE)])
    copy_tables(spark, source, store, "expense")
    files_before = list_data_files(store)
    source_copy = str(
        shutil.copytree(source, tmp_path / "moved", copy_function=shutil.copy)
    )
    quality.check_deliveries(spark, source_copy, store)
    assert list_data_files(store) == files_before
    write_table_file(
        source_copy, "expense", [{}, dict(expense_id=KEYS_PER_RANGE, amount=5)]
    )
    quality.check_deliveries(spark, source_copy, store)
    assert {
        Path(path).parent.name for path in list_data_files(store) - files_before
    } == {"key_range=1"}


@pytest.mark.parametrize("copied", [(), ("sale_detail",)])
def test_redelivered_row_is_deduplicated_to_latest_version(
    spark, business, store, copied
):
    source = business(sale_header=[{}], sale_detail=[{}, {}], expense=[{}])
    ledgers.stock_after_returns(spark, source, store)
    copy_tables(spark, source, store, *copied)
    for quantity in (4, 1):
        write_table_file(
            source,
            "sale_detail",
            [{}, dict(quantity=quantity), dict(line_id=3), dict(line_id=3)],
        )
        assert warehouse.fact_expenses(spark, source, store).count() == 1
        assert rows(ledgers.stock_after_returns(spark, source, store), "available") == [
            (8 - quantity,)
        ]
        assert rows(
            OperationalStore(spark, source, store).read("sale_detail"), "quantity"
        ) == [(1,), (1,), (quantity,)]


def test_colliding_purchase_does_not_affect_stock_and_later_loads_skip_its_ids(
    spark, business, store
):
    source = business(load_entry=[PURCHASE_DOCUMENT])
    loads.load_purchases(spark, source, store)
    write_table_file(source, "material_purchase", [{}, {}])
    movements = [
        dict(movement_id=n + 4, ref_table="purchase", ref_id=n, quantity=100 * n)
        for n in (1, 2)
    ]
    write_table_file(source, "material_movement", movements)
    write_table_file(source, "load_entry", [PURCHASE_DOCUMENT | dict(entry_id=2)])
    assert rows(loads.load_purchases(spark, source, store), "ref_id") == [(3,)]
    assert (OAK, 218) in rows(
        OperationalStore(spark, source, store).read("material_stock"),
        "material_id",
        "stock",
    )
    quarantined = rows(
        quality.check_deliveries(spark, source, store), "table_name", "row_id"
    )
    assert quarantined == [("material_movement", 5), ("material_purchase", 1)]


def test_sales_of_colliding_customer_are_not_attributed_to_loaded_customer(
    spark, business, store
):
    entry = dict(
        kind="customer", id_number="008", party_name="Cy", type_name="Retail", amount=0
    )
    source = business(load_entry=[entry])
    loads.load_customers(spark, source, store)
    write_table_file(
        source,
        "customer_feed",
        [dict(customer_id=2, change_no=n, customer_name="Di") for n in (5, 6)],
    )
    write_table_file(source, "sale_header", [{}, dict(customer_id=2)])
    write_table_file(source, "sale_detail", [{}, dict(sale_id=2)])
    assert rows(quality.check_deliveries(spark, source, store)) == [
        ("customer_feed", 2, "uses the id of a loaded customer_feed"),
        ("sale_detail", 2, "belongs to a quarantined sale_header"),
        ("sale_header", 2, "belongs to a quarantined customer_feed"),
    ]
    op_store = OperationalStore(spark, source, store)
    assert rows(op_store.customers("customer_name")) == [(1, "Bo"), (2, "Cy")]
    assert rows(op_store.read("sale_detail"), "line_id") == [(1,)]
