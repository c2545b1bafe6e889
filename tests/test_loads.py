"""Test the load jobs: persisted rows, quarantined rows and rerun behavior."""

import json

from tallywright import ledgers, loads, reports
from tallywright.sources.books import OperationalStore
from tests.building import CREDIT, OAK, write_table_file
from tests.running import rows, stopping_at_commit


def customer(**fields) -> dict:
    return dict(kind="customer", party_name="Cy", type_name="Retail") | fields


def sale(*lines: tuple, **fields) -> dict:
    return (
        dict(kind="sale", id_number="007", type_name="Cash", doc_lines=list(lines))
        | fields
    )


def test_customers_are_deduplicated_by_id_number(spark, business, store):
    source = business(
        load_entry=[customer(id_number="008"), customer(id_number="007"), customer()]
    )
    assert rows(
        loads.load_customers(spark, source, store), "entry_id", "outcome", "customer_id"
    ) == [
        (1, "inserted", 2),
        (2, "skipped", None),
        (3, "inserted", 3),
    ]
    write_table_file(
        source,
        "load_entry",
        [customer(entry_id=4, id_number="008"), customer(entry_id=5, id_number="009")],
    )
    assert rows(
        loads.load_customers(spark, source, store), "entry_id", "customer_id"
    ) == [(4, None), (5, 4)]
    stored_df = spark.read.parquet(
        *OperationalStore(spark, source, store).journal.folders("customer_feed")
    )
    assert rows(stored_df, "customer_id", "id_number") == [
        (1, "007"),
        (2, "008"),
        (3, None),
        (4, "009"),
    ]


def test_sale_matches_customer_from_same_or_earlier_load_period(spark, business, store):
    entries = [
        customer(id_number="008"),
        sale(id_number="008"),
        sale(id_number="008", load_period="2026-02"),
    ]
    source = business(load_entry=entries)
    loads.load_customers(spark, source, store)
    assert rows(
        loads.load_sale_documents(spark, source, store), "entry_id", "customer_id"
    ) == [(2, 2)]


def test_sale_documents_create_headers_lines_and_receivables(spark, business, store):
    source = business(
        sale_header=[{}],
        sale_detail=[dict(sale_id=2)],
        load_entry=[
            sale(("Sofa", 1, 5), None, ("Chair", 2, 7), type_name="Credit"),
            sale(("Chair", 1, 7), ("Chair", 0, 7)),
            sale(("Chair", 1, 7), id_number="7"),
        ],
    )
    loads.load_sale_documents(spark, source, store)
    op_store = OperationalStore(spark, source, store)
    loaded_df = op_store.read("sale_header").where("entry_id IS NOT NULL")
    assert rows(loaded_df, "sale_id", "sale_type_id", "total") == [(3, CREDIT, 14)]
    assert rows(op_store.read("sale_detail"), "line_id", "sale_id", "subtotal") == [
        (1, 2, None),
        (2, 3, 14),
    ]
    assert rows(
        op_store.read("receivable"), "sale_id", "balance", "string(due_date)"
    ) == [(3, 14, "2026-04-09")]
    assert rows(op_store.read("quarantine"), "entry_id", "line_no", "reason") == [
        (1, 1, "unknown product"),
        (1, 2, "unknown product"),
        (2, None, "a line lacks a positive quantity or a price"),
        (3, None, "unknown customer"),
    ]


def test_purchases_update_stock_incrementally(spark, business, store):
    purchase = dict(
        kind="purchase", party_name="Sawmill", item_name="Oak", quantity=4, unit_price=2
    )
    source = business(
        material_purchase=[{}], material_movement=[{}], load_entry=[purchase, purchase]
    )
    assert rows(loads.load_purchases(spark, source, store), "stock_after") == [
        (15,),
        (19,),
    ]
    write_table_file(source, "load_entry", [purchase | dict(entry_id=3)])
    assert rows(
        loads.load_purchases(spark, source, store), "ref_id", "stock_after"
    ) == [(4, 23)]

    op_store = OperationalStore(spark, source, store)
    assert rows(op_store.read("material_movement"), "movement_id", "ref_id") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert (OAK, 23) in rows(op_store.read("material_stock"), "material_id", "stock")
    assert (OAK, 23) in rows(
        reports.material_stock_alerts(spark, op_store), "material_id", "stock"
    )


def test_interrupted_load_commits_nothing_and_quarantine_keeps_raw_input(
    spark, business, store
):
    entries = [
        dict(kind="expense", type_name="Rent", amount=5),
        dict(kind="expense", type_name="rent ", amount=6),
    ]
    source = business(expense=[dict(expense_id=41)], load_entry=entries)
    with stopping_at_commit(1):
        loads.load_expenses(spark, source, store)
    loads.load_expenses(spark, source, store)
    assert loads.load_expenses(spark, source, store).isEmpty()

    op_store = OperationalStore(spark, source, store)
    assert rows(op_store.read("expense"), "expense_id", "amount") == [(41, 1), (42, 5)]
    ((reason, content),) = rows(op_store.read("quarantine"), "reason", "content")
    assert (reason, json.loads(content)["type_name"]) == ("unknown category", "rent ")


def test_incremental_corrections_match_single_run(spark, business, store):
    first_batch = [
        dict(kind="line_update", line_id=1, units=3),
        dict(kind="line_delete", line_id=2),
    ]
    second_batch = [
        dict(entry_id=3, kind="line_update", line_id=1, unit_price=2),
        dict(entry_id=4, kind="line_update", line_id=2, units=9),
    ]
    source = business(sale_detail=[{}] * 3, load_entry=first_batch)
    loads.merge_line_corrections(spark, source, store)
    write_table_file(source, "load_entry", second_batch)
    for store_path in (store, f"{store}-at-once"):
        merged_df = loads.merge_line_corrections(spark, source, store_path)
        assert rows(merged_df, "line_id", "subtotal", "corrected") == [
            (1, 6, True),
            (3, None, False),
        ]
        assert rows(
            OperationalStore(spark, source, store_path).read("quarantine"),
            "entry_id",
            "reason",
        ) == [(4, "no such line")]


def test_cancellation_is_atomic_across_header_and_detail(spark, business, store):
    lines = [dict(sale_id=1), dict(sale_id=2), dict(sale_id=3)]
    entries = [dict(kind="sale_delete", sale_id=1), dict(kind="sale_delete", sale_id=3)]
    source = business(sale_header=[{}] * 2, sale_detail=lines, load_entry=entries)
    with stopping_at_commit(1):
        loads.cancel_sales_cascade(spark, source, store)
    op_store = OperationalStore(spark, source, store)
    assert (
        op_store.read("sale_header").count(),
        op_store.read("sale_detail").count(),
    ) == (2, 3)
    assert rows(
        loads.cancel_sales_cascade(spark, source, store), "sale_id", "has_header"
    ) == [(2, True), (3, False)]


def test_cancelled_sale_ids_are_not_reused(spark, business, store):
    entries = [dict(kind="sale_delete", sale_id=1), sale(("Chair", 1, 7))]
    source = business(sale_header=[{}], sale_detail=[{}], load_entry=entries)
    loads.cancel_sales_cascade(spark, source, store)
    loads.load_sale_documents(spark, source, store)
    assert rows(
        OperationalStore(spark, source, store).read("sale_detail"), "line_id", "sale_id"
    ) == [(2, 2)]


def test_keep_billed_sales_rejects_cancellation_of_sale_with_receivable(
    spark, business, store
):
    credit_sale = dict(sale_type_id=CREDIT, total=9)
    source = business(
        sale_header=[credit_sale], load_entry=[dict(kind="sale_delete", sale_id=1)]
    )
    ledgers.open_receivables(spark, source, store)
    assert rows(
        loads.cancel_sales_cascade(spark, source, store, keep_billed_sales=True),
        "sale_id",
    ) == [(1,)]
    assert rows(
        OperationalStore(spark, source, store).read("quarantine"), "reason"
    ) == [("sale has a receivable",)]
