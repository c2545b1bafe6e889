"""Test that corrections and cancellations propagate to all ledgers and marts, rewriting only affected partitions."""

import pytest

from tallywright import ledgers, loads, plans, quality
from tallywright.quality.audit import audit_operational_store
from tallywright.sources.books import OperationalStore
from tallywright.sources.journal import KEYS_PER_RANGE
from tallywright.warehouse.star import LiveStarSchema, StoredStar
from tests.building import CREDIT, DEFAULT_DATE, write_table_file
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

SECOND_RANGE_ID = KEYS_PER_RANGE + 1
RETURN_DOCUMENT = dict(
    kind="return", id_number="007", item_name="Chair", sale_date=DEFAULT_DATE, units=4
)


def test_correction_rewrites_only_affected_key_range_and_month_partitions(
    spark, business, store
):
    source = business(
        sale_header=[
            dict(total=99),
            dict(sale_id=SECOND_RANGE_ID, sale_date="2026-04-01", total=10),
        ],
        sale_detail=[{}, dict(line_id=SECOND_RANGE_ID, sale_id=SECOND_RANGE_ID)],
    )
    assert plans.post_sale_corrections(spark, source, store).isEmpty()
    files_before = list_data_files(store)
    write_table_file(
        source,
        "load_entry",
        [dict(kind="line_update", line_id=SECOND_RANGE_ID, units=3)],
    )
    assert rows(plans.post_sale_corrections(spark, source, store)) == [
        (SECOND_RANGE_ID, 10, 30, 1, 1, 30, 12)
    ]

    changed_files = {
        path for path in list_data_files(store) ^ files_before if "=" in path
    }
    assert {(path.split("/")[1], path.split("/")[-2]) for path in changed_files} == {
        ("sale_detail", "key_range=1"),
        ("sale_header", "key_range=1"),
        ("fact_sales.parquet", "month_start=2026-04-01"),
    }
    operational_store = OperationalStore(spark, source, store)
    assert rows(operational_store.read("sale_header"), "total") == [(30,), (99,)]
    assert rows(operational_store.read("product_stock"), "available") == [(6,)]


@pytest.mark.parametrize(
    "job",
    [
        plans.post_sale_corrections,
        loads.merge_line_corrections,
        loads.cancel_sales_cascade,
        ledgers.recompute_sale_totals,
    ],
)
def test_rerun_without_pending_changes_writes_no_data_files(
    spark, business, store, job
):
    entries = [
        dict(kind="line_update", line_id=1),
        dict(kind="sale_delete", sale_id=2),
        dict(kind="order_patch"),
    ]
    source = business(
        sale_header=[{}, {}],
        sale_detail=[{}],
        production_order=[{}],
        load_entry=entries,
    )
    job(spark, source, store)
    files_before = list_data_files(store)
    job(spark, source, store)
    assert list_data_files(store) == files_before


def test_retry_after_failure_syncs_fact_table_with_operational_store(
    spark, business, store
):
    source = business(
        sale_header=[{}, dict(sale_date="2026-04-01")],
        sale_detail=[{}, dict(sale_id=2)],
    )
    plans.post_sale_corrections(spark, source, store)
    write_table_file(
        source,
        "load_entry",
        [
            dict(kind="line_delete", line_id=1),
            dict(kind="line_update", line_id=2, units=5),
        ],
    )
    with stopping_at_commit(1, after=True):
        plans.post_sale_corrections(spark, source, store)
    assert rows(
        plans.post_sale_corrections(spark, source, store), "new_total", "revenue"
    ) == [(0, 0), (50, 50)]
    assert_tables_equal(
        StoredStar(spark, store).mart("fact_sales"),
        LiveStarSchema(OperationalStore(spark, source, store)).mart("fact_sales"),
    )


@pytest.mark.parametrize("billed_first", [False, True])
def test_receivable_reflects_sale_correction_before_or_after_billing(
    spark, business, store, billed_first
):
    source = business(
        sale_header=[dict(sale_type_id=CREDIT, total=10)] * 2,
        sale_detail=[{}, dict(sale_id=2)],
        cash_movement=[
            dict(ref_table="receivable", ref_id=sale_id, amount=10)
            for sale_id in (1, 2)
        ],
        load_entry=[
            dict(kind="line_update", line_id=1, units=3),
            dict(kind="line_delete", line_id=2),
        ],
    )
    if billed_first:
        ledgers.open_receivables(spark, source, store, terms_days=5)
        ledgers.apply_payments(spark, source, store)
    loads.merge_line_corrections(spark, source, store)
    assert rows(ledgers.apply_payments(spark, source, store)) == [
        (1, 30, 1, 10, 20, "partial")
    ]
    read_table = OperationalStore(spark, source, store).read
    assert rows(read_table("unmatched_payments"), "ref_id") == [(2,)]
    assert rows(read_table("receivable"), "datediff(due_date, issue_date)") == [
        (5 if billed_first else 30,)
    ]
    adjustments = rows(
        read_table("receivable_adjustment"), "sale_id", "old_amount", "new_amount"
    )
    assert adjustments == ([(1, 10, 30), (2, 10, 0)] if billed_first else [])


def test_bootstrap_reverses_returns_and_reactivates_customers_and_audit_detects_mismatches(
    spark, business, store
):
    april_fields = dict(load_period="2026-04", entry_date="2026-04-01")
    source = business(
        product=[dict(available=10), dict(product_name="Table", available=10)],
        customer_feed=[dict(id_number="007", status="delinquent", balance=9)],
        sale_header=[{}, {}, dict(sale_type_id=CREDIT, total=9)],
        sale_detail=[dict(quantity=4), dict(sale_id=2, product_id=2, quantity=4)],
        cash_movement=[dict(ref_table="receivable", ref_id=3, amount=9)],
        load_entry=[
            RETURN_DOCUMENT,
            RETURN_DOCUMENT | dict(item_name="Table"),
            april_fields | dict(kind="sale_delete", sale_id=1),
            april_fields | dict(kind="line_delete", line_id=2),
        ],
    )
    plans.datamart_bootstrap(spark, source, store)
    operational_store = OperationalStore(spark, source, store)
    marts = StoredStar(spark, store)
    assert rows(operational_store.read("product_stock"), "available") == [(10,), (10,)]
    assert rows(marts.mart("dim_customer"), "status") == [("active",)]
    assert quality.check_ledgers(spark, source, store).isEmpty()

    operational_store.replace(
        "voided_sale_return", operational_store.read("voided_sale_return").limit(0)
    )
    marts.replace(
        "dim_customer",
        LiveStarSchema(OperationalStore(spark, source)).mart("dim_customer"),
    )
    failed_checks = rows(
        audit_operational_store(operational_store, marts).where("NOT passed"), "subject"
    )
    assert failed_checks == [
        ("active customers in the marts",),
        ("returns whose line exists",),
        ("units returned",),
    ]
