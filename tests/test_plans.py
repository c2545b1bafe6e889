"""Test the end-to-end jobs: restarts, reruns, and incremental versus single-run loads."""

import pytest

from tallywright import plans
from tallywright.quality.audit import audit_operational_store
from tallywright.sources.books import OperationalStore
from tallywright.warehouse.star import StoredStar
from tests.building import CREDIT, OAK
from tests.comparing import assert_matches_sql_definition, assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

LOADED_TABLES = (
    "sale_header sale_detail material_purchase material_movement production_batch expense "
    "receivable product_stock material_stock entry_log quarantine"
).split()
SETTLED_TABLES = (
    "customer_feed customer production_order consumption payment sale_return cash_session "
    "unmatched_payments stray_cash_movements voided_receivable"
).split()


def assert_stored_tables_equal(
    left: OperationalStore, right: OperationalStore, table_names: list[str]
) -> None:
    # These columns depend on how months are batched into runs: each run assigns IDs to its purchase movements first.
    run_dependent_cols = ("movement_id", "opened_in_run")
    for name in table_names:
        assert_tables_equal(
            left.read(name).drop(*run_dependent_cols),
            right.read(name).drop(*run_dependent_cols),
        )


def test_incremental_period_load_with_restart_matches_single_run(spark, awkward, store):
    plans.period_load(spark, awkward, f"{store}-together")
    with stopping_at_commit(2):
        plans.period_load(spark, awkward, store, periods_per_run=1)
    assert OperationalStore(spark, awkward, store).journal.progress[
        "finished_periods"
    ] == ["2026-01"]
    assert_matches_sql_definition(
        plans.period_load(spark, awkward, store), plans.period_load, awkward
    )
    assert_stored_tables_equal(
        OperationalStore(spark, awkward, store),
        OperationalStore(spark, awkward, f"{store}-together"),
        LOADED_TABLES,
    )

    files_before = list_data_files(store)
    assert set(
        rows(
            plans.period_load(spark, awkward, store, periods=["2026-02"]), "load_period"
        )
    ) == {("2026-02",)}
    assert list_data_files(store) == files_before


def test_load_checkup_reflects_loaded_data(spark, business, store):
    sale = dict(
        kind="sale", id_number="007", type_name="Credit", doc_lines=[("Chair", 10, 5)]
    )
    source = business(load_entry=[sale])
    plans.period_load(spark, source, store, periods="2026-03")
    flagged_df = plans.load_checkup(spark, source, store).where("needing_attention > 0")
    assert rows(flagged_df) == [
        ("material_stock_alerts", 2, 1),
        ("product_stock_alerts", 1, 1),
        ("receivables_aging", 1, 1),
        ("sales_by_product", 1, 1),
    ]
    assert rows(
        spark.read.parquet(f"{store}/reports/product_stock_alerts.parquet"), "alert"
    ) == [("OUT",)]


def test_incremental_bootstrap_with_restart_matches_single_run(spark, awkward, store):
    audit_df = plans.datamart_bootstrap(spark, awkward, f"{store}-together")
    assert audit_df.count() == 28 and audit_df.where("NOT passed").isEmpty()
    with stopping_at_commit(2, after=True):
        plans.datamart_bootstrap(spark, awkward, store, months_per_run=1)
    assert_tables_equal(
        plans.datamart_bootstrap(spark, awkward, store, months_per_run=1), audit_df
    )
    op_store = OperationalStore(spark, awkward, store)
    assert_stored_tables_equal(
        op_store,
        OperationalStore(spark, awkward, f"{store}-together"),
        LOADED_TABLES + SETTLED_TABLES,
    )

    op_store.replace("expense", op_store.read("expense").where("amount != 50"))
    failed_df = audit_operational_store(op_store, StoredStar(spark, store)).where(
        "NOT passed"
    )
    assert rows(failed_df, "subject") == [("expenses in the marts",)]


def test_bootstrap_updates_every_ledger_end_to_end(spark, business, store):
    def make_period_entries(period: str, *entries: dict) -> list[dict]:
        return [
            dict(load_period=period, entry_date=f"{period}-01") | entry
            for entry in entries
        ]

    chair_return = dict(
        kind="return",
        id_number="007",
        item_name="Chair",
        sale_date="2025-12-01",
        units=1,
    )
    batch = dict(
        kind="batch",
        item_name="Table",
        type_name="Depot",
        units=6,
        amount=30,
        labour_cost=6,
    )
    january = make_period_entries(
        "2026-01",
        dict(
            kind="sale",
            id_number="008",
            type_name="Credit",
            doc_lines=[("Table", 2, 50)],
        ),
        dict(kind="customer", id_number="008", party_name="Cy", type_name="Retail"),
        dict(kind="order", order_number="OP-2026-001", item_name="Table", units=6),
        batch | dict(order_number="OP-2026-001"),
        dict(
            kind="purchase",
            party_name="Sawmill",
            item_name="Oak",
            quantity=5,
            unit_price=1,
        ),
        chair_return,
        dict(kind="cash_open", session_id=1, amount=100),
        dict(kind="cash_close", session_id=1, entry_date="2026-01-31"),
    )
    february = make_period_entries(
        "2026-02",
        dict(kind="line_update", line_id=1, product_id=2, units=3),
        chair_return,
        dict(kind="sale_delete", sale_id=2),
        dict(kind="receipt", id_number="008", amount=40),
        dict(
            kind="order_patch", order_number="OP-2026-101", units=6, status="completed"
        ),
        batch | dict(order_number="OP-1"),
        dict(kind="expense", type_name="Rent", amount=9),
        dict(kind="cash_open", session_id=2, amount=7),
    )
    source = business(
        product=[dict(available=10), dict(product_name="Table")],
        sale_header=[dict(sale_date="2025-12-01", total=10), dict(total=10)],
        sale_detail=[dict(sale_id=1), dict(sale_id=2)],
        production_order=[dict(material_list=[("Oak", 4, 1)])],
        cash_movement=[dict(amount=25)],
        load_entry=january + february,
    )
    stale_store = OperationalStore(spark, source, store)
    stale_store.append(
        "expense", spark.range(1).selectExpr("id AS expense_id", "999 AS amount")
    )
    stale_store.commit()

    assert plans.datamart_bootstrap(spark, source, store).where("NOT passed").isEmpty()
    read = OperationalStore(spark, source, store).read
    assert rows(read("quarantine"), "entry_id", "reason") == [(10, "no such sale line")]
    assert rows(read("sale_header"), "sale_id", "customer_id", "total") == [
        (1, 1, 30),
        (3, 2, 100),
    ]
    assert rows(read("receivable"), "sale_id", "balance", "status") == [
        (3, 60, "partial")
    ]
    assert rows(read("product_stock"), "product_name", "available") == [
        ("Chair", 11),
        ("Table", 7),
    ]
    assert (OAK, 11) in rows(read("material_stock"), "material_id", "stock")
    assert ("OP-2026-101", "completed") in rows(
        read("production_order"), "order_number", "status"
    )
    assert rows(read("cash_session"), "opening", "closing") == [(100, 125), (125, None)]
    assert rows(StoredStar(spark, store).mart("fact_expenses"), "amount") == [(9,)]
    assert rows(
        StoredStar(spark, store).mart("fact_sales").where(f"sale_type_id = {CREDIT}"),
        "subtotal",
    ) == [(100,)]


@pytest.mark.parametrize("days_afterwards", [["2025-06-01"], []])
def test_year_reload_overwrites_only_the_target_year(
    spark, business, store, days_afterwards
):
    def make_source(
        name: str, sale_dates: list[str], cash_open_dates: list[str]
    ) -> str:
        sales = [dict(sale_date=day) for day in ["2024-12-31", *sale_dates]]
        return business(
            name,
            sale_header=sales,
            sale_detail=[
                dict(sale_id=sale_id) for sale_id in (99, *range(1, len(sales) + 1))
            ],
            cash_movement=[{}],
            load_entry=[
                dict(kind="cash_open", session_id=1, entry_date=day)
                for day in cash_open_dates
            ],
        )

    old_source = make_source(
        "before",
        sale_dates=["2025-01-01", "2025-02-01"],
        cash_open_dates=["2024-12-31", "2025-01-01"],
    )
    plans.history_year_reload(spark, old_source, store)
    other_year_files = {path for path in list_data_files(store) if "y2025" not in path}
    counts = rows(
        plans.history_year_reload(
            spark, make_source("after", days_afterwards, days_afterwards), store
        )
    )

    num_reloaded = len(days_afterwards)
    assert ("sale_header", 1, num_reloaded, 1 + num_reloaded) in counts
    assert ("sale_detail", 2, num_reloaded, 2 + num_reloaded) in counts
    assert ("cash_movement", 0, num_reloaded, num_reloaded) in counts
    assert other_year_files <= list_data_files(store)


def test_rebuild_removes_stale_rows_and_persists_quality_checks(
    spark, business, awkward, store
):
    plans.warehouse_build(spark, awkward, store)
    assert rows(
        spark.read.parquet(f"{store}/quality/mart_verdict.parquet"), "verdict"
    ) == [("fail",)]

    clean_source = business(
        sale_header=[dict(total=10)], sale_detail=[{}], expense=[{}]
    )
    assert_matches_sql_definition(
        plans.warehouse_build(spark, clean_source, store),
        plans.warehouse_build,
        clean_source,
    )
    assert rows(spark.read.parquet(f"{store}/quality/mart_verdict.parquet")) == [
        ("pass", 54, 0)
    ]
    assert set(
        rows(spark.read.parquet(f"{store}/quality/reconciliation.parquet"), "balanced")
    ) == {(True,)}
