"""Tests for the production cycle load, stock valuation and ledger reconciliation."""

from datetime import date
from decimal import Decimal

from tallywright import plans, quality, reports
from tallywright.sources.books import OperationalStore
from tests.building import ANN, CREDIT, GLUE, OAK
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

ORDER_DOCUMENT = dict(
    kind="order",
    order_number="OP-7",
    item_name="Chair",
    units=5,
    user_email="ann@shop.example",
)
ORDER_PATCH_DOCUMENT = dict(kind="order_patch", order_number="OP-7")
BATCH_DOCUMENT = dict(
    kind="batch",
    order_number="OP-7",
    item_name="Chair",
    type_name="Depot",
    units=2,
    amount=1,
    labour_cost=1,
)
FEBRUARY = dict(load_period="2026-02")
APRIL = dict(load_period="2026-04", entry_date="2026-04-02")


def test_production_cycle_loads_orders_patches_batches_and_material_consumption(
    spark, business, store
):
    source = business(
        production_batch=[dict(order_id=40, quantity=0)],
        load_entry=[
            ORDER_DOCUMENT | APRIL,
            ORDER_DOCUMENT,
            ORDER_DOCUMENT | dict(units=0),
            ORDER_PATCH_DOCUMENT | APRIL | dict(units=3, status="in_progress"),
        ],
        followup_entry=[
            BATCH_DOCUMENT | FEBRUARY,
            BATCH_DOCUMENT,
            BATCH_DOCUMENT | APRIL,
            ORDER_PATCH_DOCUMENT | APRIL | dict(units=4),
            ORDER_PATCH_DOCUMENT | FEBRUARY,
        ],
        order_material=[
            dict(entry_id=2, material_list=[("Oak", "1.5", 3), ("oak", 1, 1)])
        ],
    )
    assert rows(plans.production_cycle_load(spark, source, store)) == [
        (1, "OP-7", "skipped", *[None] * 6),
        (2, "OP-7", "inserted", 41, "in_progress", 4, date(2026, 4, 2), 2, 9),
        (3, "OP-7", "rejected", *[None] * 6),
    ]
    read_table = OperationalStore(spark, source, store).read
    assert rows(
        read_table("production_order"),
        "product_id",
        "ordered_quantity",
        "day(start_date)",
        "owner_id",
    ) == [(1, 5, 10, ANN)]
    assert rows(read_table("product_stock"), "available") == [(14,)]
    assert rows(read_table("material_stock"), "material_id", "stock") == [
        (OAK, 7),
        (GLUE, 0),
    ]
    assert rows(
        read_table("material_movement"), "movement_type", "month(movement_date)"
    ) == [("out", 3), ("out", 4)]
    assert rows(read_table("quarantine"), "kind", "entry_id", "line_no", "reason") == [
        ("followup_batch", 1, None, "unknown order"),
        ("followup_batch", 2, 2, "unknown material"),
        ("followup_batch", 3, 2, "unknown material"),
        ("followup_order_patch", 5, None, "unknown order"),
        ("order", 3, None, "units are not above 0"),
    ]


def test_interrupted_incremental_load_matches_single_run(
    spark, awkward, store, tmp_path
):
    single_run_df = plans.production_cycle_load(
        spark, awkward, str(tmp_path / "at_once")
    )
    plans.production_cycle_load(spark, awkward, store, periods="2026-01")
    with stopping_at_commit(2):
        plans.production_cycle_load(spark, awkward, store, periods_per_run=1)
    assert_tables_equal(
        plans.production_cycle_load(spark, awkward, store), single_run_df
    )
    actual_store = OperationalStore(spark, awkward, store)
    expected_store = OperationalStore(spark, awkward, str(tmp_path / "at_once"))
    ledger_tables = (
        "consumption",
        "material_movement",
        "material_stock",
        "product_stock",
        "quarantine",
    )
    for name in ("production_order", "production_batch", *ledger_tables):
        assert not actual_store.read(name).isEmpty()
        assert_tables_equal(actual_store.read(name), expected_store.read(name))

    files_before_rerun = list_data_files(store)
    plans.production_cycle_load(spark, awkward, store, periods="2026-02")
    assert list_data_files(store) == files_before_rerun


def test_stock_valuation_uses_cumulative_average_cost_of_priced_receipts(
    spark, business
):
    movements = [
        dict(movement_date="2026-01-05", quantity=5),
        dict(movement_date="2026-02-05", material_id=99),
        dict(quantity=3, total_value=10),
        dict(movement_type="adjustment", quantity=100),
        dict(
            movement_date="2026-05-31",
            movement_type="out",
            quantity=20,
            total_value=999,
        ),
    ]
    valuation_df = reports.material_stock_valuation(
        spark, business(material_movement=movements)
    )
    columns = (
        "month(month_end)",
        "received",
        "consumed",
        "stock",
        "unit_cost",
        "stock_value",
    )
    assert rows(valuation_df.where(f"material_id = {OAK}"), *columns) == [
        (1, 5, 0, 15, None, None),
        (3, 3, 0, 18, Decimal("3.3333"), 60),
        (5, 0, 20, -2, Decimal("3.3333"), Decimal("-6.67")),
    ]
    assert (
        rows(valuation_df.where(f"material_id = {GLUE}"), "stock", "stock_value")
        == [(0, None)] * 3
    )


def test_reconciles_ledger_postings_against_source_documents(spark, business):
    source = business(
        material_purchase=[dict(quantity="0.5", unit_price="0.05"), dict(total=8)],
        material_movement=[
            dict(ref_table="purchase", ref_id=1, total_value="0.03"),
            dict(ref_table="purchase"),
        ],
        sale_header=[dict(total=5), dict(sale_type_id=CREDIT, total=5), dict(total=0)],
        expense=[dict(amount=3)],
        cash_movement=[
            *[dict(cash_id=1, ref_table="sale", ref_id=1, amount=5)] * 2,
            dict(ref_table="sale", ref_id=2, amount=5),
            *[dict(ref_table="expense", ref_id=1)] * 2,
        ],
    )
    assert rows(quality.reconcile_ledger_postings(spark, source)) == [
        ("expense", 1, "differs", 3, 2, 2),
        ("purchase", None, "no_document", None, 1, 0),
        ("purchase", 2, "unposted", 8, 0, 0),
        ("sale", 2, "no_document", None, 1, 5),
    ]
