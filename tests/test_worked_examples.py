"""Tests of individual jobs on small inputs with hand-calculated expected results."""

from datetime import date

from tallywright import dashboards, loads, quality, reports, warehouse
from tests.building import GLUE, MASTER_DATA_ROWS, OAK, RENT
from tests.running import rows


def test_order_variance_counts_estimates_once_across_batches(spark, business):
    order = dict(
        ordered_quantity=10,
        est_material_cost=50,
        planned_end="2026-03-10",
        actual_end="2026-03-08",
    )
    source = business(
        production_order=[order, {}],
        production_batch=[dict(quantity=4, material_cost=30)] * 2,
    )
    columns = (
        "order_id",
        "batches",
        "quantity_variance",
        "material_variance",
        "labour_variance",
        "days_late",
    )
    actual = rows(reports.production_order_variance(spark, source), *columns)
    assert actual == [(1, 2, -2, 10, None, -2), (2, 0, -1, None, None, None)]


def test_dim_material_keeps_material_with_unmatched_unit_id(spark, business):
    felt = dict(master_id=20, entity="material", entry_name="Felt", unit_id=RENT)
    materials_df = warehouse.dim_material(
        spark, business(master_entry=[*MASTER_DATA_ROWS, felt])
    )
    assert rows(materials_df, "material_id", "unit_abbreviation") == [
        (OAK, "sh"),
        (GLUE, "sh"),
        (20, None),
    ]


def test_dense_calendar_covers_full_years(spark, business):
    source = business(
        sale_header=[dict(sale_date="2024-06-01")],
        expense=[dict(expense_date="2025-02-01")],
    )
    summary = rows(
        dashboards.dense_calendar(spark, source),
        "min(date)",
        "max(date)",
        "count(*)",
        "max(quarter_label)",
    )
    assert summary == [(date(2024, 1, 1), date(2025, 12, 31), 731, "Qtr 4")]


def test_latest_month_is_compared_with_previous_month(spark, business):
    source = business(
        sale_header=[dict(sale_date="2026-02-01"), {}],
        sale_detail=[dict(subtotal=40), dict(sale_id=2, subtotal=50)],
        expense=[dict(expense_date="2026-02-01", amount=8), dict(amount=2)],
    )
    actual = rows(dashboards.latest_month_change(spark, source))
    assert actual == [(key, 2026, 3, 0.25, -0.75) for key in ("2026", "all")]


def test_flags_remapped_order_number_that_still_collides(spark, business):
    entries = [
        dict(kind="order", order_number="OP-2026-001", load_period=f"2026-0{month}")
        for month in (1, 2, 3)
    ]
    source = business(
        production_order=[dict(order_number="OP-2026-201")], load_entry=entries
    )
    actual = rows(loads.remap_order_numbers(spark, source), "new_number", "collides")
    assert actual == [
        ("OP-2026-001", False),
        ("OP-2026-101", False),
        ("OP-2026-201", True),
    ]


def test_text_repair_applies_only_to_current_customer_version(spark, business):
    # These fictional names contain intentional mojibake.
    source = business(
        customer_feed=[
            {},
            dict(customer_id=1, customer_name="NÃºÃ±ez", address="MÃ¼ller"),
        ]
    )
    assert rows(loads.repair_customer_text(spark, source)) == [
        (1, "Núñez", None, "MÃ¼ller", 2)
    ]


def test_direct_and_staged_fact_sales_differ_when_subtotal_is_null(spark, business):
    source = business(sale_header=[{}], sale_detail=[dict(subtotal=9), {}])
    actual = rows(quality.mart_builds_match(spark, source))
    assert actual == [("direct", 2, None, 6, None, 0), ("staged", 2, 10, 6, 4, 40)]
