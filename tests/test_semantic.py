"""Tests for how filters and groupings apply to measures, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from tallywright import dashboards
from tallywright.semantic import MEASURES, summarize
from tallywright.sources.tables import Tables
from tallywright.warehouse.star import (
    LiveStarSchema,
    StoredStar,
    PreaggregatedStarSchema,
)
from tests.building import ANN, FREIGHT, GLUE, MASTER_DATA_ROWS, SAWMILL, write_tables
from tests.running import rows

CHAIR, TABLE, STOOL = 1, 2, 3
MARCH_2026_FILTERS = {"year": [2026], "month_name": ["March"]}

# One tuple per sale: (sale date, customer ID, line revenue by product ID).
SALES = [
    ("2025-01-15", 1, {CHAIR: 100}),
    ("2025-03-30", 1, {CHAIR: 200, TABLE: 50}),
    ("2025-12-31", 2, {CHAIR: 400}),
    ("2026-01-10", 1, {CHAIR: 300}),
    ("2026-03-05", 1, {CHAIR: 10}),
    ("2026-03-30", 2, {CHAIR: 20}),
]


@pytest.fixture(scope="module", params=["live", "summarized"])
def star(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("semantic")
    source = write_tables(
        base_dir,
        master_entry=MASTER_DATA_ROWS,
        product=[
            {},
            dict(product_name="Table", retail_price=40),
            dict(product_name="Stool", retail_price=10),
        ],
        customer_feed=[{}, dict(customer_name="Cy")],
        sale_header=[
            dict(sale_date=sale_date, customer_id=customer_id, user_id=ANN)
            for sale_date, customer_id, _ in SALES
        ],
        sale_detail=[
            dict(sale_id=sale_id, product_id=product_id, subtotal=revenue)
            for sale_id, (_, _, lines) in enumerate(SALES, start=1)
            for product_id, revenue in lines.items()
        ],
        production_order=[dict(owner_id=ANN)],
        production_batch=[
            dict(quantity=20, material_cost=100),
            dict(quantity=5, material_cost=25, batch_date="2026-01-10"),
        ],
        material_purchase=[dict(supplier_id=SAWMILL)],
        material_movement=[
            dict(quantity=60, total_value=120, ref_table="purchase", ref_id=1),
            dict(quantity=15, movement_type="out", ref_table="consumption", ref_id=1),
            dict(quantity=6, material_id=GLUE),
            dict(quantity=2, material_id=GLUE, movement_type="adjustment"),
        ],
        expense=[dict(amount=6), dict(amount=9, category_id=FREIGHT)],
    )
    if request.param == "live":
        return LiveStarSchema(Tables(spark, source))
    marts = StoredStar(spark, str(base_dir))
    marts.rebuild(Tables(spark, source))
    return PreaggregatedStarSchema(marts)


def test_all_measures_can_be_computed_in_one_query(star):
    measures = [name for name in MEASURES if not name.endswith("_axis")]
    march = summarize(star, measures, where=MARCH_2026_FILTERS).first()
    assert (march.total_sales, march.average_ticket, march.margin_ratio) == (
        30,
        15,
        0.6,
    )
    assert (march.actual_unit_cost, march.production_margin_ratio) == (5, 0.75)
    assert (march.days_of_inventory, march.expense_to_sales_ratio) == (102, 0.5)
    assert (
        march.materials_below_minimum,
        march.products_below_reorder,
        march.stock_to_reorder_ratio,
    ) == (1, 2, 1.3)
    assert (
        march.sales_prior_year,
        march.sales_prior_year_full,
        march.sales_target,
    ) == (250, 750, 300)
    assert (march.yoy_arrow, march.kpi_color, march.mom_arrow) == ("▼", "Red", "▲")
    assert (march.yoy_title, march.mom_title) == (
        "2026 VS 2025",
        "March 2026 VS February 2026",
    )
    assert (march.raw_material_cost, march.variable_expenses) == (100, 9)
    assert (march.purchase_to_use_ratio, march.material_turnover) == (
        66 / 15,
        15 / 58.5,
    )
    assert (march.sales_yoy_change, march.sales_mom_change) == (-220, 30)
    assert (march.yoy_color, march.mom_color) == ("Red", "Green")


# Dashboard name -> (row filter, columns to compare, expected rows).
MARCH_PREDICATE = "period_key = '2026-03'"
EXPECTED_RESULTS = {
    "daily_sales_mtd": (
        "date >= '2026-03-01'",
        "revenue_mtd revenue",
        [(10, None), (10, 10), (30, 20)],
    ),
    "date_drilldown": (
        "period_key = '2025-Q1'",
        "revenue gross_margin average_ticket",
        [(350, 332, 175)],
    ),
    "sales_by_type": (
        "year = 2026",
        "month sale_type revenue share",
        [(1, "Cash", 300, 1), (3, "Cash", 30, 1)],
    ),
    "measures_by_user": (
        "year = 2026",
        "user_name revenue units_produced expenses purchase_value",
        [(None, None, None, 15, 120), ("Ann", 330, 25, None, 120)],
    ),
    "expense_kpis": (
        MARCH_PREDICATE,
        "fixed_expenses variable_expenses expense_to_sales_ratio",
        [(6, 9, 0.5)],
    ),
    "production_kpis": (
        "period_key = 'all'",
        "units_produced orders_completed margin_ratio",
        [(25, 1, 0.75)],
    ),
    "inventory_kpis": (
        MARCH_PREDICATE,
        "material_in purchase_value days_of_inventory turnover",
        [(66, 120, 102, 15 / 58.5)],
    ),
    "inventory_by_month": (
        "true",
        "month_name material_in material_out",
        [("March", 66, 15)],
    ),
    "inventory_by_movement_type": (
        "movement_type != 'adjustment'",
        "movement_type movements type_value purchase_value share",
        [("in", 2, 120, 120, 1), ("out", 1, None, 120, None)],
    ),
    "yoy_scorecard": (
        "year = 2026",
        "prior_same_period prior_full_year target change",
        [(350, 750, 420, -20)],
    ),
    "yoy_product_scorecard": (
        f"year = 2026 AND product_id = {TABLE}",
        "month revenue ratio",
        [(3, None, -1)],
    ),
    "mom_customer_scorecard": (
        "year = 2026 AND month = 1",
        "customer_id revenue prior_month change color",
        [(1, 300, None, 300, "Green"), (2, None, 400, -400, "Red")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_dashboard_matches_expected_results(spark, star, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    assert (
        rows(getattr(dashboards, name)(spark, star).where(condition), *columns.split())
        == expected
    )


def test_dimension_filter_applies_only_to_related_facts(star):
    measures = ["total_sales", "units_produced", "material_in", "total_expenses"]
    assert rows(summarize(star, measures, where={"customer_name": ["Cy"]})) == [
        (420, 25, 66, 15)
    ]
    assert rows(summarize(star, measures, where={"supplier_name": ["Sawmill"]})) == [
        (1080, 25, 60, 15)
    ]
    assert rows(
        summarize(star, measures, where={"user_name": ["Ann"], "year": None})
    ) == [(1080, 25, 66, None)]


def test_fixed_filter_measures_override_filters_and_grouping_on_same_attribute(star):
    by_kind_df = summarize(
        star,
        ["total_expenses", "fixed_expenses"],
        ["expense_kind"],
        {"expense_kind": ["variable"]},
    )
    assert rows(by_kind_df) == [("variable", 9, 6)]
    assert rows(summarize(star, ["fixed_expenses"], ["category"])) == [
        ("Freight", None),
        ("Rent", 6),
    ]
    assert rows(
        summarize(
            star, ["movement_count", "material_in"], where={"movement_type": ["out"]}
        )
    ) == [(1, 66)]


def test_distinct_counts_are_recomputed_for_subtotals(star):
    sale_counts_df = summarize(star, ["sale_count"], ["product_name"], subtotals=[[]])
    assert rows(sale_counts_df) == [(0, "Chair", 6), (0, "Table", 1), (1, None, 6)]
    assert rows(summarize(star, ["sale_count"], where={"product_name": ["Table"]})) == [
        (1,)
    ]
    order_counts_df = summarize(star, ["orders_completed"], ["month"], subtotals=[[]])
    assert rows(order_counts_df) == [(0, 1, 1), (0, 3, 1), (1, None, 1)]


def test_prior_month_does_not_skip_empty_months_and_crosses_year_boundary(star):
    monthly_df = summarize(
        star, ["sales_prior_month", "sales_mom_ratio"], ["month"], {"year": [2026]}
    )
    assert rows(monthly_df) == [(1, 400, -0.25), (3, None, 0)]


def test_time_shifted_measures_drop_only_date_filters(star):
    assert rows(summarize(star, ["sales_prior_year"], where={"year": [2026]})) == [
        (350,)
    ]
    assert rows(
        summarize(
            star,
            ["sales_prior_year"],
            where=MARCH_2026_FILTERS | {"product_name": ["Table"]},
        )
    ) == [(50,)]
    assert rows(
        summarize(star, ["sales_prior_year"], where={"date": [date(2026, 3, 5)]})
    ) == [(250,)]


def test_includes_products_with_only_prior_year_sales(star):
    products_df = summarize(
        star, ["total_sales", "sales_yoy_ratio"], ["product_name"], MARCH_2026_FILTERS
    )
    assert rows(products_df) == [("Chair", 30, -0.85), ("Table", None, -1)]


def test_full_prior_year_is_restricted_only_when_grouped_by_month(star):
    measures = ["total_sales", "sales_prior_year_full"]
    monthly_df = summarize(
        star, measures, ["month"], MARCH_2026_FILTERS, subtotals=[[]]
    )
    assert rows(monthly_df) == [(0, 3, 30, 250), (1, None, 30, 750)]
    assert rows(summarize(star, measures)) == [(1080, None)]


def test_month_to_date_includes_filtered_out_days(star):
    assert rows(
        summarize(
            star,
            ["total_sales", "sales_mtd"],
            ["day"],
            MARCH_2026_FILTERS | {"day": [30]},
        )
    ) == [(30, 20, 30)]


def test_axes_ignore_month_filters_and_keep_empty_points(spark, star):
    monthly_df = dashboards.yoy_month_series(spark, star, MARCH_2026_FILTERS)
    assert rows(monthly_df, "month", "revenue", "prior_year") == [
        (1, 300, 100),
        (3, 30, 250),
        (12, None, 400),
    ]
    daily_rows = rows(
        dashboards.mom_day_series(spark, star, {"year": [2026], "month": [1]}),
        "day",
        "revenue",
        "prior_month",
    )
    assert (len(daily_rows), daily_rows[9], daily_rows[30]) == (
        31,
        (10, 300, None),
        (31, None, 400),
    )


def test_multi_year_anchor_month_may_have_no_data(spark, star):
    changes = rows(
        dashboards.latest_month_change(spark, star),
        "period_key",
        "anchor_year",
        "anchor_month",
    )
    assert changes == [("2025", 2025, 12), ("2026", 2026, 3), ("all", 2026, 12)]


def test_slicers_cross_filter_each_other(spark, star):
    slicer_df = dashboards.slicer_values(
        spark, star, {"year": [2026], "month_name": ["December"]}
    )
    assert rows(slicer_df, "value") == [("2025",), ("January",), ("March",)]


def test_year_and_month_selections_are_optional(spark, star):
    def get_revenue(**selection):
        return rows(
            dashboards.product_sales_for_selection(spark, star, **selection),
            "product_name",
            "revenue",
        )

    assert get_revenue(years=None, months=["March"]) == [("Chair", 230), ("Table", 50)]
    assert get_revenue(years=[2026], months=None) == [("Chair", 330)]
    assert get_revenue(years=2026, months="March") == [("Chair", 30)]
    assert get_revenue(years=[], months=None) == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (dict(measures=["profit"]), "Unknown measures"),
        (
            dict(measures=["total_sales"], where={"colour": ["red"]}),
            "Unknown attributes to filter",
        ),
        (
            dict(measures=["total_sales"], by=["year"], subtotals=[["month"]]),
            "subtotals",
        ),
        (dict(measures=["material_in"], by=["user_id"]), "None of the measures"),
        (dict(measures=["sales_on_day_axis"], by=["year"]), "axis_day"),
        (
            dict(measures=["products_below_reorder"], by=["customer_type"]),
            "all of its facts",
        ),
    ],
)
def test_invalid_queries_raise_value_error(star, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        summarize(star, **arguments)


def test_kpi_arrow_reflects_year_over_year_change(star):
    arrows_df = summarize(star, ["kpi_arrow"], ["month"], {"year": [2026]})
    assert rows(arrows_df) == [(1, "▲"), (3, "▼")]


def test_pivot_includes_row_and_column_totals(spark, star):
    assert rows(dashboards.sales_pivot(spark, star, years=[2025, 2026])) == [
        (0, "Total", 750, 330, 1080),
        (1, "January", 100, 300, 400),
        (3, "March", 250, 30, 280),
        (12, "December", 400, None, 400),
    ]


def test_sorts_customers_by_name_descending_and_materials_by_purchase_value(
    spark, star
):
    customers = dashboards.customer_sales(spark, star).collect()
    assert [(row.customer_name, row.revenue, row.units) for row in customers] == [
        ("Cy", 420, 2),
        ("Bo", 660, 5),
    ]
    materials = dashboards.inventory_by_material(spark, star).collect()
    assert [(row.name, *row[-3:]) for row in materials] == [
        ("Oak", 60, 15, 120),
        ("Glue", 6, None, None),
    ]
