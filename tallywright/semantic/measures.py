"""Definitions of all report measures.

A measure over no rows is null. Ratios are fractions and default to 0 when the denominator is 0 or null.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    month,
    nullifzero,
    when,
    year,
    zeroifnull,
)

from tallywright.defaults import DASHBOARD_REORDER_LEVEL, DAYS_PER_PERIOD, TARGET_GROWTH
from tallywright.functions.dates import month_name
from tallywright.functions.money import difference, to_money, ratio
from tallywright.semantic import periods
from tallywright.warehouse.dimensions import DATE_ATTRIBUTES


@dataclass(frozen=True)
class Total:
    """An aggregate of the SQL expression ``value`` over the rows of one mart.

    ``only`` fixes an attribute to one value, and ``ignores`` lists attributes to disregard; both override the
    report's filters and grouping. ``period`` applies a time shift, and ``axis`` maps that period to a chart axis.
    """

    mart: str
    value: str
    how: Literal["sum", "max", "distinct"] = "sum"
    only: tuple[str, str] | None = None
    ignores: frozenset[str] = frozenset()
    period: periods.Period = periods.current
    axis: str | None = None


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures. It is evaluated per cell, so it is also correct for subtotals."""

    compute: Callable[..., Column]
    inputs: tuple[str, ...]


@dataclass(frozen=True)
class MemberSum:
    """The sum of ``compute`` over the members of a dimension that have facts in the cell.

    ``member`` starts with the dimension key; ``compute`` may reference the remaining attributes by name.
    """

    member: tuple[str, ...]
    compute: Callable[..., Column]
    inputs: tuple[str, ...]


Measure = Total | Formula | MemberSum

# Dimensions across which the same ID can repeat. Distinct counts are additive across all other dimensions.
NON_ADDITIVE_DIMENSIONS = {
    "sale_id": {"dim_product"},
    "order_id": {"dim_date", "dim_product", "dim_destination"},
}


def _formula(compute: Callable[..., Column], *inputs: str) -> Formula:
    return Formula(compute, inputs)


def _sales_total(period: periods.Period, axis: str | None = None) -> Total:
    return Total("fact_sales", "subtotal", period=period, axis=axis)


def _absolute_change(now: Column, before: Column) -> Column:
    return to_money(difference(now, before))


def _growth_rate(now: Column, before: Column) -> Column:
    return ratio(difference(now, before), before)


def _days_of_inventory(received: Column, used: Column) -> Column:
    return ratio(difference(received, used), used.cast("double") / DAYS_PER_PERIOD)


def _turnover(received: Column, used: Column) -> Column:
    return ratio(used, (zeroifnull(received) + difference(received, used)) / 2)


def _below_limit_delta(net: Column, limit: Column) -> Column:
    """Return the change from the no-activity baseline: 1 if newly below the limit, -1 if no longer below, else 0."""
    return (net < limit).cast("int") - (limit > 0).cast("int")


def _count_members_below(when_idle: Column, through_activity: Column) -> Column:
    return nullifzero(zeroifnull(when_idle) + zeroifnull(through_activity))


def _trend_arrow(growth: Column) -> Column:
    return when(growth >= 0, "▲").otherwise("▼")


def _trend_color(growth: Column) -> Column:
    return when(growth >= 0, "Green").otherwise("Red")


def _comparison_label(
    label_fn: Callable[[Column], Column], months_back: int
) -> Callable[[Column], Column]:
    return lambda day: concat(
        label_fn(day), lit(" VS "), label_fn(add_months(day, -months_back))
    )


def _year_label(day: Column) -> Column:
    return year(day).cast("string")


def _month_label(day: Column) -> Column:
    return concat(month_name(month(day)), lit(" "), _year_label(day))


SALES_MEASURES = {
    "total_sales": Total("fact_sales", "subtotal"),
    "units_sold": Total("fact_sales", "quantity"),
    "cost_of_sales": Total("fact_sales", "total_cost"),
    "sale_count": Total("fact_sales", "sale_id", "distinct"),
    "last_sale_date": Total("fact_sales", "date", "max"),
    "gross_margin": _formula(_absolute_change, "total_sales", "cost_of_sales"),
    "margin_ratio": _formula(ratio, "gross_margin", "total_sales"),
    "average_ticket": _formula(ratio, "total_sales", "sale_count"),
}

PRODUCTION_MEASURES = {
    "units_produced": Total("fact_production", "quantity"),
    "orders_completed": Total("fact_production", "order_id", "distinct"),
    "production_cost": Total("fact_production", "total_cost"),
    "raw_material_cost": Total("fact_production", "material_cost"),
    "actual_unit_cost": _formula(ratio, "production_cost", "units_produced"),
    "product_count": Total("dim_product", "1"),
    "retail_price_sum": Total("dim_product", "retail_price"),
    "mean_retail_price": _formula(ratio, "retail_price_sum", "product_count"),
    "production_margin_ratio": _formula(
        lambda price, cost: ratio(price - cost, price),
        "mean_retail_price",
        "actual_unit_cost",
    ),
}

INVENTORY_MEASURES = {
    "movement_count": Total("fact_inventory", "1"),
    "movement_value": Total("fact_inventory", "total_value"),
    "material_in": Total("fact_inventory", "quantity", only=("movement_type", "in")),
    "material_out": Total("fact_inventory", "quantity", only=("movement_type", "out")),
    "purchase_value": Total(
        "fact_inventory", "total_value", only=("movement_type", "in")
    ),
    "material_net": Total(
        "fact_inventory", "IF(movement_type = 'in', quantity, -quantity)"
    ),
    "purchase_to_use_ratio": _formula(ratio, "material_in", "material_out"),
    "days_of_inventory": _formula(_days_of_inventory, "material_in", "material_out"),
    "material_turnover": _formula(_turnover, "material_in", "material_out"),
    "units_sold_all_time": Total(
        "fact_sales", "quantity", ignores=frozenset(DATE_ATTRIBUTES)
    ),
    "stock_to_reorder_ratio": _formula(
        lambda produced, sold: difference(produced, sold) / DASHBOARD_REORDER_LEVEL,
        "units_produced",
        "units_sold_all_time",
    ),
}

# Members with no activity must be counted too. To avoid cross joining members with periods, compute a baseline
# count once assuming no activity, then adjust it in each cell for the members that had activity there.
SHORTAGE_MEASURES = {
    "materials_below_when_idle": Total("dim_material", "IF(min_stock > 0, 1, 0)"),
    "materials_below_through_activity": MemberSum(
        ("material_id", "min_stock"),
        lambda net: _below_limit_delta(net, zeroifnull("min_stock")),
        ("material_net",),
    ),
    "materials_below_minimum": _formula(
        _count_members_below,
        "materials_below_when_idle",
        "materials_below_through_activity",
    ),
    "products_below_when_idle": Total(
        "dim_product", f"IF({DASHBOARD_REORDER_LEVEL} > 0, 1, 0)"
    ),
    "products_below_through_activity": MemberSum(
        ("product_id",),
        lambda produced, sold: _below_limit_delta(
            difference(produced, sold), lit(DASHBOARD_REORDER_LEVEL)
        ),
        ("units_produced", "units_sold"),
    ),
    "products_below_reorder": _formula(
        _count_members_below,
        "products_below_when_idle",
        "products_below_through_activity",
    ),
}

EXPENSE_MEASURES = {
    "total_expenses": Total("fact_expenses", "amount"),
    "fixed_expenses": Total("fact_expenses", "amount", only=("expense_kind", "fixed")),
    "variable_expenses": Total(
        "fact_expenses", "amount", only=("expense_kind", "variable")
    ),
    "expense_to_sales_ratio": _formula(ratio, "total_expenses", "total_sales"),
}

COMPARISON_MEASURES = {
    "sales_mtd": _sales_total(periods.month_to_date),
    "sales_prior_year": _sales_total(periods.prior_year),
    "sales_prior_year_full": _sales_total(periods.prior_year_in_full),
    "sales_prior_month": _sales_total(periods.prior_month),
    "sales_target": _formula(
        lambda before: (before * TARGET_GROWTH).cast("decimal(18,4)"),
        "sales_prior_year",
    ),
    "sales_yoy_change": _formula(_absolute_change, "total_sales", "sales_prior_year"),
    "sales_mom_change": _formula(_absolute_change, "total_sales", "sales_prior_month"),
    "sales_yoy_ratio": _formula(_growth_rate, "total_sales", "sales_prior_year"),
    "sales_mom_ratio": _formula(_growth_rate, "total_sales", "sales_prior_month"),
    "sales_on_month_axis": _sales_total(periods.selected_year, "axis_month"),
    "prior_year_on_month_axis": _sales_total(
        periods.year_before_selected, "axis_month"
    ),
    "sales_on_day_axis": _sales_total(periods.selected_month, "axis_day"),
    "prior_month_on_day_axis": _sales_total(periods.month_before_selected, "axis_day"),
    "anchor_year": Total("dim_date", "year", "max"),
    "anchor_month": Total("dim_date", "month", "max"),
    "sales_latest_month": _sales_total(periods.latest_month),
    "sales_before_latest_month": _sales_total(periods.month_before_latest),
    "sales_latest_mom": _formula(
        _growth_rate, "sales_latest_month", "sales_before_latest_month"
    ),
    "expenses_latest_month": Total(
        "fact_expenses", "amount", period=periods.latest_month
    ),
    "expenses_before_latest_month": Total(
        "fact_expenses", "amount", period=periods.month_before_latest
    ),
    "expenses_latest_mom": _formula(
        _growth_rate, "expenses_latest_month", "expenses_before_latest_month"
    ),
}

INDICATOR_MEASURES = {
    "yoy_arrow": _formula(_trend_arrow, "sales_yoy_ratio"),
    "yoy_color": _formula(_trend_color, "sales_yoy_ratio"),
    "mom_arrow": _formula(_trend_arrow, "sales_mom_ratio"),
    "mom_color": _formula(_trend_color, "sales_mom_ratio"),
    "kpi_arrow": _formula(_trend_arrow, "sales_yoy_ratio"),
    "kpi_color": _formula(_trend_color, "sales_yoy_ratio"),
    "yoy_title": _formula(_comparison_label(_year_label, 12), "last_sale_date"),
    "mom_title": _formula(_comparison_label(_month_label, 1), "last_sale_date"),
}

MEASURES: dict[str, Measure] = (
    SALES_MEASURES
    | PRODUCTION_MEASURES
    | INVENTORY_MEASURES
    | SHORTAGE_MEASURES
    | EXPENSE_MEASURES
    | COMPARISON_MEASURES
    | INDICATOR_MEASURES
)
