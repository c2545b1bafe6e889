"""Datasets for the dashboard pages.

Each job takes a ``source``, either a directory of operational tables or a ``Star`` such as the stored marts,
and optional ``where`` filters, such as ``{"year": [2026], "customer_type": ["Retail"]}``.
"""

from tallywright.dashboards.comparisons import (
    latest_month_change,
    mom_customer_scorecard,
    mom_day_series,
    sales_vs_goal,
    yoy_month_series,
    yoy_product_scorecard,
    yoy_scorecard,
)
from tallywright.dashboards.expenses import expense_kpis, expenses_by_kind
from tallywright.dashboards.inventory import (
    inventory_by_material,
    inventory_by_month,
    inventory_by_movement_type,
    inventory_kpis,
    materials_below_minimum,
)
from tallywright.dashboards.production import (
    production_by_product,
    production_kpis,
    products_below_reorder,
    stock_to_reorder_ratio,
)
from tallywright.dashboards.sales import (
    customer_drilldown,
    customer_sales,
    daily_sales_mtd,
    date_drilldown,
    executive_kpis,
    measures_by_user,
    product_sales_for_selection,
    sales_by_type,
    sales_pivot,
)
from tallywright.dashboards.slicers import dense_calendar, slicer_values

__all__ = [
    "customer_drilldown",
    "customer_sales",
    "daily_sales_mtd",
    "date_drilldown",
    "dense_calendar",
    "executive_kpis",
    "expense_kpis",
    "expenses_by_kind",
    "inventory_by_material",
    "inventory_by_month",
    "inventory_by_movement_type",
    "inventory_kpis",
    "latest_month_change",
    "materials_below_minimum",
    "measures_by_user",
    "mom_customer_scorecard",
    "mom_day_series",
    "product_sales_for_selection",
    "production_by_product",
    "production_kpis",
    "products_below_reorder",
    "sales_by_type",
    "sales_pivot",
    "sales_vs_goal",
    "slicer_values",
    "stock_to_reorder_ratio",
    "yoy_month_series",
    "yoy_product_scorecard",
    "yoy_scorecard",
]
