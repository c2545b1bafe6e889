"""Day-to-day reports that read directly from the operational tables."""

from tallywright.reports.production import production_order_variance
from tallywright.reports.receivables import receivables_aging, receivables_month_end
from tallywright.reports.sales import (
    monthly_summary,
    sales_by_product,
    sales_detail_report,
)
from tallywright.reports.stock import (
    batch_profitability,
    material_ledger,
    material_stock_alerts,
    product_stock_alerts,
)
from tallywright.reports.valuation import material_stock_valuation

__all__ = [
    "batch_profitability",
    "material_ledger",
    "material_stock_alerts",
    "material_stock_valuation",
    "monthly_summary",
    "product_stock_alerts",
    "production_order_variance",
    "receivables_aging",
    "receivables_month_end",
    "sales_by_product",
    "sales_detail_report",
]
