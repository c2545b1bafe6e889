"""Apply manually keyed load entries to the operational store. Each entry is processed once and its outcome logged."""

from tallywright.loads.cleaning import remap_order_numbers, repair_customer_text
from tallywright.loads.corrections import cancel_sales_cascade, merge_line_corrections
from tallywright.loads.customers import load_customers
from tallywright.loads.expenses import load_expenses
from tallywright.loads.purchases import load_purchases
from tallywright.loads.sales import load_sale_documents

__all__ = [
    "cancel_sales_cascade",
    "load_customers",
    "load_expenses",
    "load_purchases",
    "load_sale_documents",
    "merge_line_corrections",
    "remap_order_numbers",
    "repair_customer_text",
]
