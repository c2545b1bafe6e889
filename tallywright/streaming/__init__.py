"""Structured Streaming jobs that maintain balances incrementally.

Each job ingests the files that have arrived since its last run with the same ``store_dir``, at most ``files_per_batch``
per micro-batch, and returns its stored table. If ``every`` is set, it keeps running at that trigger interval instead.
"""

from tallywright.streaming.cash import stream_cash_totals, stream_receivable_balances
from tallywright.streaming.customers import stream_customer_sync
from tallywright.streaming.sales import stream_sales_margin
from tallywright.streaming.stock import stream_material_stock, stream_product_stock

__all__ = [
    "stream_cash_totals",
    "stream_customer_sync",
    "stream_material_stock",
    "stream_product_stock",
    "stream_receivable_balances",
    "stream_sales_margin",
]
