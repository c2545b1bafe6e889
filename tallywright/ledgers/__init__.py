"""Balances derived from events: stock, sale totals, receivables and cash."""

from tallywright.ledgers.cash import carry_cash_forward, close_cash_sessions
from tallywright.ledgers.consumption import expand_consumption, post_consumption
from tallywright.ledgers.receipts import allocate_receipts
from tallywright.ledgers.receivables import (
    apply_payments,
    customer_balances,
    open_receivables,
)
from tallywright.ledgers.returns import match_returns
from tallywright.ledgers.sale_totals import recompute_sale_totals
from tallywright.ledgers.stock_jobs import (
    stock_after_production,
    stock_after_returns,
    stock_after_sale_changes,
)

__all__ = [
    "allocate_receipts",
    "apply_payments",
    "carry_cash_forward",
    "close_cash_sessions",
    "customer_balances",
    "expand_consumption",
    "match_returns",
    "open_receivables",
    "post_consumption",
    "recompute_sale_totals",
    "stock_after_production",
    "stock_after_returns",
    "stock_after_sale_changes",
]
