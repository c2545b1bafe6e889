"""Sketch-based approximate aggregations and lightweight predictive models."""

from tallywright.estimates.credit_risk import late_payment_risk
from tallywright.estimates.demand import seasonal_demand_forecast
from tallywright.estimates.tickets import approx_average_ticket, approx_ticket_quantiles

__all__ = [
    "approx_average_ticket",
    "approx_ticket_quantiles",
    "late_payment_risk",
    "seasonal_demand_forecast",
]
