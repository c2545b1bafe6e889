"""Default business rules and reporting dates for jobs."""

from datetime import date, datetime, timezone
from decimal import Decimal

CASH_SALE_TYPE = "Cash"
CREDIT_SALE_TYPE = "Credit"
CREDIT_TERMS_DAYS = 30
TILL_FLOAT = Decimal("2000.00")
REORDER_POINT = 5

# Dashboards use the same reorder level for all products and treat every period as 30 days.
DASHBOARD_REORDER_LEVEL = 10
DAYS_PER_PERIOD = 30
TARGET_GROWTH = Decimal("1.20")

REPORTING_DATE = date(2026, 5, 31)
RUN_TIME = datetime(2026, 6, 30, tzinfo=timezone.utc)
