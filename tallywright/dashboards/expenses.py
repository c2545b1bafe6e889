"""Datasets for the expense page. Expenses are reported by transaction date, not by accounting period."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.dashboards.layouts import REVENUE, aggregate_by_period
from tallywright.operators.shares import with_share
from tallywright.semantic import Filters, summarize
from tallywright.warehouse.star import StarSource, open_star_schema

EXPENSES = "total_expenses as expenses"


def expense_kpis(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return total, fixed and variable expenses and the expense-to-sales ratio: overall, per year and per month."""
    measures = [
        EXPENSES,
        "fixed_expenses",
        "variable_expenses",
        REVENUE,
        "expense_to_sales_ratio",
    ]
    return aggregate_by_period(open_star_schema(spark, source), measures, where)


def expenses_by_kind(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Break down monthly expenses into fixed and variable. Unknown categories are grouped under null."""
    expenses = summarize(
        open_star_schema(spark, source),
        [EXPENSES],
        ["year", "month", "expense_kind"],
        where,
    )
    return with_share(expenses, "expenses", within=["year", "month"])
