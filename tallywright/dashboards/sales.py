"""Datasets for the executive and sales pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, expr, when, zeroifnull

from tallywright.arguments import as_list
from tallywright.dashboards.layouts import REVENUE, aggregate_by_period
from tallywright.functions.dates import month_name
from tallywright.operators.shares import with_share
from tallywright.semantic import Filters, summarize
from tallywright.semantic.calendar import get_visible_dates
from tallywright.warehouse.star import StarSource, open_star_schema

USER_MEASURES = (
    REVENUE,
    "units_produced",
    "total_expenses as expenses",
    "purchase_value",
)


def executive_kpis(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return the top-level sales, production and expense KPIs: overall, per year and per month."""
    measures = [
        "total_sales as revenue",
        "units_sold as units",
        "cost_of_sales",
        "gross_margin",
        "margin_ratio",
        "average_ticket",
        "production_cost",
        "total_expenses as expenses",
    ]
    return aggregate_by_period(open_star_schema(spark, source), measures, where)


def product_sales_for_selection(
    spark: SparkSession,
    source: StarSource,
    where: Filters | None = None,
    years: Sequence[int] | None = (2026,),
    months: Sequence[str] | None = ("April",),
) -> DataFrame:
    """Return revenue and share per product for the given years and month names. None disables either filter."""
    filters = {"year": years, "month_name": months, **(where or {})}
    revenue = summarize(
        open_star_schema(spark, source),
        [REVENUE],
        ["product_id", "product_name"],
        filters,
    )
    return with_share(revenue, "revenue")


def sales_by_type(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Break down monthly revenue into cash and credit sales. Unknown types are grouped under null."""
    revenue = summarize(
        open_star_schema(spark, source),
        [REVENUE],
        ["year", "month", "sale_type"],
        where,
    )
    return with_share(revenue, "revenue", within=["year", "month"])


def daily_sales_mtd(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return daily and month-to-date revenue for every date in the calendar."""
    star = open_star_schema(spark, source)
    measures = [REVENUE, "sales_mtd as revenue_mtd"]
    return summarize(
        star, measures, ["date"], where, always=get_visible_dates(star, where)
    )


def customer_sales(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return revenue, units and margin per customer name and type, sorted by name descending."""
    measures = [REVENUE, "units_sold as units", "margin_ratio"]
    summary = summarize(
        open_star_schema(spark, source),
        measures,
        ["customer_name", "customer_type"],
        where,
    )
    return summary.orderBy(collate("customer_name", "UNICODE").desc(), "customer_type")


def customer_drilldown(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return sales measures overall (depth 0), per customer type (1) and per type and customer name (2)."""
    group_cols = ["customer_type", "customer_name"]
    measures = [REVENUE, "units_sold as units", "margin_ratio", "average_ticket"]
    summary = summarize(
        open_star_schema(spark, source),
        measures,
        group_cols,
        where,
        subtotals=[group_cols[:1], []],
    )
    return summary.selectExpr("2 - level AS depth", "* EXCEPT (level)")


def date_drilldown(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return sales measures overall and per year, quarter, month and day."""
    keys = ["year", "quarter", "month", "day"]
    measures = [
        REVENUE,
        "units_sold as units",
        "gross_margin",
        "sale_count",
        "margin_ratio",
        "average_ticket",
    ]
    summary = summarize(
        open_star_schema(spark, source),
        measures,
        keys,
        where,
        subtotals=[keys[:3], keys[:2], keys[:1], []],
    )
    return summary.selectExpr(
        """CASE level WHEN 0 THEN format_string('%04d-%02d-%02d', year, month, day)
                      WHEN 1 THEN format_string('%04d-%02d', year, month)
                      WHEN 2 THEN format_string('%04d-Q%d', year, quarter)
                      WHEN 3 THEN format_string('%04d', year)
                      ELSE 'all' END AS period_key""",
        "array('day', 'month', 'quarter', 'year', 'all')[level] AS grain",
        "* EXCEPT (level, year, quarter, month, day)",
    )


def sales_pivot(
    spark: SparkSession,
    source: StarSource,
    where: Filters | None = None,
    years: Sequence[int] = (2024, 2025, 2026),
) -> DataFrame:
    """Pivot revenue with months as rows and ``years`` as columns.

    Month 0 is the total row, and ``revenue_total`` covers all years, including those not in ``years``.
    """
    subtotals = [["month"], ["year"], []]
    summary = summarize(
        open_star_schema(spark, source), [REVENUE], ["month", "year"], where, subtotals
    )
    pivoted = summary.groupBy(zeroifnull("month").alias("month")).agg(
        *[
            expr(f"max(revenue) FILTER (WHERE year = {year:d}) AS revenue_{year}")
            for year in as_list(years)
        ],
        expr("max(revenue) FILTER (WHERE year IS NULL) AS revenue_total"),
    )
    label = when(expr("month > 0"), month_name("month")).otherwise("Total")
    return pivoted.select("month", label.alias("month_name"), *pivoted.columns[1:])


def measures_by_user(
    spark: SparkSession,
    source: StarSource,
    where: Filters | None = None,
    measures: Sequence[str] = USER_MEASURES,
    by: Sequence[str] = ("user_id", "year", "user_name"),
) -> DataFrame:
    """Aggregate sales, production and spending per user and year, or any other measures and attributes.

    Unknown users are grouped under null. Inventory has no relationship to users, so every user's row shows
    the total purchases for that year.
    """
    return summarize(open_star_schema(spark, source), measures, by, where)
