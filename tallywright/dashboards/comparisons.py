"""Datasets for the pages that compare revenue with prior periods and targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywright.dashboards.layouts import REVENUE
from tallywright.functions.dates import month_name, period_key
from tallywright.semantic import Filters, summarize
from tallywright.semantic.calendar import (
    build_day_axis,
    get_visible_dates,
    build_month_axis,
)
from tallywright.warehouse.star import StarSource, open_star_schema

PRIOR_YEAR = "sales_prior_year as prior_year"
PRIOR_MONTH = "sales_prior_month as prior_month"
TARGET = "sales_target as target"
YOY_TREND = [
    "sales_yoy_change as change",
    "sales_yoy_ratio as ratio",
    "yoy_arrow as arrow",
    "yoy_color as color",
]
MOM_TREND = [
    "sales_mom_change as change",
    "sales_mom_ratio as ratio",
    "mom_arrow as arrow",
    "mom_color as color",
]


def sales_vs_goal(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Compare each calendar month's revenue with the prior month, the same month last year and its target."""
    star = open_star_schema(spark, source)
    growth_measures = ["sales_yoy_ratio as yoy_ratio", "sales_mom_ratio as mom_ratio"]
    measures = [
        REVENUE,
        PRIOR_YEAR,
        PRIOR_MONTH,
        TARGET,
        *growth_measures,
        "yoy_title",
        "mom_title",
    ]
    return summarize(
        star, measures, ["year", "month"], where, always=get_visible_dates(star, where)
    )


def yoy_scorecard(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Compare each year's revenue with the same months of the prior year, so partial years are comparable."""
    star = open_star_schema(spark, source)
    prior_measures = [
        "sales_prior_year as prior_same_period",
        "sales_prior_year_full as prior_full_year",
    ]
    measures = [REVENUE, *prior_measures, TARGET, *YOY_TREND]
    return summarize(
        star, measures, ["year"], where, always=get_visible_dates(star, where)
    )


def yoy_product_scorecard(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Compare monthly revenue per product year over year, including products that stopped selling."""
    group_cols = ["product_id", "year", "month", "product_name"]
    return summarize(
        open_star_schema(spark, source),
        [REVENUE, PRIOR_YEAR, *YOY_TREND],
        group_cols,
        where,
    )


def mom_customer_scorecard(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Compare revenue per customer month over month, including customers who stopped buying."""
    measures = [REVENUE, PRIOR_MONTH, *MOM_TREND]
    summary = summarize(
        open_star_schema(spark, source), measures, ["buyer_id", "year", "month"], where
    )
    return summary.withColumnRenamed("buyer_id", "customer_id")


def yoy_month_series(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return current and prior-year revenue on a shared month axis, including months without sales."""
    star = open_star_schema(spark, source)
    measures = [
        "sales_on_month_axis as revenue",
        "prior_year_on_month_axis as prior_year",
    ]
    series = summarize(
        star,
        measures,
        ["year", "axis_month"],
        where,
        always=build_month_axis(star, where),
    )
    month = col("axis_month")
    return series.select(
        "year",
        month.alias("month"),
        month_name(month).alias("month_name"),
        *series.columns[2:]
    )


def mom_day_series(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return current and prior-month daily revenue for days 1 to 31, with null where a day does not exist."""
    star = open_star_schema(spark, source)
    measures = [
        "sales_on_day_axis as revenue",
        "prior_month_on_day_axis as prior_month",
    ]
    group_cols = ["year", "month", "axis_day"]
    series = summarize(
        star, measures, group_cols, where, always=build_day_axis(star, where)
    )
    return series.withColumnRenamed("axis_day", "day")


def latest_month_change(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return the latest month's month-over-month change in revenue and expenses, overall and per year.

    The latest month combines the maximum year with the maximum month number. Across all years this can be a
    future month; see ``sales_vs_goal`` for the change in every actual month.
    """
    measures = [
        "anchor_year",
        "anchor_month",
        "sales_latest_mom as revenue_change",
        "expenses_latest_mom as expense_change",
    ]
    summary = summarize(
        open_star_schema(spark, source), measures, ["year"], where, subtotals=[[]]
    )
    return summary.withColumn("month", lit(None)).select(
        period_key(), *summary.columns[2:]
    )
