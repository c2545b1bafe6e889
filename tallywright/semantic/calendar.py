"""Calendars and chart axes that let reports include periods with no fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr, month

from tallywright.functions.dates import month_name
from tallywright.operators.joins import union_all
from tallywright.semantic.model import Filters, apply_filters
from tallywright.warehouse.star import Star

MAX_DAYS_IN_MONTH = 31


def get_visible_dates(star: Star, where: Filters | None = None) -> DataFrame:
    """Return the date dimension rows that match the date filters."""
    return apply_filters(star, "dim_date", star.mart("dim_date"), where)


def build_full_calendar(star: Star) -> DataFrame:
    """Build a daily calendar covering every full year from the earliest to the latest year with facts."""
    years = star.mart("dim_date").selectExpr("sequence(min(year), max(year)) AS years")
    days = years.selectExpr("explode(years) AS year").selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date"
    )
    return days.select(
        "date",
        expr("year(date) AS year"),
        expr("month(date) AS month"),
        month_name(month("date")).alias("month_name"),
        expr("quarter(date) AS quarter"),
        expr("concat('Qtr ', quarter(date)) AS quarter_label"),
        expr("day(date) AS day"),
    )


def month_axis(star: Star) -> DataFrame:
    """Return the distinct months that have facts in any year."""
    return star.mart("dim_date").select("month", "month_name").distinct()


def day_axis(spark: SparkSession) -> DataFrame:
    """Return the day-of-month numbers 1 to 31."""
    return spark.range(1, MAX_DAYS_IN_MONTH + 1, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS day"
    )


def build_month_axis(star: Star, where: Filters | None = None) -> DataFrame:
    """Pair the ``year`` of each date that matches the filters with every ``axis_month``."""
    months = star.mart("dim_date").agg(collect_set("month")).scalar()
    return get_visible_dates(star, where).select(
        "year", explode(months).alias("axis_month")
    )


def build_day_axis(star: Star, where: Filters | None = None) -> DataFrame:
    """Pair the ``year`` and ``month`` of each date that matches the filters with every ``axis_day``."""
    axis_day_expr = f"explode(sequence(1, {MAX_DAYS_IN_MONTH})) AS axis_day"
    return get_visible_dates(star, where).selectExpr("year", "month", axis_day_expr)


def get_selectable_periods(star: Star, where: Filters | None = None) -> DataFrame:
    """Return the year and month name filter options, applying all filters except each attribute's own."""

    def get_options(attribute: str, sort_column: str) -> DataFrame:
        dates = get_visible_dates(star, {**(where or {}), attribute: None})
        return dates.selectExpr(
            f"'{attribute}' AS attribute",
            f"CAST({attribute} AS STRING) AS value",
            f"{sort_column} AS position",
        )

    return union_all(
        [get_options("year", "year"), get_options("month_name", "month")]
    ).distinct()
