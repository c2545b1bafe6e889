"""Table layouts shared by several dashboard pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywright.functions.dates import period_key
from tallywright.semantic import Filters, summarize
from tallywright.semantic.calendar import get_visible_dates
from tallywright.warehouse.star import Star

REVENUE = "total_sales as revenue"


def aggregate_by_period(
    star: Star, measures: Sequence[str], where: Filters | None, idle_too: bool = False
) -> DataFrame:
    """Aggregate measures for every period the year and month slicers can select: 'all', each year and each month.

    If ``idle_too`` is set, calendar periods with no facts for the measures are also included.
    """
    date_spine = get_visible_dates(star, where) if idle_too else None
    summary = summarize(
        star,
        measures,
        ["year", "month"],
        where,
        subtotals=[["year"], []],
        always=date_spine,
    )
    return summary.select(period_key(), "*").drop("level", "year", "month")
