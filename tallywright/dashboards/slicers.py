"""Calendar and slicer values used to navigate the dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.semantic import Filters
from tallywright.semantic.calendar import build_full_calendar, get_selectable_periods
from tallywright.warehouse.star import StarSource, open_star_schema


def dense_calendar(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return every date in the years that the facts span, with or without activity, for date drill-downs."""
    return build_full_calendar(open_star_schema(spark, source))


def slicer_values(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return the selectable years and month names in calendar order."""
    return get_selectable_periods(open_star_schema(spark, source), where).orderBy(
        "attribute", "position"
    )
