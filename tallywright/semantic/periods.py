"""Period functions that select the dates a time-shifted measure aggregates for one report cell.

Each function takes an array of the cell's visible dates (the calendar dates that match its filters and grouping)
and the group-by attributes, and returns the dates to aggregate instead. The calendar is sparse, so the visible dates
determine the comparison period: a year with data up to May is compared with January to May of the prior year.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_intersect,
    array_max,
    flatten,
    get,
    last_day,
    lit,
    make_date,
    sequence,
    size,
    transform,
    trunc,
    when,
)

Period = Callable[[Column, Collection[str]], Column]


def _distinct_date_parts(
    days: Column, extract_part: Callable[[Column], Column]
) -> Column:
    return array_distinct(transform(days, lambda day: extract_part(day)))


def month_starts(days: Column) -> Column:
    """Return the first day of each distinct month in ``days``."""
    return _distinct_date_parts(days, lambda day: trunc(day, "month"))


def _single_value_or_null(values: Column) -> Column:
    return when(size(values) == 1, get(values, 0))


def _days_of_month(start: Column) -> Column:
    return sequence(start, last_day(start))


def _days_of_year(year: Column) -> Column:
    return sequence(make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31)))


def _anchor_month(days: Column) -> Column:
    """Return the month start for the maximum year and maximum month number, computed independently. If ``days``
    spans several years, that month may have no data yet."""
    return make_date(
        F.year(array_max(days)), array_max(_distinct_date_parts(days, F.month)), lit(1)
    )


def current(days: Column, by: Collection[str]) -> Column:
    """Return the visible dates unchanged."""
    return days


def month_to_date(days: Column, by: Collection[str]) -> Column:
    """Return the dates from the start of the month through the latest visible date."""
    last_date = array_max(days)
    return sequence(trunc(last_date, "month"), last_date)


def prior_month(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the calendar month before each visible month, even if that month has no data."""
    return flatten(
        transform(
            month_starts(days), lambda start: _days_of_month(add_months(start, -1))
        )
    )


def prior_year(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the visible month numbers in the year before each visible year."""
    months = _distinct_date_parts(days, F.month)

    def prior_year_days(year: Column) -> Column:
        return flatten(
            transform(
                months, lambda month: _days_of_month(make_date(year - 1, month, lit(1)))
            )
        )

    return flatten(transform(_distinct_date_parts(days, F.year), prior_year_days))


def selected_year(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the visible year, or null if several years are visible."""
    return _days_of_year(_single_value_or_null(_distinct_date_parts(days, F.year)))


def year_before_selected(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the year before the visible year, or null if several years are visible."""
    return _days_of_year(_single_value_or_null(_distinct_date_parts(days, F.year)) - 1)


def prior_year_in_full(days: Column, by: Collection[str]) -> Column:
    """Return the full prior year regardless of month filters, or the same month of it when grouped by month."""
    if {"month", "month_name"}.isdisjoint(by):
        return year_before_selected(days, by)
    return _days_of_month(add_months(_single_value_or_null(month_starts(days)), -12))


def selected_month(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the visible month, or null if several months are visible."""
    return _days_of_month(_single_value_or_null(month_starts(days)))


def month_before_selected(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the month before the visible month, or null if several months are visible."""
    return _days_of_month(add_months(_single_value_or_null(month_starts(days)), -1))


def latest_month(days: Column, by: Collection[str]) -> Column:
    """Return the visible dates that have both the maximum visible year and the maximum visible month number."""
    return array_intersect(days, _days_of_month(_anchor_month(days)))


def month_before_latest(days: Column, by: Collection[str]) -> Column:
    """Return all dates of the month before ``latest_month``."""
    return _days_of_month(add_months(_anchor_month(days), -1))
