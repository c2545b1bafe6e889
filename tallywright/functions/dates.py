"""Calendar expressions that do not depend on the session's time zone or locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    elt,
    expr,
    floor,
    lit,
    make_date,
    unix_seconds,
    year,
)

DateLike = date | str

# English names, in calendar order; the week starts on Sunday.
MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

SECONDS_PER_DAY = 86_400


def _name_at(position: Column | str, names: list[str]) -> Column:
    return elt(position, *map(lit, names))


def date_literal(day: DateLike) -> Column:
    """Create a date literal from a ``date`` or an ISO date string."""
    return lit(str(day)).cast("date")


def date_key(day: Column | str) -> Column:
    """Return the date as an integer in yyyyMMdd format."""
    return year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year(day) * 12 + F.month(day) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def month_name(month: Column | str) -> Column:
    """Return the month name for a month number from 1 to 12."""
    return _name_at(month, MONTH_NAMES)


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def weekday_name(day: Column | str) -> Column:
    """Return the weekday name of a date."""
    return _name_at(dayofweek(day), WEEKDAY_NAMES)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_key() -> Column:
    """Build a period key ('all', '2025' or '2025-03') from ``year`` and ``month``, which are null when rolled up."""
    return expr("""CASE WHEN year IS NULL THEN 'all'
                WHEN month IS NULL THEN format_string('%04d', year)
                ELSE format_string('%04d-%02d', year, month) END AS period_key""")
