"""Exact monetary arithmetic and ratio helpers.

Amounts are kept as decimals, whose casts round half away from zero. Only unrounded ratios use doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, try_divide, when, zeroifnull

MONEY_TYPE = "decimal(18,2)"
UNIT_COST_TYPE = "decimal(18,4)"


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def to_money(value: Column | str) -> Column:
    """Cast the value to ``MONEY_TYPE``, rounding to two decimal places."""
    return _to_column(value).cast(MONEY_TYPE)


def money_sum(value: Column | str) -> Column:
    """Sum the values as ``MONEY_TYPE``, returning null if there are no non-null values."""
    return F.sum(_to_column(value)).cast(MONEY_TYPE)


def money_or_zero(value: Column | str) -> Column:
    """Cast the value to ``MONEY_TYPE``, replacing null with 0."""
    return zeroifnull(_to_column(value)).cast(MONEY_TYPE)


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Return quantity times price, rounded to two decimal places."""
    return to_money(f"{quantity} * {price}")


def cost_per_unit(total_cost: Column | str, quantity: Column | str) -> Column:
    """Return a batch's unit cost to four decimal places, or 0 if the quantity is null or not positive."""
    quantity_col = _to_column(quantity)
    return (
        when(quantity_col > 0, to_money(total_cost) / quantity_col)
        .otherwise(0)
        .cast(UNIT_COST_TYPE)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` to two decimal places, or null if ``total`` is 0."""
    return to_money(try_divide(to_money(part) * 100, to_money(total)))


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or 0 if the divisor is 0 or null."""
    divisor = _to_column(divisor).cast("double")
    return when(divisor != 0, _to_column(numerator).cast("double") / divisor).otherwise(
        0.0
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, treating a null operand as 0. The result is null only if both are null."""
    left, right = _to_column(left), _to_column(right)
    return coalesce(left - right, left, -right)
