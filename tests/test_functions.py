from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallywright.functions import dates, money, text
from tallywright.session import settings


def value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("amount", "rounded"), [("0.005", "0.01"), ("-0.005", "-0.01"), ("0.0249", "0.02")]
)
def test_money_rounds_half_away_from_zero(spark, amount, rounded):
    assert value(spark, money.to_money(amount)) == Decimal(rounded)


@pytest.mark.parametrize(("units", "cost"), [("3", "33.3333"), ("0", "0"), ("-2", "0")])
def test_unit_cost_is_zero_unless_units_are_positive(spark, units, cost):
    assert value(spark, money.cost_per_unit("100.00", units)) == Decimal(cost)


@pytest.mark.parametrize(
    ("numerator", "divisor", "expected"),
    [
        ("1", "4", 0.25),
        ("1", "0", 0),
        ("1", "NULL", 0),
        ("NULL", "0", 0),
        ("NULL", "4", None),
    ],
)
def test_ratio_defaults_to_zero_only_for_zero_or_null_divisor(
    spark, numerator, divisor, expected
):
    assert value(spark, money.ratio(numerator, divisor)) == expected


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [("5", "2", 3), ("5", "NULL", 5), ("NULL", "2", -2), ("NULL", "NULL", None)],
)
def test_difference_is_null_only_when_both_operands_are_null(
    spark, left, right, expected
):
    assert value(spark, money.difference(f"int({left})", f"int({right})")) == expected


def test_month_index_crosses_year_boundary(spark):
    january = dates.month_index(dates.date_literal("2026-01-31"))
    assert value(spark, dates.month_index_to_date(january - 1)) == date(2025, 12, 1)


@pytest.mark.parametrize("zone", ["America/Lima", "Pacific/Kiritimati"])
@pytest.mark.parametrize(
    "moment",
    ["2026-01-31 23:59:59.999999", "2026-02-01 00:00:00", "1969-12-31 23:59:59.5"],
)
def test_utc_date_ignores_session_time_zone(spark, zone, moment):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            str(value(spark, dates.utc_date(lit(f"{moment}Z").cast("timestamp"))))
            == moment[:10]
        )


def test_repair_accents_fixes_only_known_mojibake_and_is_idempotent(spark):
    # Synthetic test data, deliberately mis-decoded as Latin-1.
    mojibake, other_text = (
        word.encode().decode("latin-1") for word in (text.ACCENTED_LETTERS, " ü")
    )
    repaired = text.repair_accents(lit(mojibake + other_text))
    assert (
        value(spark, repaired)
        == value(spark, text.repair_accents(repaired))
        == text.ACCENTED_LETTERS + other_text
    )


@pytest.mark.parametrize(
    ("code", "swapped"),
    [("A-A-1", "BB-A-1"), ("xA-1", "xA-1"), ("a-1", "a-1"), (None, None)],
)
def test_prefix_is_replaced_once_and_only_at_the_start(spark, code, swapped):
    assert (
        value(
            spark,
            text.replace_prefix(lit(code).cast("string"), {"A-": "BB-", "BB-": "C-"}),
        )
        == swapped
    )
