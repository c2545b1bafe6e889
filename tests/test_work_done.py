"""Efficiency tests for how much data jobs count, shuffle and materialize."""

from collections import Counter

import pytest

from tallywright import quality
from tallywright.operators import joins
from tallywright.quality import data_tests, oversell
from tallywright.quality.data_tests import DataTest, count_failures, build_key_tests
from tallywright.session import create_small_df
from tests.running import rows


@pytest.fixture
def first_arguments(monkeypatch):
    """Return a helper that spies on a module's function and records the first argument of each call."""

    def spy_on(module, name: str) -> list:
        original = getattr(module, name)
        recorded_args = []

        def wrapper(first_arg, *args):
            recorded_args.append(first_arg)
            return original(first_arg, *args)

        monkeypatch.setattr(module, name, wrapper)
        return recorded_args

    return spy_on


def test_hot_key_detection_runs_once_per_table_and_join_key(
    spark, as_if_large, business, first_arguments
):
    detection_calls = first_arguments(joins, "_hot_buckets")
    source = business(sale_header=[{}], sale_detail=[dict(subtotal=10)] * 3)
    assert rows(quality.mart_builds_match(spark, source)) == []
    assert len(detection_calls) == len(["sale_id", "product_id"])


def test_oversell_check_does_not_materialize_lines_of_in_stock_products(
    spark, business, first_arguments
):
    materialized_dfs = first_arguments(oversell, "cut_lineage")
    source = business(
        product=[dict(available=1000), dict(product_name="Desk", available=1)],
        sale_header=[{}],
        sale_detail=[{}] * 100 + [dict(product_id=2)] * 2,
    )
    assert rows(quality.check_oversell(spark, source), "line_id", "stock_after") == [
        (102, -1)
    ]
    assert max(df.count() for df in materialized_dfs) <= 2


def test_sequential_ids_are_checked_in_one_pass_shuffling_one_row_per_64_ids(
    spark, first_arguments
):
    pass_inputs = first_arguments(data_tests, "_settle")
    assert count_failures(
        spark, lambda _: spark.range(6400), build_key_tests("lines")
    ) == [0, 0]
    assert [df.select("number").distinct().count() for df in pass_inputs] == [100]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None, None, 0],
        [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)],
        [1, 2, 2],
        [5, 5, 5, 5],
        [1, 1, 1, 2],
        [1, 1, 2, 2, 63, 63, 64, 64, -1, -1, None],
    ],
)
def test_duplicate_id_count_is_exact_regardless_of_id_spacing(spark, ids):
    models = {
        "lines": create_small_df(spark, [(value,) for value in ids], "line_id long")
    }
    expected_duplicates = sum(
        count > 1 for value, count in Counter(ids).items() if value is not None
    )
    assert count_failures(spark, models.get, build_key_tests("lines")) == [
        expected_duplicates,
        ids.count(None),
    ]


def test_column_can_have_both_unique_and_relationships_tests(spark):
    models = {
        "bills": create_small_df(spark, [(1,), (2,), (2,), (9,)], "sale_id int"),
        "sales": spark.range(3),
    }
    tests = [
        DataTest("bills", "sale_id", "unique"),
        DataTest("bills", "sale_id", "relationships", parent="sales"),
    ]
    assert count_failures(spark, models.get, tests) == [1, 1]
