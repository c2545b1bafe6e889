import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id

from tallywright.operators.checks import find_unmatched_rows, find_violations
from tallywright.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_broadcastable,
    join_lookup,
)
from tallywright.operators.ordered import (
    SLICE,
    range_partition_rows,
    with_preceding_aggregates,
    with_sequential_ids,
)
from tallywright.operators.shares import with_share
from tallywright.operators.versions import flag_new_keys, get_latest_by_cursor
from tallywright.session import cut_lineage, settings, create_small_df
from tests.comparing import assert_tables_equal
from tests.running import get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third of the rows have key 7, a sixth have a null key, and keys >= 900 have no match."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE int(id % 1000) END AS key"
    return spark.range(0, 12_000, numPartitions=12).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "id * 2 AS label")


def get_max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, facts, lookup, how):
    joined_df = join_lookup(facts, lookup, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_tables_equal(
        joined_df, facts.join(lookup, "key", how).select(*joined_df.columns)
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large, facts, lookup):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert get_max_partition_share(facts.join(lookup, "key")) > 0.4
        assert get_max_partition_share(join_lookup(facts, lookup, "key")) < 0.1


def test_hot_keys_can_be_counted_without_evaluating_upstream_transformations(
    spark, as_if_large, facts, lookup
):
    failing_df = facts.where(raise_error(col("id").cast("string")).isNull())
    assert "_salt" in get_physical_plan(
        join_lookup(failing_df, lookup, "key", keys_from=facts)
    )
    filtered_df = facts.where("id % 5 > 0")
    unmatched_df = join_lookup(filtered_df, lookup, "key", "left_anti", keys_from=facts)
    assert_tables_equal(unmatched_df, filtered_df.where("key IS NULL OR key >= 900"))


def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large, facts, lookup):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_share(join_lookup(facts.select("key"), lookup, "key"))
            < 0.2
        )


def test_lookup_is_broadcast_only_within_threshold(spark, as_if_large, facts, lookup):
    for threshold, strategy in (
        ("100000", "BroadcastHashJoin"),
        ("1000", "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_LIMIT_SETTING: threshold}):
            assert re.findall(
                r"(\w+Join) \[cast\(key",
                get_physical_plan(join_lookup(facts, lookup, "key")),
            ) == [strategy]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prunes_large_lookup_with_semi_join(
    spark, as_if_large, lookup, how
):
    small_df = create_small_df(
        spark, [(1, 7), (2, 7), (3, None), (4, 950)], "id int, key long"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        joined_df = join_lookup(small_df, lookup, "key", how)
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert_tables_equal(
        joined_df, small_df.join(lookup, "key", how).select(*joined_df.columns)
    )


def test_broadcast_check_uses_actual_size_of_checkpoint(spark):
    small_df = spark.range(5_000_000).where("id % 1000000 = 0")
    assert not is_broadcastable(small_df)
    assert is_broadcastable(cut_lineage(small_df))


def test_sequential_ids_have_no_gaps_with_skewed_sort_keys(spark, as_if_large):
    sorted_keys = sorted(
        {-(2**63), 2**63 - 1, *range(500), *random.Random(0).sample(range(2**62), 500)}
    )
    shuffled_df = create_small_df(
        spark, [(key,) for key in sorted_keys], "key long"
    ).repartition(5)
    assert rows(with_sequential_ids(shuffled_df, "id", ["key"], after=-3)) == [
        (key, n - 2) for n, key in enumerate(sorted_keys)
    ]


def test_preceding_rows_are_aggregated_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    data = [
        (rng.choice([None, None, None, "a", "b"]), n, rng.choice([None, -5, 3, n]))
        for n in range(400)
    ]
    seen, expected = defaultdict(list), []
    for key, position, amount in data:
        expected.append((position, sum(seen[key]), max(seen[key], default=None)))
        seen[key] += [] if amount is None else [amount]

    partitioned_df = range_partition_rows(
        create_small_df(spark, data, "key string, position int, amount int"),
        ["key"],
        ["position"],
    )
    amount = col("amount")
    result_df = with_preceding_aggregates(
        partitioned_df,
        ["key"],
        ["position"],
        sums={"total": amount},
        maxima={"most": amount},
    )
    assert partitioned_df.where("key IS NULL").select(SLICE).distinct().count() > 3
    assert rows(result_df, "position", "total", "most") == expected


def test_latest_version_preserves_nulls(spark):
    versions_df = create_small_df(
        spark,
        [(1, 2, None), (1, 1, "old"), (1, 2, None), (2, 0, "x")],
        "k int, v int, s string",
    )
    assert rows(get_latest_by_cursor(versions_df, "k", "v")) == [
        (1, 2, None),
        (2, 0, "x"),
    ]


def test_new_key_is_flagged_on_first_eligible_row(spark):
    data = [
        (1, "a", False),
        (2, "a", True),
        (3, "a", True),
        (4, "taken", True),
        (5, None, True),
        (6, None, True),
    ]
    incoming_df = create_small_df(spark, data, "n int, key string, ok boolean")
    existing_df = create_small_df(spark, [("taken",), (None,)], "key string")
    assert rows(
        flag_new_keys(incoming_df, existing_df, "key", "n", col("ok")).where("is_new"),
        "n",
    ) == [(2,), (5,), (6,)]


def test_rule_evaluating_to_null_is_not_a_violation(spark):
    df = create_small_df(spark, [(1, None), (2, -1), (3, 0), (4, 5)], "id int, n int")
    rules = {"positive": expr("n > 0"), "not negative": expr("n >= 0")}
    assert rows(find_violations(df, rules, "rule"), "id", "rule") == [
        (2, "not negative"),
        (2, "positive"),
        (3, "positive"),
    ]


def test_diff_compares_all_columns_with_null_safe_equality(spark):
    old_df = create_small_df(
        spark, [(1, None), (2, "a"), (3, "c"), (3, "c")], "id int, note string"
    )
    new_df = create_small_df(spark, [(None, 1), ("b", 2)], "note string, id int")
    assert rows(find_unmatched_rows({"old": old_df, "new": new_df})) == [
        ("new", 2, "b", 1),
        ("old", 2, "a", 1),
        ("old", 3, "c", 2),
    ]
    with pytest.raises(ValueError, match="note"):
        find_unmatched_rows({"old": old_df, "new": new_df.drop("note")})


def test_diff_scales_partitions_with_input_size_and_skips_map_side_aggregation(spark):
    diff_dfs = [
        find_unmatched_rows({"old": spark.range(size), "new": spark.range(size)})
        for size in (2**24, 2**26)
    ]
    shuffle_plans = [get_physical_plan(df).split("Exchange")[-1] for df in diff_dfs]
    assert [re.search(r", (\d+)\)", plan)[1] for plan in shuffle_plans] == ["32", "128"]
    assert not any("Aggregate" in plan for plan in shuffle_plans)


def test_share_is_zero_when_total_is_zero(spark):
    totals_df = create_small_df(
        spark, [("a", 5), ("a", -5), ("b", 1), ("b", 3)], "chart string, n int"
    )
    assert rows(with_share(totals_df, "n", ["chart"]), "n", "share") == [
        (-5, 0),
        (1, 0.25),
        (3, 0.75),
        (5, 0),
    ]
