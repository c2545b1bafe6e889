"""Declarative data tests, run against any number of tables in a single pass."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when
from pyspark.sql.types import IntegralType

from tallywright.operators.joins import union_all
from tallywright.operators.neighbourhoods import BITMAP_OFFSET_BITS
from tallywright.session import map_concurrently, create_small_df
from tallywright.sources.folder import TableFolder

log = logging.getLogger(__name__)

# Placeholder for a model's first column, which is its primary key.
KEY_COLUMN = "id"

# Returns the DataFrame for a model name.
ModelReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A test on a single column of a model. Nulls fail only 'not_null'.

    'unique' and 'accepted_values' count distinct failing values; 'not_null' and 'relationships' count failing rows.
    """

    model: str
    column: str
    kind: Literal["unique", "not_null", "accepted_values", "relationships"]
    accepted: tuple[str, ...] = ()
    parent: str | None = None


class _FailureCounts(NamedTuple):
    """Failure counts per test. For tests listed in ``unsettled``, the count is only a lower bound."""

    failures: dict[DataTest, int | None]
    unsettled: list[DataTest]


def build_key_tests(model: str, column: str = KEY_COLUMN) -> list[DataTest]:
    """Return the 'unique' and 'not_null' tests for a key column."""
    return [DataTest(model, column, "unique"), DataTest(model, column, "not_null")]


def count_failures(
    spark: SparkSession, models: ModelReader, tests: Sequence[DataTest]
) -> list[int | None]:
    """Return the failure count for each test, or None if its model is missing or lacks a tested column.

    Each model is scanned once and emits, per tested column, the values its tests need to count. A single
    aggregation over these values evaluates all tests, including relationships, with no join and no hot key.

    Integer ids are packed into bitmaps of 64 consecutive ids per row, so sequential ids neither inflate the shuffle nor
    crowd other values out of the map-side aggregation. A column is recounted without packing only if the bitmaps
    leave the number of duplicated ids ambiguous.
    """
    failures, ambiguous_tests = _run_count_pass(spark, models, tests, pack_ids=True)
    if ambiguous_tests:
        failures |= _run_count_pass(
            spark, models, ambiguous_tests, pack_ids=False
        ).failures
    return [failures[test] for test in tests]


def _run_count_pass(
    spark: SparkSession, models: ModelReader, tests: Sequence[DataTest], pack_ids: bool
) -> _FailureCounts:
    tests_by_column: dict[tuple[str, str], list[DataTest]] = defaultdict(list)
    for test in tests:
        tests_by_column[test.model, test.column].append(test)
    groups = list(tests_by_column.values())
    scan_specs = defaultdict(list)
    for group_id, group in enumerate(groups):
        scan_specs[group[0].model].append((group_id, None))
        for parent in dict.fromkeys(test.parent for test in group if test.parent):
            scan_specs[parent].append((group_id, parent))

    def scan_model(model: str) -> DataFrame | None:
        try:
            df = models(model)
            structs = [
                _encode_test_value(df, group_id, groups[group_id], parent, pack_ids)
                for group_id, parent in scan_specs[model]
            ]
            return df.select(inline(array(*structs))).where("counts")
        except (AnalysisException, FileNotFoundError, KeyError) as error:
            log.error("Cannot test %s: %s", model, error)
            return None

    scans = map_concurrently(spark, scan_model, scan_specs)
    value_dfs = [df for df in scans.values() if df is not None]
    counts, ambiguous_tests = (
        _settle(union_all(value_dfs), groups) if value_dfs else ({}, [])
    )
    unreadable_models = {model for model, df in scans.items() if df is None}
    failures = {
        test: (
            None
            if {test.model, test.parent} & unreadable_models
            else counts.get(test, 0)
        )
        for test in tests
    }
    return _FailureCounts(failures, ambiguous_tests)


def _encode_test_value(
    df: DataFrame,
    group_id: int,
    tests: Sequence[DataTest],
    parent: str | None,
    pack_ids: bool,
) -> Column:
    """Encode a value of the column under test, or a key of the referenced ``parent``, as a struct.

    Bit n of ``marks`` is the flag for the nth test: the value exists in its parent, or is not an accepted value.
    Packed ids in the same bucket share a ``number`` and are distinguished by their bit in the ``members`` bitmap.
    """
    column = (
        df.columns[0] if parent or tests[0].column == KEY_COLUMN else tests[0].column
    )
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    flags = lit(
        sum(1 << i for i, test in enumerate(tests) if parent and test.parent == parent)
    )
    for i, test in enumerate(tests):
        if test.kind == "accepted_values" and not parent:
            flags += when(~col(column).isin(*test.accepted), 1 << i).otherwise(0)
    needs_all_values = any(test.kind in ("unique", "relationships") for test in tests)
    is_packed = pack_ids and all(test.kind in ("unique", "not_null") for test in tests)
    bigint_sql = f"CAST({column if is_integral else 'NULL'} AS BIGINT)"
    offset_bits = BITMAP_OFFSET_BITS if is_packed else 0
    return struct(
        expr(f"{group_id} AS tested"),
        expr(f"shiftright({bigint_sql}, {offset_bits}) AS number"),
        expr(
            f"shiftleft(1L, int(zeroifnull({bigint_sql}) & {2**offset_bits - 1})) AS members"
        ),
        expr(f"CAST({'NULL' if is_integral else column} AS STRING) AS text"),
        expr(f"{0 if parent else 1} AS n"),
        flags.alias("marks"),
        (expr(f"{needs_all_values} OR {column} IS NULL") | (flags > 0)).alias("counts"),
    )


def _settle(
    values_df: DataFrame, groups: Sequence[Sequence[DataTest]]
) -> _FailureCounts:
    value_counts_df = values_df.groupBy("tested", "number", "text").agg(
        expr("sum(n) AS n"),
        expr("bit_or(marks) AS marks"),
        expr("bit_count(bit_or(members)) AS different"),
    )
    is_null = "number IS NULL AND text IS NULL"
    failure_sql = {
        "not_null": f"IF({is_null}, n, 0)",
        "unique": f"IF({is_null} OR n <= different, 0, 1)",
        "accepted_values": "bit_get(marks, {place})",
        "relationships": f"IF({is_null} OR bit_get(marks, {{place}}) = 1, 0, n)",
    }
    kind_positions = sorted(
        {
            (test.kind, position)
            for group in groups
            for position, test in enumerate(group)
        }
    )
    agg_exprs = [
        expr(f"sum({failure_sql[kind].format(place=position)}) AS {kind}_{position}")
        for kind, position in kind_positions
    ]
    # Two extra rows in a bucket with several ids are ambiguous: one id may occur three times, or two ids twice each.
    is_ambiguous = expr("bool_or(different > 1 AND n > different + 1) AS is_open")
    result_rows = (
        value_counts_df.groupBy("tested").agg(is_ambiguous, *agg_exprs).collect()
    )
    return _FailureCounts(
        {
            test: row[f"{test.kind}_{position}"]
            for row in result_rows
            for position, test in enumerate(groups[row.tested])
        },
        [
            test
            for row in result_rows
            if row.is_open
            for test in groups[row.tested]
            if test.kind == "unique"
        ],
    )


def run_suite(
    spark: SparkSession,
    suite: str,
    models: ModelReader,
    tests: Sequence[DataTest],
    store_dir: str | None,
) -> DataFrame:
    """Run all ``tests``, then write and return their results. The overall pass/fail status is written and logged."""
    failures = count_failures(spark, models, tests)
    num_failed = sum(count != 0 for count in failures)
    status = "fail" if num_failed else "pass"
    log.log(
        logging.WARNING if num_failed else logging.INFO,
        "%s: %d of %d tests failed",
        suite,
        num_failed,
        len(tests),
    )

    results = [
        (test.model, test.column, test.kind, count)
        for test, count in zip(tests, failures)
    ]
    outputs = {
        f"{suite}_tests": create_small_df(
            spark,
            results,
            "model string, column_name string, test_name string, failures long",
        ),
        f"{suite}_verdict": create_small_df(
            spark,
            [(status, len(tests), num_failed)],
            "verdict string, tests int, failed int",
        ),
    }
    return TableFolder(spark, store_dir, "quality").replace_all(outputs)[
        f"{suite}_tests"
    ]
