"""Data quality checks that return the failing rows, so an empty result is a pass. A null alone is not a failure."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from tallywright.operators.joins import (
    UNKNOWN_SIZE,
    estimate_input_bytes,
    join_lookup,
    union_all,
)

# During comparison, rows take up roughly ten times their size on disk.
COMPARED_BYTES_PER_TASK = 8 * 2**20


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur more than once, with their count in ``occurrences``."""
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return counts.where("occurrences > 1")


def find_orphans(df: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is not in ``parent_ids``, a single column of distinct values."""
    return join_lookup(
        df.where(col(column).isNotNull()), parent_ids.toDF(column), column, "left_anti"
    )


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and rule that evaluates to false, with the rule's label in ``label_col``."""
    failed_rules = array(
        *[when(~condition, label) for label, condition in rules.items()]
    )
    # Filter first to avoid building the array for valid rows, which are the vast majority.
    invalid_df = df.where(reduce(or_, [~condition for condition in rules.values()]))
    return invalid_df.withColumn(label_col, explode(array_compact(failed_rules)))


def find_unmatched_rows(
    builds: Mapping[str, DataFrame], bytes_per_task: int = COMPARED_BYTES_PER_TASK
) -> DataFrame:
    """Return the rows found in only one of two named builds of a table, with that build's name in ``build``.

    The comparison is null-safe and covers all columns. Duplicate rows are listed once, with their count in
    ``copies``. Each task compares about ``bytes_per_task`` of stored input, regardless of the size of the builds.
    """
    (left_name, left), (right_name, right) = builds.items()
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError(
            f"The builds differ in the columns {sorted(set(left.columns) ^ set(right.columns))}."
        )
    both = union_all(
        [
            left.withColumn("_is_left", lit(True)),
            right.withColumn("_is_left", lit(False)),
        ]
    )
    size = estimate_input_bytes(both)
    partitions = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = (
        max(partitions, size // bytes_per_task) if size < UNKNOWN_SIZE else partitions
    )
    # Matching rows are only co-located after the shuffle. Map-side aggregation would buffer all of a task's rows
    # without reducing them.
    shuffled = both.repartition(num_tasks, *left.columns)
    counts = shuffled.groupBy(*left.columns).agg(
        expr("count_if(_is_left) AS _left"), expr("count(*) AS copies")
    )
    build_name = when(expr("_left > 0"), left_name).otherwise(right_name)
    return counts.where("_left IN (0, copies)").select(
        build_name.alias("build"), *left.columns, "copies"
    )
