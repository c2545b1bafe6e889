"""Sequential ids and running aggregates that never sort a whole table, or a whole key, in a single task.

Rows are range-partitioned by their sort order, and the ``SLICE`` column holds the partition id. Each partition is
processed by its own task and combined with the aggregates of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallywright.session import cut_lineage

SLICE = "_slice"

# monotonically_increasing_id() stores the row position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def with_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by ``order_by``, which must have no ties.

    The result is checkpointed, so every consumer sees the same ids.
    """
    indexed = cut_lineage(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_place, {_POSITION_BITS}) AS INT)"
    row_counts = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    first_id = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    return indexed.withColumn(
        id_col, expr(f"{first_id} + _place % {2**_POSITION_BITS}")
    ).drop("_place")


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` for ``with_preceding_aggregates``, splitting hot keys across evenly sized partitions."""
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return cut_lineage(partitioned_df.withColumn(SLICE, spark_partition_id()))


def with_preceding_aggregates(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows with the same key, excluding the current row.

    With no preceding row, a sum is 0 and a maximum is null. Null keys form their own group. The maximum of
    a struct that starts with the ``order_by`` columns gives the most recent preceding non-null struct.
    """
    sums, maxima = sums or {}, maxima or {}
    values = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in values}
    group_cols = [*keys, SLICE]

    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    prior_partitions = preceding_window(keys, [SLICE])
    carry_over = (
        partitioned_df.groupBy(*group_cols)
        .agg(*[agg_funcs[name](value).alias(name) for name, value in values.items()])
        .select(
            struct(*group_cols).alias("_group"),
            struct(
                *[
                    agg_funcs[name](name).over(prior_partitions).alias(name)
                    for name in values
                ]
            ).alias("_in"),
            count("*").over(prior_partitions).alias("_earlier_slices"),
        )
        .where("_earlier_slices > 0")
    )

    prior_rows = preceding_window(group_cols, order_by)
    local_aggs = {
        name: agg_funcs[name](value).over(prior_rows) for name, value in values.items()
    }
    results = {
        name: zeroifnull(local_aggs[name]) + zeroifnull(f"_in.{name}") for name in sums
    }
    results |= {name: greatest(local_aggs[name], f"_in.{name}") for name in maxima}
    # Only a partition's first key can appear in earlier partitions, so the broadcast has at most one row per partition.
    joined = partitioned_df.join(
        broadcast(carry_over), struct(*group_cols) == col("_group"), "left"
    )
    return joined.withColumns(results).drop(*carry_over.columns)


def with_running_total(
    df: DataFrame,
    total_col: str,
    value: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row, as ``total_col``."""
    preceding = with_preceding_aggregates(
        range_partition_rows(df, keys, order_by),
        keys,
        order_by,
        sums={total_col: col(value)},
    )
    return preceding.withColumn(total_col, col(total_col) + zeroifnull(value)).drop(
        SLICE
    )
