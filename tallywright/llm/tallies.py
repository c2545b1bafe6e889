"""Count keys, such as words or n-grams, across a corpus, and sum their weights per document."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tallywright.llm.blocks import (
    BATCH_BYTES,
    EncodedLists,
    iter_blocks,
    to_list_array,
    map_blocks,
    sizes_to_offsets,
    sizes_to_parent_indices,
    limit_arrow_batch_size,
    to_struct_array,
    preaggregate_counts,
)
from tallywright.llm.shuffles import join_spread, materialize

KeyExtractor = Callable[[pa.Array], EncodedLists]

MAX_BROADCAST_KEYS = 2**21
SHORT_KEY_BYTES = 32


def partial_counts(
    df: DataFrame, column: str, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return map-side counts (``occurrences``) of each ``key`` in a column. The caller must sum them by key."""

    def count_block(block: pa.Array) -> pa.Table:
        codes, keys = extract_keys(block)
        return pa.table(
            {"key": keys, "occurrences": np.bincount(codes.values, minlength=len(keys))}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return preaggregate_counts(
            count_block(block)
            for batch in batches
            for block in iter_blocks(batch[0], BATCH_BYTES)
        )

    return df.select(column).mapInArrow(
        count_partition, f"key {key_type}, occurrences long"
    )


def sum_weights(
    df: DataFrame,
    column: str,
    extract_keys: KeyExtractor,
    weights: DataFrame,
    max_broadcast_keys: int,
) -> DataFrame:
    """Replace ``column`` with the sum of each weight column over the keys extracted from it.

    ``weights`` is a materialized table of every ``key``, its ``occurrences`` in ``df``, and integer columns to sum.
    It is joined to each row's key frequencies with a skew-aware strategy. Keys that account for at least
    ``1 / max_broadcast_keys`` of all occurrences are broadcast. A long key counts as several, so this bounds both the
    key count and the byte size of the broadcast. The remaining short keys are too rare to overload a task, and the
    remaining long keys are salted. The sums are exact for any ``max_broadcast_keys``.
    """
    weight_cols = [
        name for name in weights.columns if name not in ("key", "occurrences")
    ]
    key_type = weights.schema["key"].dataType.simpleString()
    size_factor = (
        greatest(octet_length("key") / SHORT_KEY_BYTES, lit(1.0))
        if key_type == "string"
        else lit(1.0)
    )
    is_frequent = (
        col("occurrences") / size_factor * max_broadcast_keys
        >= weights.agg(F.sum("occurrences")).scalar()
    )
    hot_weights = (
        weights.where(is_frequent).drop("occurrences").toArrow().combine_chunks()
    )

    def sum_block(block: pa.Array) -> pa.Array:
        codes, keys = extract_keys(block)
        hot_idx = (
            pc.index_in(keys, value_set=hot_weights["key"])
            .fill_null(len(hot_weights))
            .to_numpy()
        )
        row_idx, key_idx, counts = _count_code_frequencies(codes)
        row_offsets = np.searchsorted(row_idx, np.arange(len(block) + 1))
        sums = {
            name: np.diff(
                sizes_to_offsets(
                    counts * np.append(hot_weights[name], 0)[hot_idx][key_idx]
                )[row_offsets]
            )
            for name in weight_cols
        }
        is_rare = (hot_idx == len(hot_weights))[key_idx]
        rare_counts = to_struct_array(
            key=keys.take(key_idx[is_rare]), times=counts[is_rare]
        )
        return to_struct_array(
            **sums, rare=to_list_array(rare_counts, row_idx[is_rare], len(block))
        )

    fields = [f"{name} long" for name in weight_cols]
    fields.append(f"rare array<struct<key {key_type}, times long>>")
    passthrough_cols = [name for name in df.columns if name != column]
    partial_sums = map_blocks(
        sum_block, df, column, f"struct<{', '.join(fields)}>", BATCH_BYTES
    )
    with limit_arrow_batch_size(df.sparkSession):
        partial_sums = materialize(
            partial_sums.select(
                *passthrough_cols,
                f"{column}.*",
                monotonically_increasing_id().alias("row"),
            ),
            "tallies",
        )

    rare_keys = partial_sums.select("row", inline("rare"))
    rare_sums = (
        rare_keys.where(size_factor == 1)
        .join(weights, "key")
        .unionByName(
            join_spread(
                rare_keys.where(size_factor > 1), weights, ["key"], "row", "inner"
            )
        )
        .groupBy("row")
        .agg(
            *[
                F.sum(col("times") * col(name)).alias(f"rare_{name}")
                for name in weight_cols
            ]
        )
    )
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in weight_cols
    ]
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .select(*passthrough_cols, *totals)
    )


def _count_code_frequencies(
    codes: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index, code and count for each distinct code in each list."""
    pairs, counts = np.unique(
        (sizes_to_parent_indices(np.diff(codes.offsets)) << 32)
        | codes.values.to_numpy(),
        return_counts=True,
    )
    return pairs >> 32, pairs.astype(np.int32), counts
