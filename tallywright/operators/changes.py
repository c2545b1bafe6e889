"""What has changed between two states of a table, found by comparing rows instead of trusting a cursor or a time.

Both states have one row per key, and no key is null, so no join here has a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, expr, shiftright, struct, zeroifnull
from pyspark.sql.types import AtomicType, StructField

from tallywright.operators.joins import (
    is_broadcastable,
    join_lookup,
    union_all,
    filter_to_key_range,
)
from tallywright.operators.neighbourhoods import is_integer_key
from tallywright.session import cut_lineage

CHANGE_TYPES = ("insert", "update", "delete")

# Keys that differ only in this many low-order bits form a block. With 1% of rows changed, 92% of blocks are unchanged.
BLOCK_BITS = 3

_CHANGE_TYPE_EXPR = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type"


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Hashes are only compared per key, so one change in 2^64 is missed."""

    def to_hash_args(field: StructField) -> str:
        # xxhash64 skips nulls, which would make (1, null) and (null, 1) collide, including in nested values.
        name = f"`{field.name}`"
        is_nested = not isinstance(field.dataType, AtomicType)
        value = (
            f"to_json({name}, map('ignoreNullFields', 'false'))" if is_nested else name
        )
        return f"{name} IS NULL, {value}"

    return expr(f"xxhash64({', '.join(map(to_hash_args, df.schema))}) AS digest")


def diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each changed key with its ``change_type`` and its ``old`` and ``new`` row. Comparison is null-safe."""
    row_struct = struct(*new.columns)
    joined = old.select(key, row_struct.alias("old")).join(
        new.select(key, row_struct.alias("new")), key, "full"
    )
    return joined.where("NOT old <=> new").selectExpr(
        f"`{key}`", _CHANGE_TYPE_EXPR, "old", "new"
    )


def prune_unchanged_blocks(old: DataFrame, new: DataFrame, key: str) -> list[DataFrame]:
    """Drop the unchanged key blocks from two large, mostly identical snapshots before calling ``diff_rows``.

    Hashes of equal rows cancel out under XOR, so finding the changed blocks shuffles only one checksum per block.
    """
    if not is_integer_key(key, old, new) or is_broadcastable(new):
        return [old, new]
    block = shiftright(zeroifnull(key).cast("long"), BLOCK_BITS).alias("_block")
    snapshots = [df.select(*new.columns, block) for df in (old, new)]
    hashes = union_all(df.select("_block", row_hash(new)) for df in snapshots)
    checksums = hashes.groupBy("_block").agg(bit_xor("digest").alias("remainder"))
    changed_blocks = cut_lineage(checksums.where("remainder != 0").select("_block"))
    return [
        join_lookup(df, changed_blocks, "_block", "left_semi", skewed=False).drop(
            "_block"
        )
        for df in snapshots
    ]


def count_changes(changes: DataFrame) -> tuple[int, int, int]:
    """Count the inserts, updates and deletes in the output of ``diff_rows``."""
    return tuple(
        changes.selectExpr(
            *[f"count_if(change_type = '{kind}')" for kind in CHANGE_TYPES]
        ).first()
    )


def apply_row_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``diff_rows`` to ``df``. The operation is idempotent."""
    key = changes.columns[0]
    unchanged = join_lookup(df, changes.select(key), key, "left_anti", skewed=False)
    return unchanged.unionByName(changes.where("new IS NOT NULL").select("new.*"))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``keys_df``, scanning only the range of those keys."""
    return join_lookup(
        filter_to_key_range(keys_df, df, key),
        keys_df.select(key),
        key,
        "left_semi",
        skewed=False,
    )
