"""Bloom filter cascades: exact membership tests over a known universe of keys, as a column expression.

The first level encodes the member keys. The second encodes the first level's false positives in the universe, the
third the members that pass the second, and so on until no false positives remain (Larisch et al., "CRLite", 2017).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, xxhash64

from tallywright.llm.bloom import BloomFilter
from tallywright.session import cut_lineage

# Enough for about 30 million member keys.
MAX_CASCADE_BYTES = 64 * 2**20


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    bits_per_key: int = 16,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> list[BloomFilter]:
    """Build the filter levels that distinguish the ``key`` values in ``members`` from the rest of ``universe``.

    The universe is scanned once, and only keys that pass the first level are shuffled. Keys outside the universe
    may be misclassified. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    spark = members.sparkSession
    included = cut_lineage(members.select("key").distinct())
    excluded = universe.select("key")
    levels: list[BloomFilter] = []
    while not included.isEmpty():
        key_hash = _level_hash(len(levels), col("key"))
        levels.append(BloomFilter.of(included, key_hash, bits_per_key))
        if sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(f"The cascade needs more than {max_bytes} bytes.")
        candidates = excluded.where(
            levels[-1].might_contain(key_hash, levels[-1].column(spark))
        )
        labeled = candidates.withColumn("encoded", lit(False)).union(
            included.withColumn("encoded", lit(True))
        )
        false_positives = (
            labeled.groupBy("key")
            .agg(bool_or("encoded").alias("encoded"))
            .where(~col("encoded"))
        )
        included, excluded = cut_lineage(false_positives.select("key")), included
    return levels


def cascade_contains(
    levels: Sequence[BloomFilter], columns: Sequence[Column], key: Column
) -> Column:
    """Test whether ``key`` is a member, given each level's ``column``. Most keys short-circuit at the first level."""
    is_member = lit(False)
    for depth in reversed(range(len(levels))):
        is_member = (
            levels[depth].might_contain(_level_hash(depth, key), columns[depth])
            & ~is_member
        )
    return is_member


def _level_hash(depth: int, key: Column) -> Column:
    return xxhash64(lit(depth), key)
