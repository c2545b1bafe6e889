"""Many-to-one joins that handle any lookup size and any degree of key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallywright.operators.neighbourhoods import (
    is_integer_key,
    id_bit_mask,
    neighbourhood,
)
from tallywright.session import cut_lineage, create_small_df
from tallywright.sources import files

BROADCAST_LIMIT_SETTING = "spark.tallywright.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 10 * 2**20
UNKNOWN_SIZE = 2**63 - 1

# Bytes counted per id bitmap row against the broadcast limit, which is calibrated for compressed files. The default
# allows 2.6 million rows of two integers: that many arbitrary ids, or sequential ids spanning a range of 167 million.
ID_BITMAP_ROW_BYTES = 4

# Keys are counted in hash buckets. A bucket is hot when its row count exceeds a fraction of an average task's.
BUCKETS_PER_TASK = 64
SALTS_PER_TASK = 4

# Cached hot buckets. A DataFrame's input files are fixed at creation, so entries stay valid for its lifetime.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, list[Row]]] = (
    WeakKeyDictionary()
)
# Id bitmaps are cached the same way, with None for those too large to broadcast.
_id_bitmap_cache: WeakKeyDictionary[DataFrame, dict[str, DataFrame | None]] = (
    WeakKeyDictionary()
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit, by either its input size or Spark's estimate.

    Spark estimates the size of a join as the product of its sides. Lookups are built by joins that never add
    rows, so their input size is the tighter bound.
    """
    limit = _get_broadcast_limit(df.sparkSession)
    return (
        estimate_input_bytes(df) <= limit
        or df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``, or at least ``UNKNOWN_SIZE`` if Spark has no estimate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _get_stored_bytes(df.sparkSession, leaves.apply(i))
        for i in range(leaves.size())
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)))


def _get_stored_bytes(spark: SparkSession, scan) -> int:
    """Return the size of a plan leaf. Checkpoints are measured on disk, as Spark only keeps its earlier estimate."""
    if (
        scan.nodeName() == "LogicalRDD"
        and (checkpoint_dir := scan.rdd().getCheckpointFile()).isDefined()
    ):
        return files.size(spark, checkpoint_dir.get())
    return scan.stats().sizeInBytes()


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed: bool = True,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per key, preserving column order.

    A lookup within the broadcast limit is broadcast. If only ``df`` fits, as in a small daily load, its keys are
    broadcast to prefilter the lookup. Otherwise both sides are shuffled, and hot keys are salted in proportion to
    their row counts.

    Detecting hot keys costs a scan of the key column; pass ``skewed=False`` to skip it when ``df`` is unique on the
    key or aggregated by it. After earlier lookups that keep nearly all rows, pass their input as ``keys_from`` so
    that the scan does not recompute those joins. This only affects load balancing, not the result. Lookups that
    count the same DataFrame by the same key share one scan.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. The last two need only the lookup's keys. If those are
    integers whose bitmap fits the limit, the bitmap is broadcast and ``df`` is not shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    columns = df.columns
    if how in ("inner", "left"):
        columns = columns + [name for name in lookup.columns if name not in keys]
    if is_broadcastable(lookup):
        joined = df.join(broadcast(lookup), keys, how)
    elif is_broadcastable(df):
        filtered_lookup = lookup.join(broadcast(df.select(*keys)), keys, "left_semi")
        joined = df.join(filtered_lookup, keys, how)
    elif (
        how in ("left_semi", "left_anti")
        and (ids := _build_id_bitmap(df, lookup, keys)) is not None
    ):
        joined = _join_id_bitmap(df, ids, keys[0], how)
    elif not skewed:
        joined = df.join(lookup, keys, how)
    else:
        joined = _salted_join(
            df, lookup, keys, how, df if keys_from is None else keys_from
        )
    return joined.select(*columns)


def filter_to_key_range(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``lookup`` to the range between the minimum and maximum ``key`` of ``df``.

    New rows reference recent sequential ids, so this filter lets the scan skip most of a long history.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return lookup.where(col(key).between(min_key, max_key))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop the rows of a large ``df`` whose ``key`` is not in ``keys_df``, ahead of a selective join.

    Returns ``df`` unchanged if the join can broadcast either side, or if filtering would itself need a shuffle.
    """
    if (
        is_broadcastable(keys_df)
        or is_broadcastable(df)
        or (ids := _build_id_bitmap(df, keys_df, [key])) is None
    ):
        return df
    return _join_id_bitmap(df, ids, key, "left_semi")


def _build_id_bitmap(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Encode the keys of ``lookup`` as a bitmap, or return None if they cannot be broadcast to ``df`` in that form."""
    key = keys[0]
    max_rows = _get_broadcast_limit(df.sparkSession) // ID_BITMAP_ROW_BYTES
    if len(keys) > 1 or max_rows <= 0 or not is_integer_key(key, df, lookup):
        return None
    cache = _id_bitmap_cache.setdefault(lookup, {})
    if key not in cache:
        bitmap = bit_or(id_bit_mask(key)).alias("_members")
        ids = cut_lineage(
            lookup.groupBy(neighbourhood(key).alias("_neighbourhood")).agg(bitmap)
        )
        cache[key] = ids if ids.count() <= max_rows else None
    return cache[key]


def _join_id_bitmap(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    is_member = col("_members").bitwiseAND(id_bit_mask(key)) != 0
    return df.join(
        broadcast(ids), (neighbourhood(key) == col("_neighbourhood")) & is_member, how
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, keys_from: DataFrame
) -> DataFrame:
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cast the join keys to a common type, or equal values could hash differently on the two sides.
    typed_keys = [
        col(key.name).cast(key.dataType)
        for key in df.select(*keys).union(lookup.select(*keys)).schema
    ]
    bucket = pmod(xxhash64(*typed_keys), num_tasks * BUCKETS_PER_TASK)
    cache = _hot_keys_cache.setdefault(keys_from, {})
    cache_key = str(bucket)
    if cache_key not in cache:
        cache[cache_key] = _hot_buckets(keys_from, bucket, num_tasks * SALTS_PER_TASK)
    if not (hot_buckets := cache[cache_key]):
        return df.join(lookup, keys, how)

    # Safe to broadcast: there are fewer than num_tasks * SALTS_PER_TASK hot buckets, regardless of the row count.
    salt_counts = broadcast(
        create_small_df(df.sparkSession, hot_buckets, "_bucket long, _pieces int")
    )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(salt_counts, bucket == col("_bucket"), "left")
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    # Derive the salt from the first non-key column, usually the row id, plus the partition id to spread exact
    # duplicates. Unlike a random salt, this is deterministic when a failed task is retried.
    salt_source_col = next((name for name in df.columns if name not in keys), keys[0])
    salted_df = add_salt(
        df, pmod(F.hash(salt_source_col, spark_partition_id()), num_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how)


def _hot_buckets(df: DataFrame, bucket: Column, num_splits: int) -> list[Row]:
    """Return the buckets holding more than ``1 / num_splits`` of the rows, with the number of salts each needs."""
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    num_salts = ceil(
        col("count") / bucket_counts.agg(F.sum("count")).scalar() * num_splits
    )
    return (
        bucket_counts.select("bucket", num_salts.alias("filled"))
        .where("filled > 1")
        .collect()
    )
