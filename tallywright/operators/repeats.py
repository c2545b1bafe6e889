"""Deduplicate tables that have few duplicate ids, without shuffling the remaining rows.

Ids are compared in bitmap buckets (``neighbourhood``) of 64. Sequential ids are stored next to each other in the
files, so detecting duplicates reads one column and shuffles about one row per 64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, struct

from tallywright.operators.joins import is_broadcastable, join_lookup
from tallywright.operators.neighbourhoods import (
    is_integer_key,
    id_bit_mask,
    neighbourhood,
)
from tallywright.operators.versions import (
    ARRIVAL_ORDER,
    get_latest_delivered,
    get_latest_by_order,
)
from tallywright.session import cut_lineage


def find_repeats(df: DataFrame, key: str) -> DataFrame | None:
    """Return the bitmap buckets that contain a duplicate integer ``key``, or None. Null keys are ignored."""
    bitmap = bit_or(id_bit_mask(key))
    buckets = df.groupBy(_neighbourhood(key)).agg(
        (count(key) > bit_count(bitmap)).alias("repeats")
    )
    duplicate_buckets = buckets.where("repeats").select("neighbourhood")
    return None if duplicate_buckets.isEmpty() else cut_lineage(duplicate_buckets)


def drop_duplicate_keys(
    scan: DataFrame, key: str, duplicate_buckets: DataFrame
) -> DataFrame:
    """Keep the last delivered row per key of a file scan. ``duplicate_buckets`` is the output of ``find_repeats``."""
    df = scan.select("*", _neighbourhood(key), struct(*ARRIVAL_ORDER).alias("arrival"))
    unique, candidates = (
        join_lookup(df, duplicate_buckets, "neighbourhood", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(get_latest_by_order(candidates, key, "arrival")).select(
        *scan.columns
    )


def deduplicate_by_key(
    scan: DataFrame, key: str, cursor: str | None = None
) -> DataFrame:
    """Deduplicate like ``get_latest_delivered``, but for a large table shuffle only the buckets with duplicate ids.

    A feed with a ``cursor`` has duplicate keys throughout, so it skips duplicate detection.
    """
    if cursor or not is_integer_key(key, scan) or is_broadcastable(scan):
        return get_latest_delivered(scan, key, cursor)
    keyed_df = scan.where(col(key).isNotNull())
    null_key_df = scan.where(col(key).isNull())
    if (duplicate_buckets := find_repeats(keyed_df, key)) is not None:
        keyed_df = drop_duplicate_keys(keyed_df, key, duplicate_buckets)
    return keyed_df.union(get_latest_delivered(null_key_df, key))


def _neighbourhood(key: str) -> Column:
    return neighbourhood(key).alias("neighbourhood")
