"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lit,
    md5,
    row_number,
    spark_partition_id,
    unhex,
    when,
)

from tallywright.llm.bloom import may_be_among
from tallywright.llm.columns import text_or_empty
from tallywright.llm.shuffles import salt_column
from tallywright.session import cut_lineage

_KEEP_RULES = {"smallest": (F.min, asc_nulls_last), "largest": (F.max, desc_nulls_last)}


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest of ``text`` as binary."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    carry: Sequence[str] = (),
    content_hash: Callable[[Column], Column] = md5_bytes,
    split_above: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents with identical text and mark the one with the 'smallest' or 'largest' id as kept.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the passthrough columns in
    ``carry``; other columns are ignored. Exactly one row per group is kept, even if that row is duplicated. A null id
    is kept only if the group has no non-null id. Null and empty texts are equal. Empty input returns no rows.

    The first pass counts hashes. The second shuffles a text only if its hash may be duplicated. Texts are then compared
    byte for byte, so a ``content_hash`` collision costs time but never drops a document. To handle skew, a hash with
    more than ``split_above`` rows is salted across all tasks, and the partial groups are merged using one text each.
    """
    if keep not in _KEEP_RULES:
        raise ValueError(f"keep is one of {sorted(_KEEP_RULES)}, not {keep!r}.")
    keep_agg, keep_order = _KEEP_RULES[keep]
    carry_aliases = {f"carried_{n}": name for n, name in enumerate(carry)}
    hashed_docs = docs.select(
        col(id_col).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        content_hash(text_or_empty(text_col)).alias("hash"),
        *[col(name).alias(alias) for alias, name in carry_aliases.items()],
    )

    duplicate_hashes = cut_lineage(
        hashed_docs.groupBy("hash").count().where("count > 1")
    )
    is_candidate = may_be_among(duplicate_hashes, "hash", col("hash"))
    is_hot_key = may_be_among(
        duplicate_hashes.where(col("count") > split_above), "hash", col("hash")
    )
    salt = when(
        is_candidate & is_hot_key,
        salt_column(docs.sparkSession, "doc_id", spark_partition_id()),
    ).otherwise(-1)
    salted_docs = hashed_docs.withColumns(
        {"text": when(is_candidate, col("text")), "salt": salt}
    ).repartition("hash", "salt")

    join_keys = ["hash", "salt", "variant"]
    partial_window = Window.partitionBy("hash", "salt", "text")
    partial_groups = cut_lineage(
        salted_docs.withColumns(
            {
                "kept": row_number().over(partial_window.orderBy(keep_order("doc_id")))
                == 1,
                "keep_id": keep_agg("doc_id").over(partial_window),
                "group_size": count("*").over(partial_window),
                "variant": dense_rank().over(
                    Window.partitionBy("hash", "salt").orderBy("text")
                ),
            }
        ).withColumn("text", when(col("kept") & (col("salt") >= 0), col("text")))
    )

    merge_window = Window.partitionBy("hash", "text")
    merged_groups = partial_groups.where(col("text").isNotNull()).select(
        *join_keys,
        keep_agg("keep_id").over(merge_window).alias("united_keep_id"),
        F.sum("group_size").over(merge_window).alias("united_group_size"),
        (
            row_number().over(merge_window.orderBy(keep_order("keep_id"), "salt")) == 1
        ).alias("best_part"),
    )
    return partial_groups.join(merged_groups, join_keys, "left").select(
        "doc_id",
        coalesce("united_keep_id", "keep_id").alias("keep_id"),
        coalesce("united_group_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("best_part", lit(True))).alias("kept"),
        *[col(alias).alias(name) for alias, name in carry_aliases.items()],
    )
