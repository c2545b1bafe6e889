"""Skew-resistant joins and filters that minimize the amount of text shuffled."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, pmod, xxhash64

from tallywright.llm.bloom import may_be_among
from tallywright.session import cut_lineage, get_shared_dir


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read it back.

    Iterative jobs use this instead of a checkpoint, which propagates a size estimate that compounds every iteration.
    """
    path = f"{get_shared_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def salt_column(spark: SparkSession, *identity: Column | str) -> Column:
    """Return a salt that spreads a key's rows over all shuffle partitions and is deterministic across task retries."""
    return pmod(
        xxhash64(*identity), lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def join_spread(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], identity: str, how: str
) -> DataFrame:
    """Run a salted 'inner' or 'left' join that tolerates arbitrary key skew in the materialized ``rows``.

    Rows are salted by their ``identity`` column, and ``other`` is replicated only to the salts that occur for each
    key. This requires neither a broadcast nor hot key detection.
    """
    salted_df = rows.withColumn("_salt", salt_column(rows.sparkSession, identity))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(other, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup_df``. A Bloom filter drops nearly all others before the shuffle."""
    keys_df = cut_lineage(
        lookup_df.select(col(key).cast(rows.schema[key].dataType)).distinct()
    )
    return rows.where(may_be_among(keys_df, key, col(key))).join(
        keys_df, key, "left_semi"
    )


def filter_by_verdicts(rows: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Return one row for each ``key`` flagged as ``kept``, with its columns unchanged.

    ``verdicts`` has one row per input row, with the non-null key as ``doc_id`` and a ``kept`` flag. A Bloom filter
    lets rows that are kept and have a unique key, which is most of a corpus, bypass the shuffle.
    """
    key_col, kept_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "kept"))
    key_stats_df = verdicts.groupBy(col("doc_id").alias(key_col)).agg(
        bool_or("kept").alias(kept_col), count("*").alias("n")
    )
    affected_df = cut_lineage(
        key_stats_df.where(~col(kept_col) | (col("n") > 1)).drop("n")
    )
    is_candidate = may_be_among(affected_df, key_col, key)
    candidates_df = (
        rows.where(is_candidate)
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(affected_df, key_col, "left")
    )
    return rows.where(~is_candidate).union(
        candidates_df.where(coalesce(kept_col, lit(True))).drop(key_col, kept_col)
    )
