import numpy as np
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from tallywright.llm.bloom import BloomFilter
from tallywright.llm.shuffles import join_spread, bloom_semi_join
from tests.llm.corpus import count_rows, documents


def test_size_capped_bloom_filter_has_no_false_negatives_in_sql_or_numpy(spark):
    hashes = spark.range(4000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(hashes.where("id < 1000"), col("hash"), max_bytes=800)
    table = (
        hashes.withColumn(
            "passes",
            bloom_filter.might_contain(col("hash"), bloom_filter.column(spark)),
        )
        .orderBy("id")
        .toArrow()
    )
    passes = bloom_filter.passes(table["hash"].to_numpy().view(np.uint64))
    assert (
        bloom_filter.words.nbytes == 800
        and passes.tolist() == table["passes"].to_pylist()
    )
    assert passes[:1000].all() and 0 < passes[1000:].mean() < 0.15


def test_spreads_skewed_join_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(3000).select("id", expr("IF(id < 2000, 0, id) AS key"))
    lookup_df = spark.range(2500).select(
        col("id").alias("key"), col("id").alias("value")
    )
    joined = (
        join_spread(skewed_df, lookup_df, ["key"], "id", "left")
        .select("id", "value", spark_partition_id())
        .collect()
    )
    assert count_rows(row[:2] for row in joined) == count_rows(
        (n, 0 if n < 2000 else n if n < 2500 else None) for n in range(3000)
    )
    assert max(count_rows(row[2:] for row in joined).values()) < 1200


def test_bloom_semi_join_handles_mismatched_key_types(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    keys_df = spark.createDataFrame([(1,), (1,), (None,), (5,)], "doc_id int")
    assert count_rows(
        bloom_semi_join(docs, keys_df, "doc_id").select("text")
    ) == count_rows([("a",), ("b",)])
