"""Size-bounded Bloom filters, built with Spark and probed from column expressions or Python tasks."""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

MAX_FILTER_BYTES = 32 * 2**20

# The upper bits of a key's 64-bit hash select a word of the filter; the lower 30 select five bits in that word.
_BIT_SHIFTS = (0, 6, 12, 18, 24)
_WORD_SHIFT = 30


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes, with occasional false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_hash: Column,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter from the ``key_hash`` of every row. ``df`` is read twice, so it should be materialized.

        At 16 bits per key, the false positive rate is about 0.5%. The filter size is capped at ``max_bytes``; once
        that cap is reached, additional keys increase the false positive rate.
        """
        n_words = min(df.count() * bits_per_key // 64 + 1, max_bytes // 8)
        masks = df.select(
            _word_index(key_hash, n_words).alias("word"),
            _bit_mask(key_hash).alias("bits"),
        )
        nonzero_words = (
            masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def column(self, spark: SparkSession) -> Column:
        """Return the filter as a scalar subquery for ``might_contain``.

        A subquery is sent to each executor only once and keeps the filter's contents out of query plan strings.
        """
        words_array = pa.ListArray.from_arrays([0, len(self.words)], self.words)
        return spark.createDataFrame(pa.table({"words": words_array})).scalar()

    def might_contain(self, key_hash: Column, words: Column) -> Column:
        """Test whether a hash may be in the filter. ``words`` is the result of this filter's ``column`` method."""
        word = get(words, _word_index(key_hash, len(self.words)))
        return _bit_mask(key_hash).bitwiseAND(bitwise_not(word)) == 0

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the filter."""
        masks = reduce(
            operator.or_,
            (np.uint64(1) << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS),
        )
        return (
            masks
            & ~self.words.view(np.uint64)[(hashes >> _WORD_SHIFT) % len(self.words)]
            == 0
        )


def may_be_among(df: DataFrame, column: str, key: Column) -> Column:
    """Build a Bloom filter predicate that is false only if ``key`` is absent from ``df[column]``.

    ``df`` should be materialized, and ``key`` must have the same type as the column.
    """
    bloom_filter = BloomFilter.of(df, xxhash64(column))
    return bloom_filter.might_contain(
        xxhash64(key), bloom_filter.column(df.sparkSession)
    )


def _word_index(key_hash: Column, n_words: int) -> Column:
    return (shiftrightunsigned(key_hash, _WORD_SHIFT) % n_words).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
