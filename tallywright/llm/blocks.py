"""Vectorized array helpers for tasks that process texts in blocks rather than row by row.

Per-text items, such as words, are stored in one flat array. ``offsets`` has one more entry than there are
texts: the items of text ``n`` are the slice ``offsets[n]:offsets[n + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from tallywright.session import settings

BLOCK_BYTES = 2**19
BATCH_BYTES = 2**22

_MAX_COUNTS_IN_MEMORY = 2**19


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES`` for jobs started within this context.

    With Spark's 64 MB default, each task holds two copies of a batch off-heap, with no benefit for rows this large.
    """
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES})


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``block_bytes`` to bound task memory. Oversized values are never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // block_bytes, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_blockwise(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func``, which returns one result per value, to blocks of a non-null string or binary column."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_blocks(batch, block_bytes)]
        )

    return arrow_udf(process_batch, result_type)(values)


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    df: DataFrame,
    column: str,
    result_type: str,
    block_bytes: int,
) -> DataFrame:
    """Transform a column like ``apply_blockwise``, but stream large results block by block instead of all at once."""
    column_index = df.columns.index(column)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch[column], block_bytes):
                yield batch[: len(block)].set_column(column_index, column, func(block))
                batch = batch[len(block) :]

    return df.mapInArrow(
        process_partition, df.withColumn(column, lit(None).cast(result_type)).schema
    )


def preaggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum the last column grouped by the others, as a memory-bounded partial aggregation before a shuffle."""

    def sum_by_key(chunks: list[pa.Table]) -> pa.Table:
        *key_cols, count_col = column_names = chunks[0].column_names
        sums = (
            pa.concat_tables(chunks)
            .group_by(key_cols, use_threads=False)
            .aggregate([(count_col, "sum")])
        )
        return sums.rename_columns(column_names)

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _MAX_COUNTS_IN_MEMORY or len(buffer) > 64:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _MAX_COUNTS_IN_MEMORY // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_by_key(buffer).to_batches()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sliding_windows(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start position of every window of ``window_size`` items within a single text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return sizes_to_parent_indices(counts), ranges(offsets[:-1], counts)


def rolling_hashes(items: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every window of ``window_size`` consecutive integers."""
    n_windows = max(len(items) - window_size + 1, 0)
    items = items.astype(np.uint64)
    hashes = np.full(n_windows, window_size, np.uint64)
    for shift in range(window_size):
        hashes += items[shift : shift + n_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def count_set_bits(
    masks: np.ndarray, parent_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count how often each bit is set in each text's ``masks``, which are rows of bytes in little-endian bit order."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    bin_offsets = parent_indices * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=n_texts * 256).reshape(n_texts, 256)
        for column in masks.T
    )
    return np.hstack([histogram @ byte_to_bits for histogram in histograms])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    items: pa.Array, parent_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group items into one list per text. The items must be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=n_texts)), items
    )


class EncodedLists(NamedTuple):
    """Dictionary-encoded lists, one per text, whose ``codes`` index into the distinct ``values``."""

    codes: pa.ListArray
    values: pa.Array


def dictionary_encode_lists(lists: pa.ListArray) -> EncodedLists:
    """Dictionary-encode the items of ``lists``, which must not be a slice of another array."""
    encoded = lists.values.dictionary_encode()
    return EncodedLists(
        pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary
    )


def expand_codes(codes: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each code with the items of ``replacements[code]``, flattened within each list of ``codes``."""
    expanded = replacements.take(codes.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(codes.offsets), expanded.values
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of IDs as little-endian uint32 bytes, which Spark transfers without conversion."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_to_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``ids_to_binary`` into IDs and offsets."""
    return np.frombuffer(b"".join(values.to_pylist()), "<u4"), sizes_to_offsets(
        pc.binary_length(values).to_numpy() // 4
    )
