"""Benchmark decontamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its word k-grams. Identical windows select the same k-gram,
so every window that a document shares with the benchmark has the same fingerprint on both sides. Adjacent windows
usually select the same k-gram, so a text has far fewer fingerprints than windows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    inline_outer,
    monotonically_increasing_id,
    split,
    struct,
    when,
)

from tallywright.llm.blocks import (
    apply_blockwise,
    to_list_array,
    rolling_hashes,
    limit_arrow_batch_size,
    to_struct_array,
    sliding_windows,
)
from tallywright.llm.bloom import BloomFilter
from tallywright.llm.columns import text_or_empty
from tallywright.llm.segments import PLAIN_WORD_PATTERN, Words
from tallywright.llm.shuffles import join_spread
from tallywright.session import cut_lineage


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every span where a document shares ``window_words`` consecutive words with a benchmark item.

    Shorter items must match in full. Matching ignores punctuation and ASCII case. Returns one row per input row with
    ``doc_id``, ``n_words``, ``spans`` (the matched word ranges in order, with a zero-based ``start`` and an exclusive
    ``stop``) and the sorted ``item_ids`` of the matched items. Candidates are verified by comparing words, so hash
    collisions do not affect the result.

    Null and empty texts have no words, in either input. Duplicate item ids are reported once, and an item with a null
    id produces spans but is omitted from ``item_ids``. Duplicate documents and null ids each get their own result, and
    other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` returns no rows.

    Document texts are read once and never shuffled. A bounded-size Bloom filter drops nearly all fingerprints that are
    not in the benchmark, and the rest are joined to it, so the benchmark can be of any size. A document is compared
    with each distinct window once, regardless of how many items share that window or its fingerprint.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        col(item_id_col).alias("item_id"),
        _benchmark_windows(item_text_col, window_words).alias("own"),
    )
    item_windows = cut_lineage(
        items.select("item_id", inline_outer("own"))
        .where("width IS NOT NULL")
        .distinct()
    )
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [window_words]
    bloom_filter = BloomFilter.of(item_windows, col("fingerprint"), bits_per_key=256)

    doc_seeds = docs.select(
        col(id_col).alias("doc_id"),
        _extract_seeds(text_col, widths, bloom_filter).alias("scan"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        doc_seeds = cut_lineage(
            doc_seeds.select(
                "doc_id", "scan.*", monotonically_increasing_id().alias("row")
            )
        )
    matches = _merge_hit_spans(
        _match_seeds(doc_seeds.select("row", inline("seeds")), item_windows)
    )
    array_cols = [coalesce(name, array()).alias(name) for name in ("spans", "item_ids")]
    return (
        doc_seeds.drop("seeds")
        .join(matches, "row", "left")
        .select("doc_id", "n_words", *array_cols)
    )


def _winnow(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each ``width``-word window's text index and start, and the start and hash of its minimum-hash k-gram.

    A k-gram spans just over half a window, which selects about a third of the k-grams for ten-word windows.
    """
    gram_size = width // 2 + 1
    text_idx, starts = sliding_windows(offsets, width)
    if not len(starts):
        return text_idx, starts, starts, np.empty(0, np.uint64)
    hashes = rolling_hashes(word_hashes, gram_size)
    gram_starts = (
        starts
        + sliding_window_view(hashes, width - gram_size + 1).argmin(axis=1)[starts]
    )
    return text_idx, starts, gram_starts, hashes[gram_starts]


def _group_by_text(
    chunks: Sequence[tuple[np.ndarray, pa.Array]], n_texts: int
) -> pa.Array:
    """Combine (text indices, values) chunks into one list of values per text."""
    text_idx = np.concatenate([text_idx for text_idx, _ in chunks])
    values = pa.concat_arrays([values for _, values in chunks])
    return to_list_array(
        values.take(np.argsort(text_idx, kind="stable")), text_idx, n_texts
    )


def _benchmark_windows(text_col: str, window_words: int) -> Column:
    """Return a benchmark item's windows, each with its fingerprint and that k-gram's word offset in the window."""

    def process_block(texts: pa.Array) -> pa.Array:
        words = Words(texts, PLAIN_WORD_PATTERN)
        widths = np.clip(np.diff(words.offsets), 1, window_words)
        word_hashes, chunks = words.word_hashes(), []
        for width in np.unique(widths).tolist():
            winnowed = _winnow(word_hashes, words.offsets, width)
            text_idx, starts, gram_starts, hashes = (
                values[widths[winnowed[0]] == width] for values in winnowed
            )
            windows = to_struct_array(
                fingerprint=hashes.view(np.int64),
                width=widths[text_idx],
                window_lead=gram_starts - starts,
                window=words.phrases(starts, starts + width),
            )
            chunks.append((text_idx, windows))
        return _group_by_text(chunks, len(texts))

    window_type = (
        "struct<fingerprint long, width long, window_lead long, window string>"
    )
    return apply_blockwise(
        process_block, text_or_empty(text_col), f"array<{window_type}>"
    )


def _extract_seeds(
    text_col: str, widths: Sequence[int], bloom_filter: BloomFilter
) -> Column:
    """Return a document's word count and seeds: the fingerprints that pass ``bloom_filter``, with their context."""

    def process_block(texts: pa.Array) -> pa.Array:
        words = Words(texts, PLAIN_WORD_PATTERN)
        word_hashes, chunks = words.word_hashes(), []
        for width in widths:
            text_idx, starts, gram_starts, hashes = _winnow(
                word_hashes, words.offsets, width
            )
            # Windows that select the same k-gram are consecutive, and the words they cover form its context.
            first_window = np.flatnonzero(np.diff(gram_starts, prepend=-1))
            first_window = first_window[bloom_filter.passes(hashes[first_window])]
            last_window = (
                np.searchsorted(gram_starts, gram_starts[first_window], side="right")
                - 1
            )
            seeds = to_struct_array(
                fingerprint=hashes[first_window].view(np.int64),
                width=np.full(len(first_window), width),
                context_start=starts[first_window]
                - words.offsets[text_idx[first_window]],
                context_lead=gram_starts[first_window] - starts[first_window],
                context=words.phrases(
                    starts[first_window], starts[last_window] + width
                ),
            )
            chunks.append((text_idx[first_window], seeds))
        return to_struct_array(
            n_words=np.diff(words.offsets), seeds=_group_by_text(chunks, len(texts))
        )

    seed_type = "struct<fingerprint long, width long, context_start long, context_lead long, context string>"
    return apply_blockwise(
        process_block,
        text_or_empty(text_col),
        f"struct<n_words long, seeds array<{seed_type}>>",
    )


def _match_seeds(seeds: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Extend each seed to its candidate windows and keep those that exactly match a benchmark window."""
    gram_offsets = item_windows.select("fingerprint", "width", "window_lead").distinct()
    window_offset = col("context_lead") - col("window_lead")
    words = F.slice(
        split("context", " "), (window_offset + 1).cast("int"), col("width").cast("int")
    )
    start = col("context_start") + window_offset
    window = array_join(words, " ")
    extended = join_spread(
        seeds, gram_offsets, ["fingerprint", "width"], "row", "inner"
    ).where(window_offset >= 0)
    candidates = cut_lineage(
        extended.select("row", "width", start.alias("start"), window.alias("window"))
    )
    items_by_window = item_windows.groupBy("width", "window").agg(
        collect_set("item_id").alias("item_ids")
    )
    hits = join_spread(candidates, items_by_window, ["width", "window"], "row", "inner")
    return hits.selectExpr("row", "item_ids", "start", "start + width AS stop")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into spans."""
    doc_window = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.withColumn(
            "opens_span", when(col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn("span_no", F.sum("opens_span").over(doc_window))
        .groupBy("row", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            ),
            array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
        )
    )
    return spans.groupBy("row").agg(
        array_sort(collect_list("span")).alias("spans"),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
