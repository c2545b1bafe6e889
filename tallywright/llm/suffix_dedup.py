"""Exact substring deduplication with suffix arrays (Lee et al., 2022), without shuffling every suffix.

A *window* is a suffix truncated to the comparison length. Each window selects an *anchor* (a minimizer), a shorter
substring determined only by the window's bytes. Equal windows therefore have equal anchors at the same *lead*, the
offset from the start of the window. Adjacent windows usually select the same anchor and form a *run*. Two suffix arrays
are built, both with ``suffix_sort``:

1. one over all anchors in the corpus, where adjacent entries identify duplicate anchors;
2. one over all windows with a duplicate anchor, where adjacent entries identify duplicate windows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywright.llm.blocks import sizes_to_offsets, ranges, limit_arrow_batch_size
from tallywright.llm.bloom import may_be_among
from tallywright.llm.columns import select_id_and_text
from tallywright.llm.shuffles import salt_column, materialize
from tallywright.llm.suffix_sort import sort_suffixes, as_word_view

ANCHORS_PER_TASK = 2**19
MAX_GROUP_RUNS = 2**9

_SCAN_BATCH_SIZE = 2**16
_SORT_BATCH_SIZE = 2**17
_SPLIT_FACTOR = 6

# A run covers the windows of a text (``row``) that start in ``[start, stop)``. Null ``bytes`` marks a known duplicate.
_RUNS_SCHEMA = "row long, start int, stop int, lead int, bytes binary"


class _WindowShape(NamedTuple):
    """Window and anchor lengths in bytes."""

    window: int
    anchor: int

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    as_text: bool = False,
    anchor_bytes: int | None = None,
    anchors_per_task: int = ANCHORS_PER_TASK,
    max_group_runs: int = MAX_GROUP_RUNS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across texts.

    Returns ``doc_id``, ``n_bytes`` (in UTF-8), ``spans`` (the maximal removed ranges in order, with 0-based ``start``
    and exclusive ``stop``) and the ``kept`` bytes for each input row. All occurrences are removed, including
    overlapping ones. A span may split a multibyte character, so ``kept`` is binary. With ``as_text`` it is a string
    instead and partially removed characters are dropped; ``spans`` is unaffected.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Matches never cross text
    boundaries. Duplicate rows match each other and, like null ids, each get their own output row. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.

    The tuning arguments only affect performance. A larger ``anchor_bytes`` (a quarter of ``min_bytes`` by default)
    shuffles more data for the first suffix array and less for the second. Each task sorts about ``anchors_per_task``
    anchors, and the windows of an anchor with more than ``max_group_runs`` runs are split across tasks.
    """
    shape = _WindowShape(
        min_bytes, max(min_bytes // 4, 1) if anchor_bytes is None else anchor_bytes
    )
    if (
        not 1 <= shape.anchor <= shape.window
        or anchors_per_task < 1
        or max_group_runs < 2
    ):
        raise ValueError(
            "An anchor has from 1 to min_bytes bytes, a task takes an anchor, and a group two runs."
        )
    texts_df = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        octet_length("text").cast("long").alias("n_bytes"),
        col("text").cast("binary").alias("bytes"),
    )
    texts_df = materialize(texts_df, "texts", compression="zstd")
    with limit_arrow_batch_size(docs.sparkSession):
        candidates_df = materialize(
            _merge_spans(_find_repeated_anchors(texts_df, shape, anchors_per_task)),
            "suspects",
        )
        duplicates_df = _find_repeated_windows(
            _extract_candidate_spans(texts_df, candidates_df, shape),
            shape,
            max_group_runs,
        )
        spans_df = materialize(
            _merge_spans(
                duplicates_df.withColumn("stop", col("stop") + shape.window - 1)
            ),
            "spans",
        )

    # Texts with nothing to remove, which is most of a corpus, bypass the shuffle.
    may_have_spans = may_be_among(spans_df, "row", col("row"))
    joined_df = texts_df.where(may_have_spans).join(spans_df, "row", "left")
    return (
        joined_df.unionByName(texts_df.where(~may_have_spans), allowMissingColumns=True)
        .withColumn("spans", coalesce("spans", array()))
        .select("doc_id", "n_bytes", "spans", _remove_spans(as_text).alias("kept"))
    )


def _find_repeated_anchors(
    texts_df: DataFrame, shape: _WindowShape, anchors_per_task: int
) -> DataFrame:
    """Return the runs whose anchor occurs at more than one position.

    Each task sorts one range partition of the suffix array. The partition key includes the position, so a frequent
    anchor is spread evenly over many partitions. Only a partition's first and last anchors can match across partitions.
    """
    estimated_anchors = (
        2 * (texts_df.agg(F.sum("n_bytes")).first()[0] or 0) // (shape.leads + 1)
    )
    n_partitions = max(
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        estimated_anchors // anchors_per_task + 1,
    )

    def find_duplicate_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null())
            buffered.append(batch.filter(batch["bytes"].is_valid()))
        if not sum(map(len, buffered)):
            return
        runs = pa.concat_batches(buffered)
        buffered.clear()
        data, offsets = _flatten_binary(runs["bytes"])
        suffix_array, ties = sort_suffixes(data, offsets[:-1], shape.anchor)
        duplicates = runs.drop_columns("bytes").take(
            suffix_array[_tie_mask(ties)] // shape.anchor
        )
        yield duplicates.append_column("bytes", pa.nulls(len(duplicates), pa.binary()))
        yield runs.take(np.unique(suffix_array[[0, -1]]) // shape.anchor)

    anchors_df = _extract_runs(
        texts_df.withColumn("start", lit(0)), shape, whole=False
    ).drop("lead")
    partitioned_df = anchors_df.repartitionByRange(
        n_partitions, "bytes", "row", "start"
    )
    candidates_df = materialize(
        partitioned_df.mapInArrow(find_duplicate_anchors, anchors_df.schema), "anchors"
    )
    boundaries_df = candidates_df.where("bytes IS NOT NULL").withColumn(
        "ranges", count("*").over(Window.partitionBy("bytes"))
    )
    return candidates_df.where("bytes IS NULL").union(
        boundaries_df.where("ranges > 1").drop("ranges")
    )


def _extract_candidate_spans(
    texts_df: DataFrame, candidates_df: DataFrame, shape: _WindowShape
) -> DataFrame:
    """Extract the bytes covered by each span of windows in ``candidates_df``."""
    spans_df = texts_df.where(may_be_among(candidates_df, "row", col("row"))).join(
        candidates_df, "row"
    )
    bytes_sql = (
        f"substring(bytes, span.start + 1, span.stop - span.start + {shape.window - 1})"
    )
    return spans_df.selectExpr(
        "row",
        f"inline(transform(spans, span -> struct(span.start AS start, {bytes_sql} AS bytes)))",
    )


def _find_repeated_windows(
    segments_df: DataFrame, shape: _WindowShape, max_group_runs: int
) -> DataFrame:
    """Return the duplicate windows in ``segments_df`` as spans of their start positions."""

    def find_duplicate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for runs in _rebatch_by_core(batches):
            data, offsets = _flatten_binary(runs["bytes"])
            n_windows = np.diff(offsets) - shape.window + 1
            suffix_array, ties = sort_suffixes(
                data, ranges(offsets[:-1], n_windows), shape.window
            )
            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[suffix_array[_tie_mask(ties)]] = True
            boundaries = np.union1d(np.flatnonzero(np.diff(is_duplicate)) + 1, offsets)
            starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
            stops = boundaries[1:][is_duplicate[boundaries[:-1]]]
            run_indices = np.searchsorted(offsets, starts, side="right") - 1
            shift = runs["start"].to_numpy()[run_indices] - offsets[run_indices]
            positions = {
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
            yield pa.record_batch({"row": runs["row"].take(run_indices), **positions})

    runs = _in_small_groups(
        _extract_runs(segments_df, shape, whole=True), shape, max_group_runs
    )
    partitioned_df = (
        runs.where("bytes IS NOT NULL").repartition("core").sortWithinPartitions("core")
    )
    duplicates_df = partitioned_df.mapInArrow(
        find_duplicate_windows, "row long, start int, stop int"
    )
    return duplicates_df.union(
        runs.where("bytes IS NULL").select(*duplicates_df.columns)
    )


def _in_small_groups(
    runs: DataFrame, shape: _WindowShape, max_group_runs: int
) -> DataFrame:
    """Add ``core``, a grouping hash shared by equal windows and by at most ``max_group_runs`` runs with non-null bytes.

    Windows with the same anchor and leads in the same band share a substring, which is what gets hashed. Initially
    one band covers all leads and that substring is the anchor. Oversized groups are split into narrower bands, whose
    longer shared substrings are more selective. With a band width of one, the substring is the entire window.
    """
    band, completed_df = 1, None
    while band < shape.leads:
        band *= _SPLIT_FACTOR
    while True:
        band_start_sql = f"lead - lead % {band}"
        shared_bytes_sql = f"substring(bytes, lead % {band} + 1, {shape.window + 1} - least({band}, {shape.leads} - ({band_start_sql})))"
        keyed_df = runs.withColumn(
            "core", expr(f"xxhash64({band}, {band_start_sql}, {shared_bytes_sql})")
        )
        runs = materialize(keyed_df, "runs", compression="zstd")
        group_sizes_df = runs.where("bytes IS NOT NULL").groupBy("core").count()
        hot_keys_df = materialize(
            group_sizes_df.where(col("count") > max_group_runs), "crowded-cores"
        )
        if hot_keys_df.isEmpty():
            return completed_df.union(runs) if completed_df else runs
        is_hot_key = col("bytes").isNotNull() & may_be_among(
            hot_keys_df, "core", col("core")
        )
        completed_df = (
            completed_df.union(runs.where(~is_hot_key))
            if completed_df
            else runs.where(~is_hot_key)
        )
        capped_df = _limit_duplicate_runs(
            _limit_duplicate_runs(
                runs.where(is_hot_key), salt_column(runs.sparkSession, "row", "start")
            )
        )
        if band == 1:
            return completed_df.union(capped_df)
        # Known duplicates need no further work, so at most two copies of each run are split, however many existed.
        capped_df = materialize(capped_df, "thinned-runs", compression="zstd")
        completed_df = completed_df.union(capped_df.where("bytes IS NULL"))
        band //= _SPLIT_FACTOR
        runs = _cut_to_bands(capped_df.where("bytes IS NOT NULL"), band, shape)


def _limit_duplicate_runs(runs: DataFrame, *salt: Column) -> DataFrame:
    """Keep ``bytes`` on two copies of each run, enough to detect a match, and mark the rest as known duplicates."""
    null_salt = when(col("bytes").isNull(), xxhash64("row", "start"))
    row_num = row_number().over(
        Window.partitionBy("bytes", null_salt, *salt).orderBy("row", "start")
    )
    return runs.withColumn("bytes", when(row_num <= 2, col("bytes")))


def _cut_to_bands(runs: DataFrame, band: int, shape: _WindowShape) -> DataFrame:
    """Split runs wherever the lead, which decreases by one per window, crosses a band boundary."""
    bands_sql = f"sequence((lead - (stop - start) + 1) DIV {band}, lead DIV {band})"
    return (
        runs.selectExpr("*", f"explode({bands_sql}) AS band")
        .selectExpr(
            "*",
            f"int(greatest(lead - (band + 1) * {band} + 1, 0)) AS skipped",
            f"int(least(lead - band * {band} + 1, stop - start)) AS reached",
        )
        .selectExpr(
            "row",
            "start + skipped AS start",
            "start + reached AS stop",
            "lead - skipped AS lead",
            f"substring(bytes, skipped + 1, reached - skipped + {shape.window - 1}) AS bytes",
        )
    )


def _extract_runs(
    segments_df: DataFrame, shape: _WindowShape, whole: bool
) -> DataFrame:
    """Extract the runs in ``segments_df``, with full window bytes if ``whole`` and only anchor bytes otherwise."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flatten_binary(batch["bytes"])
            for block_start in range(0, len(data) - shape.window + 1, _SCAN_BATCH_SIZE):
                block = data[
                    block_start : block_start + _SCAN_BATCH_SIZE + shape.window - 1
                ]
                text_indices, starts, stops, anchors = _find_anchor_runs(
                    block, offsets - block_start, shape
                )
                bounds = (
                    (starts, stops + shape.window - 1)
                    if whole
                    else (anchors, anchors + shape.anchor)
                )
                shift = (
                    batch["start"].to_numpy()[text_indices]
                    + block_start
                    - offsets[text_indices]
                )
                positions = {
                    "start": starts + shift,
                    "stop": stops + shift,
                    "lead": anchors - starts,
                }
                yield pa.record_batch(
                    {
                        "row": batch["row"].take(text_indices),
                        **{
                            name: values.astype(np.int32)
                            for name, values in positions.items()
                        },
                        "bytes": _slice_first_two_copies(block.tobytes(), *bounds),
                    }
                )

    return segments_df.select("row", "start", "bytes").mapInArrow(
        scan_partition, _RUNS_SCHEMA
    )


def _find_anchor_runs(
    block: np.ndarray, offsets: np.ndarray, shape: _WindowShape
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, exclusive stop and anchor position of each run in a block of texts.

    A window's anchor starts at the position that minimizes a hash of up to eight bytes. Ties go to the leftmost.
    """
    n_positions = len(block) - shape.anchor + 1
    position_bits = np.uint64((_SCAN_BATCH_SIZE + shape.leads).bit_length())
    ranks = as_word_view(block, "<")[:n_positions] << np.uint64(
        8 * max(8 - shape.anchor, 0)
    )
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks = (ranks >> position_bits << position_bits) | np.arange(
        n_positions, dtype=np.uint64
    )
    width = 1
    while step := min(width, shape.leads - width):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step

    text_bounds = np.clip(np.append(offsets, offsets - shape.window + 1), 0, len(ranks))
    boundaries = np.union1d(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1, text_bounds)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + shape.window <= offsets[text_indices + 1]
    starts = boundaries[:-1][in_bounds]
    return (
        text_indices[in_bounds],
        starts,
        boundaries[1:][in_bounds],
        (ranks[starts] % (np.uint64(1) << position_bits)).astype(np.int64),
    )


def _slice_first_two_copies(
    block: bytes, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Slice a block, replacing the third and later copies of each slice (common in repetitive text) with null."""
    slices = pa.array(
        [block[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )
    codes = slices.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    is_extra_copy = np.zeros(len(codes), bool)
    is_extra_copy[order[2:]] = codes[order[2:]] == codes[order[:-2]]
    return pc.if_else(is_extra_copy, None, slices)


def _rebatch_by_core(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch runs sorted by ``core`` into batches of about ``_SORT_BATCH_SIZE`` windows, never splitting a group."""
    remainder = []
    for batch in batches:
        runs = pa.concat_batches([*remainder, batch])
        cores = runs["core"].to_numpy()
        window_offsets = sizes_to_offsets(
            pc.subtract(runs["stop"], runs["start"]).to_numpy()
        )
        group_starts = np.append(0, np.flatnonzero(cores[1:] != cores[:-1]) + 1)
        split_points = group_starts[
            np.flatnonzero(
                np.diff(window_offsets[group_starts] // _SORT_BATCH_SIZE, prepend=-1)
            )
        ].tolist()
        yield from (
            runs[start:stop] for start, stop in zip(split_points, split_points[1:])
        )
        remainder = [runs[split_points[-1] :]]
    yield from filter(len, remainder)


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a binary array, which must not contain nulls."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([values]).buffers()[2] or b"", np.uint8)[
            : offsets[-1]
        ],
        offsets,
    )


def _tie_mask(ties: np.ndarray) -> np.ndarray:
    """Return a mask of the suffix array entries that equal the previous or next entry."""
    return ties | np.append(ties[1:], False)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted ``spans`` array per text."""
    window_spec = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.select(
            "row",
            "start",
            "stop",
            when(col("start") <= prev_max_stop, 0).otherwise(1).alias("opens"),
        )
        .withColumn("span_no", F.sum("opens").over(window_spec))
        .groupBy("row", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(as_text: bool) -> Column:
    """Return ``bytes`` with ``spans`` removed. Casts between string and binary preserve every byte."""
    starts = concat(array(lit(0)), "spans.stop")
    stops = concat("spans.start", array(length("bytes")))
    if as_text:
        starts = transform(starts, lambda place: _character_boundary(place, 1))
        stops = transform(stops, lambda place: _character_boundary(place, -1))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: col("bytes").substr(start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("string" if as_text else "binary")


def _character_boundary(place: Column, direction: int) -> Column:
    """Snap the offset ``place`` to the nearest UTF-8 character boundary in ``bytes``, searching in ``direction``."""
    *candidates, fallback = (place + direction * distance for distance in range(4))
    boundaries = [
        when(~col("bytes").substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    ]
    return coalesce(*boundaries, fallback)
