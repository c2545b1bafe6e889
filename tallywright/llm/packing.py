"""Pack documents into fixed-length training sequences with little padding and few splits."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallywright.llm.blocks import (
    BATCH_BYTES,
    ids_to_binary,
    to_list_array,
    map_blocks,
    sizes_to_parent_indices,
    ranges,
    limit_arrow_batch_size,
    to_struct_array,
)
from tallywright.llm.columns import select_id_and_text
from tallywright.llm.cutting_stock import Cut, Pattern, plan_bins, plan_cuts
from tallywright.llm.shuffles import join_spread, bloom_semi_join, materialize
from tallywright.llm.tokenizer import Tokenizer
from tallywright.operators.ordered import with_sequential_ids
from tallywright.session import cut_lineage, create_small_df

LENGTH_CLASSES = 512


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    sequence_length: int,
    end_id: int,
    max_waste: float = 0.01,
    length_classes: int = LENGTH_CLASSES,
    digest: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign those to sequences; see ``cut_documents`` and ``place_pieces``.

    Some length distributions pack poorly, such as many copies of a text just over half a sequence long. If this would
    waste more than ``max_waste`` of the sequences, some pieces are split further to fill the gaps.

    If given, ``digest`` (for example a checksum) replaces ``ids`` before they are materialized or shuffled. Documents
    that need further splitting are then re-tokenized, so their contents must not change between reads.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    to_pieces = partial(
        cut_documents,
        tokenizer=tokenizer,
        sequence_length=sequence_length,
        end_id=end_id,
    )

    def apply_digest(pieces: DataFrame) -> DataFrame:
        return pieces.withColumn("ids", digest(col("ids"))) if digest else pieces

    def restore_token_ids(to_split: DataFrame) -> DataFrame:
        # Wrap doc_id in a struct to make the join key null-safe.
        keyed_texts = texts.withColumn("name", struct("doc_id"))
        split_keys = to_split.select(struct("whole.doc_id").alias("name"))
        retokenized = to_pieces(bloom_semi_join(keyed_texts, split_keys, "name"))
        lookup = apply_digest(retokenized.withColumn("plain", struct("*"))).select(
            struct(*retokenized.columns).alias("whole"), "plain"
        )
        matched = join_spread(
            cut_lineage(to_split),
            lookup.dropDuplicates(["whole"]),
            ["whole"],
            "piece",
            "inner",
        )
        return matched.withColumn("whole", col("plain"))

    staged = _StagedPieces(
        apply_digest(to_pieces(texts)), sequence_length, length_classes
    )
    cuts, plan = plan_cuts(staged.histogram, staged.capacity, max_waste)
    if cuts:
        unchanged, to_split = staged.chosen_for(cuts)
        parts = _split_pieces(restore_token_ids(to_split) if digest else to_split)
        staged = _StagedPieces(
            unchanged.unionByName(apply_digest(parts)), sequence_length, length_classes
        )
    return staged.placed(plan)


def cut_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    sequence_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split texts longer than a sequence into full pieces and a remainder.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, encoded as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows and rows with null ids are treated as separate documents, other columns are ignored, and
    empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence has at least one token.")

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.ids(texts, end_id)
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // sequence_length)
        doc_indices = sizes_to_parent_indices(piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
        bounds = np.append(offsets[doc_indices] + starts, len(ids))
        pieces = to_struct_array(
            start=starts,
            length=np.diff(bounds),
            doc_tokens=doc_tokens[doc_indices],
            ids=ids_to_binary(ids, bounds),
        )
        return to_list_array(pieces, doc_indices, len(texts))

    result_type = "array<struct<start long, length long, doc_tokens long, ids binary>>"
    split_docs = map_blocks(
        tokenize_and_split,
        select_id_and_text(docs, id_col, text_col),
        "text",
        result_type,
        BATCH_BYTES,
    )
    return split_docs.select("doc_id", inline("text"))


def place_pieces(
    pieces: DataFrame, *, sequence_length: int, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``. Other columns are
    preserved, but any existing placement is overwritten. Lengths are rounded up into ``length_classes`` size buckets,
    and the cutting-stock planner needs only their histogram; more buckets mean less padding but slower planning. Pieces
    of each size are then ranked by ``doc_id`` and ``start`` and assigned to the plan's slots in that order; ties are
    interchangeable.
    """
    staged = _StagedPieces(pieces, sequence_length, length_classes)
    return staged.placed(plan_bins(staged.histogram, staged.capacity))


def build_sequences(
    placed: DataFrame, *, sequence_length: int, pad_id: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Concatenate placed pieces into training sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens`` (excluding padding), ``offsets`` (piece start
    positions, for the attention mask) and ``ids``, padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    Each column in ``carry``, such as ``doc_id``, is collected into an array column whose name has an ``s`` appended.

    Pieces are deduplicated, and those with a null placement or null ids are dropped. Other columns are ignored, and
    empty input returns no rows.
    """
    pieces = array_distinct(
        sort_array(collect_list(struct("offset", *carry, "length", "ids")))
    )
    grouped = (
        placed.dropna(subset=["sequence_id", "offset", "length", "ids"])
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumn(
            "n_tokens",
            expr("aggregate(pieces.length, 0L, (total, length) -> total + length)"),
        )
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    array_cols = [col("pieces")[name].alias(f"{name}s") for name in ("offset", *carry)]
    return grouped.select(
        "sequence_id", "n_tokens", *array_cols, padded_ids.alias("ids")
    )


def _split_pieces(to_split: DataFrame) -> DataFrame:
    """Split each ``whole`` piece into one row per entry in its ``parts`` array."""
    part_offset = col("skipped")
    length = least("room", col("length") - part_offset)
    ids = col("ids").substr((4 * part_offset + 1).cast("int"), (4 * length).cast("int"))
    updated_cols = {"start": col("start") + part_offset, "length": length, "ids": ids}
    return (
        to_split.select("whole.*", inline("parts"))
        .withColumns(updated_cols)
        .drop("skipped", "room")
    )


class _StagedPieces:
    """Pieces materialized to shared storage, with a size histogram. Sizes and capacity are in units of ``_unit`` tokens."""

    def __init__(self, pieces: DataFrame, sequence_length: int, length_classes: int):
        self._unit = -(-sequence_length // length_classes)
        self.capacity = sequence_length // self._unit
        size = least(
            expr(f"(length + {self._unit - 1}) div {self._unit}"), lit(self.capacity)
        )
        piece_struct = struct(*pieces.drop("sequence_id", "offset").columns).alias(
            "whole"
        )
        with limit_arrow_batch_size(pieces.sparkSession):
            self._stored = materialize(
                pieces.select(
                    monotonically_increasing_id().alias("piece"), piece_struct
                ),
                "pieces",
                "zstd",
            )
        self._sized = self._stored.select(
            "piece", "whole.doc_id", "whole.start", "whole.length"
        ).withColumn("size", when(col("length").between(1, sequence_length), size))
        self.histogram = dict(self._sized.groupBy("size").count().collect())
        if None in self.histogram:
            raise ValueError(f"Pieces must have a length from 1 to {sequence_length}.")

    def placed(self, plan: Mapping[Pattern, int]) -> DataFrame:
        """Return the pieces with ``sequence_id`` and ``offset`` assigned according to ``plan``."""
        allocations = [
            (size, n_pieces * n_sequences, first_sequence, n_pieces)
            for (pattern, n_sequences), first_sequence in zip(
                plan.items(), accumulate(plan.values(), initial=0)
            )
            for size, n_pieces in pattern
        ]
        preceding_rows = (
            Window.partitionBy("sequence_id")
            .orderBy(desc("rank"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        placements = (
            self._dealt(allocations, "first_sequence long, per_sequence long")
            .withColumn(
                "sequence_id",
                expr("first_sequence + (rank - first_rank) div per_sequence"),
            )
            .select(
                "piece",
                "sequence_id",
                zeroifnull(F.sum("length").over(preceding_rows)).alias("offset"),
            )
        )
        return self._stored.join(placements, "piece").select(
            "whole.*", "sequence_id", "offset"
        )

    def chosen_for(self, cuts: Mapping[Cut, int]) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged pieces and the pieces selected for ``cuts``, the latter as ``whole`` with its ``parts``."""
        allocations = [
            (
                sum(cut),
                n_pieces,
                [
                    (start * self._unit, size * self._unit)
                    for start, size in zip(accumulate((0, *cut)), cut)
                ],
            )
            for cut, n_pieces in cuts.items()
        ]
        to_split = self._dealt(
            allocations, "parts array<struct<skipped long, room long>>"
        ).select("piece", "parts")
        return self._stored.join(to_split, "piece", "left_anti").select(
            "whole.*"
        ), self._stored.join(to_split, "piece")

    def _dealt(self, allocations: Sequence[tuple], value_schema: str) -> DataFrame:
        """Assign pieces by ``rank`` to ``allocations``: tuples of size, piece count and the values for ``value_schema``."""
        sizes = sorted(self.histogram)
        next_rank = dict(
            zip(sizes, accumulate((self.histogram[size] for size in sizes), initial=0))
        )
        rows = []
        for size, n_pieces, *values in allocations:
            rows.append((size, next_rank[size], n_pieces, *values))
            next_rank[size] += n_pieces
        # Safe to broadcast: a plan has only a few allocations per size, regardless of the number of pieces.
        schema = f"share_size long, first_rank long, ranks long, {value_schema}"
        allocations_df = broadcast(
            create_small_df(self._stored.sparkSession, rows, schema)
        )
        ranked = with_sequential_ids(
            self._sized, "rank", ["size", "doc_id", "start", "length"], after=-1
        )
        in_rank_range = (col("rank") - col("first_rank")).between(0, col("ranks") - 1)
        return ranked.join(
            allocations_df, (col("size") == col("share_size")) & in_rank_range
        )
