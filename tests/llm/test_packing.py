import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from tallywright.llm.cutting_stock import plan_bins, plan_cuts, solve_relaxation
from tallywright.llm.packing import build_sequences, pack_documents, place_pieces
from tallywright.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents, generate_text

END, PAD = 1, 70_000


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def assert_contiguous_sequences(pieces: list, sequence_length: int) -> int:
    """Assert that sequences are numbered from 0 and filled from offset 0 without gaps, and return their count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= sequence_length
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_documents_round_trip_through_packed_sequences(
    spark, as_if_large, tokenizer, encode
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n % 90)) for n in range(200)],
        *[(n, "a third of all") for n in range(200, 300)],
    ]
    rows.append((300, "a " * 255))
    placed = pack_documents(
        documents(spark, rows), tokenizer, sequence_length=128, end_id=END
    )
    pieces = placed.collect()
    assert (
        assert_contiguous_sequences(pieces, 128)
        <= sum(piece.length for piece in pieces) / 128 + 2
    )

    sequence_rows = build_sequences(placed, sequence_length=128, pad_id=PAD).collect()
    sequences = {row.sequence_id: ids_of(row.ids) for row in sequence_rows}
    unpacked = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            sequences[p.sequence_id][p.offset :][: p.length],
        )
        for p in pieces
    ]
    assert count_rows(unpacked) == count_rows(
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, text in rows
        for ids in [[*encode(text), END]]
        for start in range(0, len(ids), 128)
    )


@pytest.mark.parametrize("digest, expected", [(None, bytes), (crc32, zlib.crc32)])
def test_splits_duplicates_just_over_half_sequence_length_to_fill_gaps(
    spark, tokenizer, encode, digest, expected
):
    duplicate_text = " ".join(str(n * n % 7) for n in range(1029))
    texts = {
        n: duplicate_text if n % 3 == 0 else generate_text(n, n % 40)
        for n in range(600)
    }
    docs = documents(spark, list(texts.items()))
    pieces = pack_documents(
        docs, tokenizer, sequence_length=2048, end_id=END, digest=digest
    ).collect()
    assert assert_contiguous_sequences(pieces, 2048) * 2048 < 1.03 * sum(
        piece.length for piece in pieces
    )
    assert 600 < len(pieces) <= 700

    covered_tokens = Counter()
    for piece in sorted(pieces):
        ids = np.array([*encode(texts[piece.doc_id]), END], "<u4")
        assert (
            piece.start == covered_tokens[piece.doc_id]
            and piece.length > 0
            and piece.doc_tokens == len(ids)
        )
        assert piece.ids == expected(ids[piece.start :][: piece.length].tobytes())
        covered_tokens[piece.doc_id] += piece.length
    assert covered_tokens == {
        doc_id: len(encode(text)) + 1 for doc_id, text in texts.items()
    }


def test_rounded_lengths_never_overflow_sequence(spark):
    rows = [(n, 0, 1 + n * 37 % 1001, -1, "kept") for n in range(1001)]
    pieces = create_small_df(
        spark, rows, "doc_id long, start long, length long, offset long, size string"
    )
    placed = place_pieces(pieces, sequence_length=1001, length_classes=100).collect()
    assert count_rows(
        (piece.doc_id, piece.length, piece.size) for piece in placed
    ) == count_rows((n, k, s) for n, _, k, _, s in rows)
    assert assert_contiguous_sequences(placed, 1001) < 510


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (0, 0, 4, bytes(16)),
        (1, 0, 5, bytes(20)),
        (1, 0, 5, bytes(20)),
        (None, 0, 1, bytes(4)),
        (1, 5, 1, None),
    ]
    placed = create_small_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequence_rows = sorted(
        build_sequences(placed, sequence_length=8, pad_id=PAD).collect()
    )
    assert [ids_of(row.ids) for row in sequence_rows] == [[0] * 4, [0] * 5 + [PAD] * 3]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(
        documents(spark, []), tokenizer, sequence_length=8, end_id=END
    ).isEmpty()


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="length"):
        place_pieces(
            create_small_df(spark, [(1, 0, 9)], "doc_id long, start long, length long"),
            sequence_length=8,
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30) | st.integers(0, 10**11)))
def test_plan_bins_places_every_piece_exactly_once(histogram):
    placed = Counter()
    for pattern, bins in plan_bins(histogram, 40).items():
        assert bins > 0 and sum(size * pieces for size, pieces in pattern) <= 40
        placed.update({size: pieces * bins for size, pieces in pattern})
    assert placed == +Counter(histogram)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30) | st.integers(0, 10**11)))
def test_plan_cuts_places_every_part_exactly_once(histogram):
    cuts, plan = plan_cuts(histogram, 40, max_waste=0.01)
    uncut = Counter(histogram)
    parts = Counter()
    placed = Counter()
    for cut, pieces in cuts.items():
        uncut[sum(cut)] -= pieces
        parts.update({size: count * pieces for size, count in Counter(cut).items()})
    for pattern, bins in plan.items():
        placed.update({size: pieces * bins for size, pieces in pattern})
    assert min(uncut.values(), default=0) >= 0 and placed == uncut + parts


@pytest.mark.parametrize("size", [103, 129, 171, 257, 300, 400, 490])
def test_uniform_piece_size_stays_within_max_waste(size):
    _, plan = plan_cuts({size: 10**9}, 512, max_waste=0.01)
    assert 0.99 * sum(plan.values()) * 512 <= size * 10**9


def test_does_not_cut_pieces_that_fill_bin_exactly():
    assert plan_cuts({300: 1000, 212: 1000}, 512, max_waste=0.01) == (
        {},
        {((300, 1), (212, 1)): 1000},
    )


def test_column_generation_reaches_known_optima_that_first_fit_misses():
    # Cases from Chvátal's "Linear Programming" and Johnson's worst case for first-fit decreasing (11/9 of optimal).
    _, bins = solve_relaxation(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), capacity=100, gap=0
    )
    assert bins.sum() == pytest.approx(452.25)
    assert (
        sum(plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100).values()) == 9000
    )


def test_planning_does_not_hang_after_fork():
    script = (
        "from tallywright.llm.cutting_stock import plan_bins\n"
        "import os\n"
        "os.wait() if os.fork() else os._exit(0)\n"
        "plan_bins(dict.fromkeys(range(1, 129), 5), 128)"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )
