import random
from collections import Counter
from itertools import compress, groupby, pairwise

import numpy as np
import pytest

from tallywright.llm import suffix_dedup
from tallywright.llm.suffix_dedup import remove_repeated_substrings
from tallywright.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    generate_text,
)


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Compute the expected output of ``remove_repeated_substrings`` by counting every ``width``-byte substring."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if substring_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in runs],
                remaining_bytes,
            )
        )
    return results


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\x80\xff", bytes(range(256))]
)
@pytest.mark.parametrize(
    ("depth", "shallow_bytes"),
    [(1, 16), (7, 16), (8, 16), (21, 16), (50, 0), (200, 32)],
)
def test_sort_suffixes_sorts_and_flags_ties(alphabet, depth, shallow_bytes):
    rng = random.Random(depth)
    phrases = [bytes(rng.choices(alphabet, k=rng.randint(1, 150))) for _ in range(6)]
    text = b"".join(rng.choices(phrases, k=60))
    starts = np.array(
        rng.sample(range(len(text) - depth + 1), (len(text) - depth) // 2)
    )
    sorted_starts, is_tied = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, depth, shallow_bytes
    )
    prefixes = [text[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == sorted(starts) and prefixes == sorted(prefixes)
    assert is_tied.tolist() == [
        previous == current for previous, current in zip([None, *prefixes], prefixes)
    ]


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    passage = "".join(random.Random(1).choices("0123456789", k=600))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 80)}<{passage[:200]}>{generate_text(2, 80)}"),
        (2, f"[{passage[:200]}]{generate_text(3, 80)}({passage[200:399]})"),
        (3, passage[200:399]),
        (4, passage[400:500]),
        (5, passage[500:]),
        (6, f"{generate_text(4, 50)}{passage[400:]}"),
        (7, "z" * 201),
        (8, "y" * 200),
        (9, "né " * 400 + generate_text(5, 30)),
        (10, f"{generate_text(6, 60, 'east')}а"),
        (11, f"{generate_text(6, 60, 'east')}б"),
        (12, LONG_TEXT[60_000:140_000]),
    ]
    assert count_rows(remove_repeated_substrings(documents(spark, rows))) == count_rows(
        brute_force_remove_repeats(rows, 200)
    )


@pytest.mark.parametrize(
    ("width", "anchor_bytes"), [(1, None), (9, 9), (12, 2), (60, None)]
)
def test_result_is_independent_of_partitioning_and_tuning(
    spark, as_if_large, width, anchor_bytes
):
    rng = random.Random(width)
    phrases = [generate_text(seed, rng.randint(1, 12)) for seed in range(12)]
    rows = [
        (n, "".join(rng.choices(phrases, k=rng.randint(0, 5))) + chr(0x100 + n))
        for n in range(120)
    ]
    options = dict(
        min_bytes=width,
        anchor_bytes=anchor_bytes,
        anchors_per_task=2000,
        max_group_runs=3,
    )
    assert count_rows(
        remove_repeated_substrings(documents(spark, rows).repartition(8), **options)
    ) == count_rows(brute_force_remove_repeats(rows, width))


def test_group_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    rows = [
        (
            n,
            f"{generate_text(n, 40)}{generate_text(0, 60, 'north')}{generate_text(-n, 40, 'east')}",
        )
        for n in range(300)
    ]
    original_fn = suffix_dedup._in_small_groups
    grouped_dfs = []

    def spy(*args):
        grouped_dfs.append(original_fn(*args))
        return grouped_dfs[0]

    monkeypatch.setattr(suffix_dedup, "_in_small_groups", spy)
    assert count_rows(
        remove_repeated_substrings(documents(spark, rows), max_group_runs=20)
    ) == count_rows(brute_force_remove_repeats(rows, 200))
    assert (
        grouped_dfs[0]
        .where("bytes IS NOT NULL")
        .groupBy("core")
        .count()
        .where("count > 20")
        .isEmpty()
    )


def test_at_most_two_copies_of_a_run_are_split_into_bands(spark, monkeypatch):
    rows = [(n, generate_text(0, 60)) for n in range(40)]
    original_fn = suffix_dedup._cut_to_bands
    captured_runs = []

    def spy(runs, *args):
        captured_runs.append(runs)
        return original_fn(runs, *args)

    monkeypatch.setattr(suffix_dedup, "_cut_to_bands", spy)
    result_df = remove_repeated_substrings(
        documents(spark, rows).repartition(8), max_group_runs=3
    )
    assert count_rows(result_df) == count_rows(brute_force_remove_repeats(rows, 200))
    assert captured_runs[0].groupBy("start").count().where("count > 2").isEmpty()


@pytest.mark.parametrize("width", [2, 7])
def test_as_text_drops_partially_removed_characters(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("aéèжщ漢漣😀😁😐", k=rng.randint(0, 14))))
        for n in range(3 * width)
    ]
    rows += [(50, None), (None, "q𐀀𐁀z"), (52, "Twice."), (52, "Twice.")]
    # The multi-byte characters on either side of the shared word differ only in their outermost byte.
    rows += [(53, "x\U00010000-same-😁"), (54, "y\U00050000-same-😐")]
    expected = []
    for (doc_id, n_bytes, spans, _), (_, text) in zip(
        brute_force_remove_repeats(rows, width), rows
    ):
        char_offsets = [
            len((text or "")[:n].encode()) for n in range(len(text or "") + 1)
        ]
        is_intact = [
            all(char_end <= start or end <= char_start for start, end in spans)
            for char_start, char_end in pairwise(char_offsets)
        ]
        expected.append(
            (doc_id, n_bytes, spans, "".join(compress(text or "", is_intact)))
        )
    assert [row[3].encode() for row in expected] != [
        row[3] for row in brute_force_remove_repeats(rows, width)
    ]
    assert count_rows(
        remove_repeated_substrings(
            documents(spark, rows), min_bytes=width, as_text=True
        )
    ) == count_rows(expected)


def test_handles_empty_input_and_rejects_invalid_anchor_length(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="anchor"):
        remove_repeated_substrings(documents(spark, []), min_bytes=5, anchor_bytes=6)
