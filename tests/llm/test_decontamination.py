import random
from itertools import groupby

import pytest

from tallywright.llm import decontamination
from tallywright.llm.decontamination import find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    split_words,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_window_matches(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(len(item), window_words)
        ngrams = {
            tuple(item[n : n + width]) for n in range(len(item) - width + 1) if width
        }
        for start in (
            n for n in range(len(words)) if tuple(words[n : n + width]) in ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_item_ids.add(item_id)
    spans = [
        list(span)
        for is_match, span in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    return (
        len(words),
        [(span[0], span[-1] + 1) for span in spans],
        sorted(matched_item_ids - {None}),
    )


def assert_matches_brute_force(
    spark, rows: list[tuple], items: list[tuple], window_words: int = 10
) -> None:
    result_df = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEM_SCHEMA),
        window_words=window_words,
    )
    assert count_rows(result_df) == count_rows(
        (doc_id, *brute_force_window_matches(text, items, window_words))
        for doc_id, text in rows
    )


def test_detects_ten_word_overlaps_and_full_matches_of_short_items(spark, as_if_large):
    question_words = split_words(generate_text(1, 30, "north"))
    items = [
        (10, " ".join(question_words)),
        (10, " ".join(question_words)),
        (2, " ".join(question_words[15:])),
        (3, "Three short words"),
        (4, " ".join(split_words(LONG_TEXT)[-12:])),
        (5, None),
        (6, "..."),
        (None, "one"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (
                n,
                f"{generate_text(n, n % 7)} {' -- '.join(question_words[n % 21 :][:10]).title()}",
            )
            for n in range(100, 130)
        ],
        (1, " ".join(question_words[:9])),
        (2, " ".join(question_words[9:18])),
        (3, "THREE short, words! three short"),
        (4, "words"),
        *[(5, " ".join(question_words * 2))] * 2,
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("window_words", [1, 10])
def test_finds_all_matching_windows_when_hashes_tie(spark, window_words):
    rng = random.Random(window_words)

    def generate_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices("ab", [4, 1], k=n_words))

    items = [(n, generate_repetitive_text(n)) for n in (6, 7, 8, 9, 10, 11, 25)]
    assert_matches_brute_force(
        spark,
        [(n, generate_repetitive_text(n)) for n in range(60)],
        items,
        window_words,
    )


def test_handles_empty_documents_or_items_table(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_shared_question_stem_does_not_cause_join_explosion(spark, monkeypatch):
    stem = "which of the following statements is true about the"
    original_join = decontamination.join_spread
    join_row_counts = []

    def join_and_count_rows(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "join_spread", join_and_count_rows)
    docs_df = documents(spark, [(n, f"a{n} {stem} b{n}") for n in range(500)])
    items_df = documents(
        spark, [(n, f"c{n} {stem} d{n}") for n in range(500)], ITEM_SCHEMA
    )
    assert find_contamination(docs_df, items_df).where("size(spans) > 0").isEmpty()
    assert 0 < max(join_row_counts) <= 5 * 500
