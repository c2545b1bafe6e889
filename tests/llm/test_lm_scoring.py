import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallywright.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def build_reference_model(texts: list, encode, vocab_size: int, order: int):
    """Fit an n-gram model with absolute discounting on ``texts`` and return its loss function, in bits per token."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        ids = [vocab_size] * (order - 1) + encode(text) + [vocab_size]
        return list(zip(*[ids[n:] for n in range(order)]))

    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in texts for ngram in extract_ngrams(text)
    ).items():
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram: tuple) -> float:
        backoff = probability(ngram[1:]) if len(ngram) > 1 else 1 / (vocab_size + 1)
        counts = counts_by_context[ngram[:-1]]
        return (
            (max(counts[ngram[-1]] - 0.75, 0) + 0.75 * len(counts) * backoff)
            / counts.total()
            if counts
            else backoff
        )

    return lambda text: -sum(
        math.log2(probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


@pytest.mark.parametrize(
    ("order", "max_broadcast_keys", "folds"),
    [(1, 10**9, 3), (2, 300, 2), (2, 300, 1), (3, 0, 2)],
)
def test_losses_match_reference_models(
    spark, as_if_large, tokenizer, encode, order, max_broadcast_keys, folds
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, 60, "north" if n % 2 else "south")) for n in range(20)],
    ]
    target = [
        (None, None),
        *[(n, generate_text(n, 200, "north")) for n in range(100, 110)],
    ]
    options = dict(order=order, folds=folds, max_broadcast_keys=max_broadcast_keys)
    actual = cross_entropy_difference(
        documents(spark, rows), documents(spark, target), tokenizer, **options
    ).collect()

    def get_fold(text: str | None) -> int:
        return (sum(encode(text)) + tokenizer.size) % folds

    @cache
    def fit_models(fold: int) -> list:
        training_sets = [
            [text for _, text in table if folds == 1 or get_fold(text) != fold]
            for table in (target, rows)
        ]
        return [
            build_reference_model(texts, encode, tokenizer.size, order)
            for texts in training_sets
        ]

    expected = [
        (n, len(encode(text)) + 1, *[loss(text) for loss in fit_models(get_fold(text))])
        for n, text in rows
    ]
    sorted_results = [
        sorted(result, key=lambda row: (str(row[0]), *row[1:]))
        for result in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_results, strict=True):
        assert tuple(row) == pytest.approx(
            (*expected_row, expected_row[2] - expected_row[3]), abs=1e-6
        )
    scores = {row.doc_id: row.score for row in actual}
    assert max(scores[n] for n in range(1, 20, 2)) < min(
        scores[n] for n in range(0, 20, 2)
    )


def test_handles_empty_input_or_target(spark, tokenizer):
    docs = documents(spark, [(1, "a few words")])
    empty_docs = documents(spark, [])
    assert cross_entropy_difference(empty_docs, docs, tokenizer).isEmpty()
    (row,) = cross_entropy_difference(docs, empty_docs, tokenizer).collect()
    assert row.target_loss == pytest.approx(math.log2(tokenizer.size + 1))
