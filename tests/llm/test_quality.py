from collections import Counter

import numpy as np
import pytest

from tallywright.llm.quality import score_quality, train_quality_model
from tallywright.llm.rule_ensemble import fit_rule_ensemble
from tallywright.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    lower_ascii,
    generate_text,
)
from tests.running import get_physical_plan

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate text degraded in one of three ways: symbol noise, all caps with exclamation marks, or repetition."""
    words = generate_text(seed, 40 + seed % 90).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


def make_mixed_quality_rows(ids: range) -> list[tuple]:
    return [
        (n, generate_text(n, 40 + n % 90) if n % 4 else generate_low_quality_text(n))
        for n in ids
    ]


def make_label_rows(ids: range) -> list[tuple]:
    return [(n, int(n % 4 > 0)) for n in ids]


def holds(rule, features) -> np.ndarray:
    return np.logical_and.reduce([condition.of(features) for condition in rule])


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9002, 7),
        (9005, 0),
        (9005, 1),
        (9008, 1),
        (9008, 1),
        (77_777, 0),
    ]
    docs = documents(spark, make_mixed_quality_rows(range(200)) + EDGE_CASE_ROWS)
    return train_quality_model(
        docs,
        documents(spark, make_label_rows(range(200)) + edge_case_labels, LABEL_SCHEMA),
    )


def test_classifies_quality_of_unseen_texts(spark, model):
    scored = score_quality(
        documents(spark, make_mixed_quality_rows(range(200, 400))), model
    )
    assert count_rows(scored.selectExpr("doc_id", "int(score >= 0.5)")) == count_rows(
        make_label_rows(range(200, 400))
    )
    assert 0 < len(model.weights) < 15


def test_compiled_rule_scores_match_fitted_model(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 2000) + " $$$" * 50_000),
        (2, LONG_TEXT),
    ]
    scored = score_quality(documents(spark, rows), model)
    assert (
        "Exchange" not in get_physical_plan(scored)
        and get_physical_plan(scored).count("ArrowEvalPython") == 1
    )
    actual = scored.collect()
    assert count_rows(row[:1] for row in actual) == count_rows(row[:1] for row in rows)
    for row in actual:
        log_odds = model.intercept + sum(
            w for rule, w in model.weights.items() if holds(rule, row.statistics)
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
    scores = {row.doc_id: row.score for row in actual}
    assert (
        scores[9001] == scores[9002] and scores[2] == scores[9007] and scores[1] < 0.3
    )


def compute_reference_statistics(text: str) -> dict[str, float]:
    words = lower_ascii(text).split()
    lines = [line for line in text.splitlines() if line.strip()]
    non_whitespace = "".join(text.split())
    letters, digits = (
        sum(map(predicate, non_whitespace)) for predicate in (str.isalpha, str.isdigit)
    )
    punctuation, exclamations = (
        sum(map(non_whitespace.count, marks)) for marks in (".,;:'\"-", "!?")
    )
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ratios = [
        (len(words), 1),
        (len(non_whitespace), len(words)),
        (len(words), len(lines)),
        (letters, len(non_whitespace)),
        (sum(map(str.isupper, non_whitespace)), letters),
        (digits, len(non_whitespace)),
        (punctuation, len(non_whitespace)),
        (exclamations, len(non_whitespace)),
        (
            len(non_whitespace) - letters - digits - punctuation - exclamations,
            len(non_whitespace),
        ),
        (len(set(words)), len(words)),
        (max(Counter(words).values(), default=0), len(words)),
        (
            sum(word == next_word for word, next_word in zip(words, words[1:])),
            len(words),
        ),
        (len(ngrams) - len(set(ngrams)), len(ngrams)),
        (len(lines) - len(set(lines)), len(lines)),
    ]
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in zip(STATISTICS, ratios)
    }


def test_statistics_and_scores_match_reference(spark, model):
    texts = [
        "",
        LONG_TEXT,
        "Menu - 12\n\nMenu - 12\nno no?",
        generate_text(1, 80, "east"),
        *dict(make_mixed_quality_rows(range(60))).values(),
    ]
    for row in score_quality(documents(spark, list(enumerate(texts))), model).collect():
        expected = compute_reference_statistics(texts[row.doc_id])
        log_odds = model.intercept + sum(
            weight for rule, weight in model.weights.items() if holds(rule, expected)
        )
        assert row.statistics.asDict() == expected and row.score == pytest.approx(
            1 / (1 + np.exp(-log_odds))
        )


def test_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Ab ab c1!\n\n#é,\n#é,"), (2, None)])
    text_stats, null_stats = (
        row[0].asDict()
        for row in docs.orderBy("doc_id").select(text_statistics("text")).collect()
    )
    expected = [
        5,
        13 / 5,
        5 / 3,
        7 / 13,
        1 / 7,
        1 / 13,
        2 / 13,
        1 / 13,
        2 / 13,
        3 / 5,
        2 / 5,
        2 / 5,
        0,
        1 / 3,
    ]
    assert text_stats == dict(zip(STATISTICS, expected)) and set(
        null_stats.values()
    ) == {0}


def test_capped_training_sample_is_independent_of_row_order(spark):
    rows = make_mixed_quality_rows(range(120))
    labels = make_label_rows(range(120))
    forward_model, reversed_model = (
        train_quality_model(
            documents(spark, rows[::step]),
            documents(spark, labels[::step], LABEL_SCHEMA),
            max_examples=40,
        )
        for step in (1, -1)
    )
    assert forward_model == reversed_model and forward_model.weights


def test_score_defaults_to_half_without_training_examples(spark, model):
    untrained = train_quality_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    fractional_labels = documents(
        spark, [(1, 0.7), (2, 1.5)], "doc_id long, quality double"
    )
    assert (
        train_quality_model(
            documents(spark, make_mixed_quality_rows(range(3))), fractional_labels
        )
        == untrained
    )
    assert (
        score_quality(documents(spark, [(1, "text")]), untrained).first().score == 0.5
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_lasso_recovers_true_rule_and_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcdef"}
    true_labels = (features["a"] > 0.4) & (features["c"] <= 0.7)
    labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    fitted = fit_rule_ensemble(features, labels, penalty=0.01)
    assert (
        holds(max(fitted.weights, key=lambda rule: abs(fitted.weights[rule])), features)
        == true_labels
    ).mean() > 0.99
    assert len(fitted.weights) < 10

    log_odds = fitted.intercept + sum(
        weight * holds(rule, features) for rule, weight in fitted.weights.items()
    )
    residual = labels - 1 / (1 + np.exp(-log_odds))
    for rule, weight in fitted.weights.items():
        assert (residual * holds(rule, features)).mean() == pytest.approx(
            0.01 * np.sign(weight), abs=2e-4
        )


def test_single_class_training_data_yields_no_rules():
    fitted = fit_rule_ensemble({"a": np.arange(8.0)}, np.ones(8))
    assert (fitted.intercept, fitted.weights) == (pytest.approx(np.log(9)), {})
