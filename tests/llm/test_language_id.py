import re
from collections import Counter

import numpy as np
import pytest

from tallywright.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    count_rows,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (language, generate_text(n, 300, language))
        for language in SYLLABLES
        for n in range(10)
    ]
    noise = [
        ("north", generate_text(1, 40, "east")),
        (None, generate_text(1, 300)),
        ("mute", None),
        ("mute", "123"),
    ]
    return train_language_model(documents(spark, rows + noise, LABELLED_SCHEMA))


def test_identifies_language_of_unseen_texts(spark, model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    rows = [
        (language, generate_text(n, n - 98, language).upper())
        for language in SYLLABLES
        for n in range(100, 130)
    ]
    predictions = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), model, id_col="lang"
    ).collect()
    assert all(
        row.language == row.doc_id and 0.8 < row.score <= 1 for row in predictions
    )


def extract_char_ngrams(text: str) -> list[str]:
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [
        padded[start : start + size]
        for size in (3, 5)
        for start in range(len(padded) - size + 1)
    ]


def test_bloom_filter_predictions_match_exact_ngram_sets(spark):
    training = [
        ("south", LONG_TEXT),
        ("east", generate_text(1, 200, "east")),
        ("east", generate_text(2, 20)),
    ]
    training += [
        ("north", generate_text(3, 100, "north")),
        *[("north", generate_text(4, 15, "east"))] * 9,
    ]
    counts = {language: Counter() for language in SYLLABLES}
    for language, text in training:
        counts[language].update(extract_char_ngrams(text))
    totals = {
        language: ngram_counts.total() for language, ngram_counts in counts.items()
    }

    def is_typical(ngram: str, language: str) -> bool:
        frequencies = {name: counts[name][ngram] / totals[name] for name in counts}
        return frequencies[language] >= max(5e-6, max(frequencies.values()) / 8)

    texts = [
        " ".join(
            generate_text(n, (n * step) % 11 + 1, name)
            for step, name in enumerate(SYLLABLES, 2)
        )
        for n in range(40)
    ]
    model = train_language_model(documents(spark, training, LABELLED_SCHEMA))
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    assert {row.language for row in predictions} == set(SYLLABLES)
    for doc_id, language, score in predictions:
        hit_rates = {
            name: np.mean(
                [
                    is_typical(ngram, name)
                    for ngram in extract_char_ngrams(texts[doc_id])
                ]
            )
            for name in counts
        }
        assert (
            hit_rates[language]
            == max(hit_rates.values())
            == pytest.approx(score, abs=1e-4)
        )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 3000, "north") + LONG_TEXT),
        (2, "q"),
        (3, "\u0301 42"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert count_rows(
        (row.doc_id, row.language == "und") for row in predictions
    ) == count_rows(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(0 <= row.score <= (row.language != "und") for row in predictions)
    assert {(1, "south"), (2, model.languages[0])} <= {row[:2] for row in predictions}


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, model):
    slots = model.slots.copy()
    rates = model.false_positive_rates.copy()
    saturated_index = model.languages.index("north")
    slots[np.random.default_rng(0).random(len(slots)) < 0.93, 0] |= 1 << saturated_index
    rates[saturated_index] = 0.93**3
    unknown_text = "".join(np.random.default_rng(1).choice(list("bdfjpqwxz"), 2000))
    docs = documents(spark, [(1, f"{generate_text(5, 300)} {unknown_text}")])
    predictions = identify_languages(
        docs, LanguageModel(model.languages, model.gram_sizes, slots, rates)
    )
    assert predictions.first().language == "south"


def test_supports_more_than_eight_languages(spark):
    rows = [(letter, f"{letter * 6} " * 5) for letter in "abcdefghijklmnopqrs"]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    assert (
        identify_languages(docs, train_language_model(docs), id_col="lang")
        .where("language != doc_id")
        .isEmpty()
    )


def test_handles_empty_input_or_training_data(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    untrained = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert count_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained)
    ) == count_rows([(1, "und", 0.0)])
