import random
import re
from collections import Counter
from itertools import pairwise

from tallywright.llm.source_divergence import (
    _deduplicate_texts,
    _smoothed_share,
    compute_source_divergence,
)
from tallywright.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    lower_ascii,
    generate_text,
)

SCHEMA = "lang string, source string, text string"


def compute_reference_divergence(
    rows: list[tuple], min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    """Return the expected output of ``compute_source_divergence``, using dense term distributions for every source."""
    docs = [
        (
            lang or "",
            source or "",
            re.findall("[a-z\x80-\U0010ffff]+", lower_ascii(text)),
        )
        for lang, source, text in rows
    ]
    results = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs for t in terms if source == name
            )
            for name, _ in lang_docs
        }
        counts[None] = sum(counts.values(), Counter())
        totals = {
            name: sum(count[term] + 1 for term in vocab)
            for name, count in counts.items()
        }
        shares = {
            name: {t: 1 + 10**9 * (counts[name][t] + 1) // totals[name] for t in vocab}
            for name in counts
        }
        overall = shares.pop(None)
        for source, p in shares.items():
            pairs = {
                item: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for item, q in shares.items()
                if item != source
            }
            terms = {
                t: (p[t] - overall[t]) ** 2 // overall[t]
                for t in vocab
                if counts[source][t] and p[t] > overall[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                results += [
                    (lang, source, part, item, values[item], n)
                    for n, item in enumerate(ranked, start=1)
                ]
    return results


def test_matches_dense_reference_with_edge_cases_and_duplicates(spark, as_if_large):
    rng = random.Random(0)
    texts = [
        generate_text(seed, rng.randint(1, 40), rng.choice(["north", "east"]))
        for seed in range(25)
    ]
    rows = [
        (
            rng.choice(["x", "y", None, ""]),
            rng.choice([*"abcé", None]),
            rng.choice(texts),
        )
        for _ in range(200)
    ]
    rows += [("x", "odd", text) for _, text in EDGE_CASE_ROWS] + [
        ("x", "mute", "1 2 3")
    ]
    rows += [
        ("rare", "a", "one"),
        ("rare", "b", None),
        *[("alone", "a", "Same same SAME again")] * 3,
    ]
    assert count_rows(
        compute_source_divergence(documents(spark, rows, SCHEMA), top_terms=7)
    ) == count_rows(compute_reference_divergence(rows, top_terms=7))


def test_baseline_filter_is_pushed_below_pair_joins(spark):
    rows = [
        (lang, f"site{n % 6}", generate_text(n, 30))
        for n in range(60)
        for lang in "xy"[: 1 + n % 2]
    ]
    baselines = ["site0", "site1", "absent"]
    ranks = Counter()
    expected = []
    for lang, source, part, item, value, _ in compute_reference_divergence(rows):
        if part == "term" or item in baselines:
            ranks[lang, source, part] += 1
            expected.append(
                (lang, source, part, item, value, ranks[lang, source, part])
            )
    actual = compute_source_divergence(
        documents(spark, rows, SCHEMA), baselines=baselines
    )
    assert count_rows(actual) == count_rows(expected)

    # Pair divergence is summed from four joins, and each should have the filter directly above one of its scans.
    plan = actual._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filter_children = [
        child for line, child in pairwise(plan) if "IN (site0,site1,absent)" in line
    ]
    assert len(filter_children) >= 4 and all(
        "Relation" in line for line in filter_children
    )


def test_deduplicates_texts_per_language(spark):
    rows = [("x", "a", "copy")] * 3 + [
        ("x", "b", "copy"),
        ("y", "a", "copy"),
        ("x", "a", "single"),
    ]
    deduplicated = _deduplicate_texts(create_small_df(spark, rows, SCHEMA)).selectExpr(
        "lang", "text", "sort_array(sources)"
    )
    assert count_rows(deduplicated) == count_rows(
        [
            ("x", "copy", [("a", 3), ("b", 1)]),
            ("y", "copy", [("a", 1)]),
            ("x", "single", [("a", 1)]),
        ]
    )


def test_smoothed_share_is_exact_for_trillions_of_terms(spark):
    counts = create_small_df(
        spark, [(10**13, 3 * 10**13, 7)], "n long, total long, vocabulary long"
    )
    assert counts.select(_smoothed_share(counts.n, "total")).first()[
        0
    ] == 1 + 10**9 * (10**13 + 1) // (3 * 10**13 + 7)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(documents(spark, [], SCHEMA)).collect() == []
