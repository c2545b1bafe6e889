import re

import pytest

from tallywright.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tallywright.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    split_words,
    generate_text,
)
from tests.running import get_physical_plan

(MIT_NOTICE,) = [notice for notice in LICENSE_NOTICES if notice.label == "mit"]


def test_finds_every_phrase_occurrence(spark):
    templates = [
        *LICENSE_NAMES,
        LicenseTemplate("echo", "la la la la"),
        LicenseTemplate("word", "Copyleft"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "MIT License"),
        *[(2, "cc-by, CC BY; cc by\nthe GNU General\tPublic--License. Apache_License")]
        * 2,
        (
            2,
            "gnu general public notice, general public license, the mit licenses, cc, écc by",
        ),
        (None, "la la la la la la copyleft"),
        (3, f"{LONG_TEXT} apache license"),
        (4, "mit"),
        (5, "license"),
    ]

    def reference_scan(text: str | None) -> tuple:
        words = split_words(text)
        spans = [
            (n, n + len(phrase), template_index, template.label, 1.0)
            for template_index, template in enumerate(templates)
            for phrase in [split_words(template.text)]
            for n in range(len(words))
            if words[n : n + len(phrase)] == phrase
        ]
        return len(words), sorted(spans)

    assert count_rows(scan_licenses(documents(spark, rows), templates)) == count_rows(
        (n, *reference_scan(text)) for n, text in rows
    )


def test_matches_edited_notice_as_one_span_and_ignores_scattered_fragments(spark):
    words = split_words(MIT_NOTICE.text)
    parts = [words[:10], words[10:20], words[20:]]
    texts = {
        1: ["first", *words, *words],
        2: [*parts[0], "natural", "living", *parts[1], *parts[2][1:]],
        3: [*parts[2], *parts[1], *parts[0]],
        4: [
            *parts[0],
            generate_text(1, 40),
            *parts[1],
            generate_text(2, 40),
            *parts[2],
        ],
    }
    scanned = scan_licenses(
        documents(spark, [(n, " ".join(text)) for n, text in texts.items()]),
        [MIT_NOTICE],
    )
    spans = {
        row.doc_id: [(span.start, span.stop, span.similarity) for span in row.spans]
        for row in scanned.collect()
    }
    n = len(words)
    assert spans == {
        1: [(1, n + 1, 1.0), (n + 1, 2 * n + 1, 1.0)],
        2: [(0, n + 1, (n - 1) / (n + 1))],
        3: [],
        4: [],
    }


def test_plan_has_single_scan_and_no_python_udfs(spark, samples):
    plan = get_physical_plan(
        scan_licenses(
            spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
        )
    )
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_handles_empty_input_or_template_list(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert count_rows(
        scan_licenses(documents(spark, [(1, "mit license")]), [])
    ) == count_rows([(1, 2, [])])


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "--")])


def test_templates_with_shared_prefix_do_not_duplicate_rows(spark):
    templates = [
        LicenseTemplate("two", "free software version two"),
        LicenseTemplate("three", "free software version three"),
    ]
    rows = [(1, "Free software version two"), *[(2, "free software version")] * 2]
    actual = scan_licenses(documents(spark, rows), templates).selectExpr(
        "doc_id", "spans.label"
    )
    assert count_rows(actual) == count_rows([(1, ["two"]), (2, []), (2, [])])
