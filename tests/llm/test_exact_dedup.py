from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, length, lit, md5, unhex

from tallywright.llm.exact_dedup import find_exact_duplicates, md5_bytes
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, count_rows, documents

ROWS = [
    *EDGE_CASE_ROWS,
    *[(n, "a third of all rows") for n in range(100, 140)],
    *[(7, "one row many times")] * 9,
    (1, "Case"),
    (2, "case"),
    (3, "case "),
    (4, "é"),
    (5, "e\u0301"),
    (6, LONG_TEXT),
    (8, LONG_TEXT + "!"),
    (None, "Case"),
]


def colliding(text):
    return unhex(md5((length(text) % 2).cast("string")))


@pytest.mark.parametrize(
    ("keep", "content_hash", "split_above"),
    [
        ("smallest", md5_bytes, 256),
        ("largest", md5_bytes, 4),
        ("smallest", colliding, 4),
        ("largest", colliding, 256),
    ],
)
def test_groups_byte_identical_texts_regardless_of_hash_collisions(
    spark, as_if_large, keep, content_hash, split_above
):
    docs_df = documents(spark, ROWS).withColumn("salt", coalesce("text", lit("")))
    result = find_exact_duplicates(
        docs_df,
        keep=keep,
        content_hash=content_hash,
        split_above=split_above,
        carry=["salt"],
    )
    result = result.collect()

    def get_expected_group(text: str) -> tuple:
        ids = [doc_id for doc_id, doc_text in ROWS if (doc_text or "") == text]
        return {"smallest": min, "largest": max}[keep](
            (n for n in ids if n is not None), default=None
        ), len(ids)

    assert count_rows(row[:3] for row in result) == count_rows(
        (doc_id, *get_expected_group(text or "")) for doc_id, text in ROWS
    )
    assert Counter(row.salt for row in result if row.kept) == Counter(
        {text or "" for _, text in ROWS}
    )
    assert all(row.doc_id == row.keep_id for row in result if row.kept)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(documents(spark, []), keep="first")
