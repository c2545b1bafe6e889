import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywright.llm import tallies
from tallywright.llm.token_counts import count_tokens
from tallywright.llm.tokenizer import SIMPLE_CHARACTERS, load_tokenizer
from tests.llm.conftest import library_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, count_rows, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028'sSt▁İΣ\u0301é1!<>|",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<s>",
]


def assert_matches_reference_tokenizer(
    tokenizer, reference_encode, texts: list[str]
) -> None:
    ids, offsets = tokenizer.ids(pa.array(["not in the block", *texts])[1:], end_id=1)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == [*reference_encode(text), 1], text


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_pre_token_encoding_matches_full_text_encoding(name):
    tokenizer = load_tokenizer(name)
    fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")

    @settings(deadline=None, max_examples=150, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def check(texts):
        assert_matches_reference_tokenizer(tokenizer, library_encoder(name), texts)

    check()


def test_simple_characters_match_reference_tokenizer(tokenizer, encode):
    simple_chars = re.findall(
        f"[{SIMPLE_CHARACTERS}]", "".join(map(chr, range(0xA000)))
    )
    random_texts = [
        "".join(random.Random(n).choices(simple_chars[:800], k=20)) for n in range(500)
    ]
    assert_matches_reference_tokenizer(
        tokenizer,
        encode,
        [*[f"a{c}B 1{c}'s {c}{c}!" for c in simple_chars], *random_texts],
    )


@pytest.mark.parametrize(
    ("name", "max_broadcast_keys"),
    [
        ("word_bpe_49k.json", 100),
        ("byte_bpe_50k.json", 0),
        ("piece_bpe_32k.model", 10**9),
    ],
)
def test_token_counts_match_reference_for_any_broadcast_limit(
    spark, as_if_large, name, max_broadcast_keys
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 5000),
        *[(n, generate_text(n, n, "east")) for n in range(2, 30)],
    ]
    counts_df = count_tokens(
        documents(spark, rows),
        load_tokenizer(name),
        max_broadcast_keys=max_broadcast_keys,
    )
    assert count_rows(counts_df) == count_rows(
        (n, len((text or "").encode()), len(library_encoder(name)(text)))
        for n, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_count_tokens_handles_empty_input_and_null_text(spark, tokenizer, rows):
    assert count_rows(count_tokens(documents(spark, rows), tokenizer)) == count_rows(
        (n, 0, 0) for n, _ in rows
    )


@pytest.mark.parametrize(("max_broadcast_keys", "salted_rows"), [(100, 0), (0, 300)])
def test_skewed_long_pre_token_is_broadcast_or_salted(
    spark, tokenizer, encode, monkeypatch, max_broadcast_keys, salted_rows
):
    original_join = tallies.join_spread
    salted_counts = []
    monkeypatch.setattr(
        tallies,
        "join_spread",
        lambda df, *args: salted_counts.append(df.count()) or original_join(df, *args),
    )
    rows = [(n, f"{n} {'-' * 40}") for n in range(300)]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer, max_broadcast_keys=max_broadcast_keys
    )
    assert count_rows(counts_df.drop("n_bytes")) == count_rows(
        (n, len(encode(text))) for n, text in rows
    ) and salted_counts == [salted_rows]
