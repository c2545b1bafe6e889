import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tallywright.session import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    generate_text,
)
from tests.llm.test_packing import END, ids_of
from tests.llm.test_quality import (
    LABEL_SCHEMA,
    generate_low_quality_text,
    make_label_rows,
    make_mixed_quality_rows,
)

QUESTION = generate_text(1, 25, "north")
ARTICLE = generate_text(2, 120)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    injected_rows = [
        (500, ARTICLE),
        (501, ARTICLE),
        (502, ARTICLE.replace(" ", "  ")),
        (503, f"{generate_text(3, 90)} {QUESTION}"),
    ]
    injected_rows += [(500, ARTICLE), (None, ARTICLE), (504, f"{LONG_TEXT} {QUESTION}")]
    tables = {
        "documents": (
            make_mixed_quality_rows(range(200)) + injected_rows,
            "doc_id long, text string",
        ),
        "labels": (make_label_rows(range(160)), LABEL_SCHEMA),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    source_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        create_small_df(spark, *table).write.parquet(
            str(source_dir / f"{name}.parquet")
        )
    return str(source_dir)


def unpack_sequences(sequences) -> list[tuple]:
    """Return (doc_id, position, token id) for every token in the training sequences."""
    tokens = []
    for row in sequences.collect():
        ids = ids_of(row.ids)
        for doc_id, start, offset, stop in zip(
            row.doc_ids, row.starts, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            tokens += [
                (doc_id, position, token)
                for position, token in enumerate(ids[offset:stop], start)
            ]
    return tokens


def tokenize_rows(rows, encode) -> list[tuple]:
    return [
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate([*encode(text), END])
    ]


def test_sequences_contain_exactly_the_clean_documents(spark, source, encode):
    clean_rows = [
        (500, ARTICLE),
        *[(n, text) for n, text in make_mixed_quality_rows(range(200)) if n % 4],
    ]
    assert count_rows(
        unpack_sequences(corpus_pipeline.run(spark, source))
    ) == count_rows(tokenize_rows(clean_rows, encode))


def test_packs_edge_case_rows_without_losing_tokens(spark, source, encode):
    sequences = corpus_pipeline.pack(spark, documents(spark, EDGE_CASE_ROWS), source)
    assert count_rows(unpack_sequences(sequences)) == count_rows(
        tokenize_rows(EDGE_CASE_ROWS, encode)
    )


def test_filters_unlabelled_shard_consistently_with_full_table(spark, source):
    filtered = corpus_pipeline.drop_low_quality(
        spark, documents(spark, make_mixed_quality_rows(range(160, 200))), source
    )
    assert {row.doc_id for row in filtered.collect()} == {
        n for n in range(160, 200) if n % 4
    }


@pytest.mark.parametrize(
    ("stage", "staying", "going"),
    [
        (
            corpus_pipeline.drop_exact_copies,
            [(1, None), (2, ARTICLE)],
            [(9001, None), (9002, ""), (None, None), (3, ARTICLE)],
        ),
        (
            corpus_pipeline.drop_near_copies,
            [(2, ARTICLE)],
            [(9002, ""), (9003, " \t\r\n"), (None, None), (None, f" {ARTICLE}")],
        ),
        (
            corpus_pipeline.drop_contaminated,
            [],
            [(None, QUESTION), (9008, QUESTION), (4, QUESTION), (4, QUESTION)],
        ),
    ],
    ids=["exact", "near", "contaminated"],
)
def test_stage_filters_each_row_by_text_and_preserves_columns(
    spark, as_if_large, source, stage, staying, going
):
    docs = documents(spark, EDGE_CASE_ROWS + staying + going).select(
        "*", create_map(lit(1), lit(2)).alias("tags")
    )
    filtered = stage(spark, docs, source)
    assert filtered.dtypes == docs.dtypes
    expected = {*EDGE_CASE_ROWS, *staying} - {*going}
    assert count_rows(filtered.select("doc_id", "text", "kept")) == count_rows(
        (*row, "other") for row in expected
    )


def test_quality_stage_handles_null_ids_and_preserves_columns(spark, source):
    docs = documents(
        spark,
        [
            *make_mixed_quality_rows(range(200)),
            *EDGE_CASE_ROWS,
            (None, generate_low_quality_text(7)),
            (None, ARTICLE),
        ],
    )
    filtered = corpus_pipeline.drop_low_quality(spark, docs, source)
    null_id_texts = {
        row.text
        for row in filtered.where("doc_id IS NULL AND score = 'other'").collect()
    }
    assert (
        filtered.dtypes == docs.dtypes
        and ARTICLE in null_id_texts
        and generate_low_quality_text(7) not in null_id_texts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, source, name, stage):
    assert stage(spark, documents(spark, []), source).isEmpty()
