"""Check the production queries on the sample corpus against their SQL, reference libraries and held-out labels."""

import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from tallywright.llm import queries
from tallywright.llm.__main__ import main
from tests.comparing import assert_tables_equal
from tests.llm.corpus import count_rows, split_words
from tests.llm.test_conversation_repair import build_expected_report
from tests.llm.test_simhash import brute_force_clusters, fingerprint
from tests.llm.test_suffix_dedup import brute_force_remove_repeats


@pytest.fixture(scope="module")
def source(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def answer(spark, source):
    """Return a function that runs a query and joins its result with the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{source}/{name}.parquet") for name in ("documents", "labels")
    )

    def run_query(query) -> pd.DataFrame:
        result = query(spark, source).toArrow().to_pandas()
        assert set(result.doc_id) == set(docs.doc_id)
        return result.merge(docs, on="doc_id").merge(labels, on="doc_id", how="left")

    return run_query


def folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.benchmark_overlap,
        queries.url_verdicts,
        queries.source_divergences,
    ],
)
def test_query_matches_sql_definition(spark, source, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(Path(source, f"{name}.parquet"))).create_view(
                name
            )
        assert_tables_equal(
            query(spark, source),
            connection.sql(queries.get_sql_definition(query)).to_arrow_table(),
        )


def test_predicts_quality_of_held_out_documents(answer):
    result = answer(queries.quality_scores)
    assert (
        result.held_out.equals(folds(result.doc_id, 5) == 0)
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out & result.quality.notna()]
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_predicts_language_of_held_out_documents(answer):
    result = answer(queries.document_languages)
    assert result.held_out.equals(folds(result.doc_id, 3) == 1)
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


@pytest.mark.parametrize("query", [queries.quality_scores, queries.document_languages])
def test_held_out_labels_and_languages_do_not_leak_into_results(
    spark, samples, tmp_path, query
):
    docs, labels = (
        pd.read_parquet(samples / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.loc[folds(docs.doc_id, 3) == 1, "lang"] = "other"
    labels.loc[folds(labels.doc_id, 5) == 0, "quality"] ^= 1
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    assert_tables_equal(
        query(spark, str(tmp_path)), query(spark, str(samples / "sf0.001"))
    )


def test_target_likeness_separates_held_out_documents_by_quality_without_overfitting(
    answer,
):
    result = answer(queries.target_likeness)
    good_scores, bad_scores = (
        result.score[result.held_out & (result.quality == label)].to_numpy()
        for label in (1, 0)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.9
    target_scores = result.score[~result.held_out & (result.quality == 1)].to_numpy()
    assert 0.4 < (good_scores[:, None] < target_scores).mean() < 0.6


def test_license_mentions_counts_base_names_and_adds_extra_labels(answer):
    label_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    result = answer(queries.license_mentions)
    for row in result.itertuples():
        words = split_words(row.text)
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (2, 4)
            for n in range(len(words) - size + 1)
        )
        matches = sorted(
            (n, label_by_name[ngram]) for n, ngram in ngrams if ngram in label_by_name
        )
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert (
            (row.first_word, row.last_word) == (matches[0][0], matches[-1][0])
            if matches
            else np.isnan(row.first_word)
        )
    assert {"cc-by,cc-by-nc", "reserved"} <= set(result.labels)


def test_near_duplicates_have_hex_fingerprints_and_min_doc_id_as_component(answer):
    result = answer(queries.near_copies)
    keys = [fingerprint(text) for text in result.text]
    assert result.fingerprint.tolist() == [f"{key:016x}" for key in keys]
    clusters = brute_force_clusters(set(keys), 4)
    assert result.component_id.equals(
        result.doc_id.groupby([str(min(clusters[key])) for key in keys]).transform(
            "min"
        )
    )


def test_lengths_and_pieces_match_tokenizer(answer, encode):
    lengths = answer(queries.document_lengths)
    assert lengths.n_tokens.tolist() == [len(encode(text)) for text in lengths.text]
    assert lengths.over_limit.equals(lengths.n_tokens > 2048)

    pieces = answer(queries.packed_pieces)
    for piece in pieces.itertuples():
        ids = np.array([*encode(piece.text), 1], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    assert (
        pieces.length.sum()
        == (lengths.n_tokens + 1).sum()
        > 0.99 * 2048 * pieces.sequence_id.nunique()
    )


def test_counts_repeated_passages_and_hashes_remaining_text(spark, samples):
    docs = pd.read_parquet(samples / "sf0.001" / "documents.parquet")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_remove_repeats(
            list(zip(docs.doc_id, docs.text)), 200
        )
    ]
    assert count_rows(
        queries.repeated_passages(spark, str(samples / "sf0.001"))
    ) == count_rows(expected)


def test_reports_best_repair_for_every_conversation(spark, source):
    turns = pd.read_parquet(f"{source}/conversations.parquet").itertuples(index=False)
    assert count_rows(queries.conversation_repairs(spark, source)) == count_rows(
        build_expected_report(list(turns))
    )


def test_cli_writes_report(spark, source, tmp_path):
    main(["url_verdicts", source, "--output", str(tmp_path / "verdicts")])
    assert set(pd.read_parquet(tmp_path / "verdicts").verdict) == {"allow", "block"}
