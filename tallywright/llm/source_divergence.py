"""Vocabulary divergence between the sources of a corpus, and the most distinctive terms of each source.

The metric is the chi-squared divergence between smoothed term distributions. Probabilities are integers scaled by
10^9, so all sums are exact and order-independent.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from tallywright.llm.blocks import (
    BATCH_BYTES,
    iter_blocks,
    sizes_to_parent_indices,
    ranges,
    limit_arrow_batch_size,
)
from tallywright.llm.bloom import may_be_among
from tallywright.llm.columns import text_or_empty
from tallywright.llm.segments import Words
from tallywright.llm.shuffles import join_spread, materialize
from tallywright.operators.joins import join_lookup, union_all

# Runs of a-z and non-ASCII characters, matched after ASCII lowercasing.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
PROBABILITY_SCALE = 10**9

_GROUP_KEY = ["lang", "source"]
_PAIR_KEY = [*_GROUP_KEY, "item"]


def compute_source_divergence(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    baselines: Sequence[str] | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compare each source with every other source in its language, and with that language as a whole.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. Each source and
    language assigns a term the scaled probability p = 1 + floor(10^9 (count + 1) / (N + V)), where N is the sum of
    its counts. The divergence of a term with probabilities p and q is floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. The rank is 1-based within each source and
    part, ordered by value descending and then by item. In part 'pair', the item is another source and the value is
    summed over the vocabulary. Part 'term' lists the ``top_terms`` that occur in a source and are overrepresented
    relative to its language.

    The number of pairs is quadratic in a language's sources. For high-cardinality sources such as websites, pass
    ``baselines``: each source is then compared only with the baselines in its language, and the values are unchanged.

    Null texts, languages and sources are treated as empty strings. A source without terms is still compared, and all
    pairs have value 0 in a language with an empty vocabulary. Duplicate rows each count, texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(*map(text_or_empty, (lang_col, source_col, text_col))).toDF(
        *_GROUP_KEY, "text"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts_df = materialize(
            _aggregate_vocabulary_counts(
                _count_weighted_terms(_deduplicate_texts(texts_df)), min_documents
            ),
            "term-counts",
        )

    # Only a term's first source counts it toward the vocabulary size, to avoid double counting.
    agg_exprs = [
        zeroifnull(F.sum("count")).alias("total"),
        count_if("is_first").alias("terms"),
    ]
    sources_df = materialize(
        union_all([counts_df, texts_df.select(*_GROUP_KEY)])
        .groupBy(*_GROUP_KEY)
        .agg(*agg_exprs),
        "sources",
    )
    langs_df = sources_df.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.sum("terms").alias("vocabulary")
    )
    sources_df = join_lookup(sources_df, langs_df, "lang").withColumn(
        "unseen", _smoothed_share(lit(0), "total")
    )
    probs_df = join_lookup(counts_df, sources_df, _GROUP_KEY).withColumn(
        "p", _smoothed_share(col("count"), "total")
    )

    overrepresented_df = probs_df.withColumn(
        "q", _smoothed_share(col("lang_count"), "lang_total")
    ).where("p > q")
    terms_df = overrepresented_df.select(
        *_GROUP_KEY, col("term").alias("item"), _divergence("p", "q").alias("value")
    )
    pairs_df = _compute_pairwise_divergence(sources_df, probs_df)
    if baselines is not None:
        # Spark pushes this predicate down below the joins, so other pairs are never generated.
        pairs_df = pairs_df.where(col("item").isin(list(baselines)))
    return _rank_values(pairs_df, "pair").union(
        _rank_values(terms_df, "term").where(col("rank") <= top_terms)
    )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Return one row per distinct language and text, with its ``sources`` and the number of ``copies`` in each.

    Hashes identify candidate duplicates. All other texts become singleton groups without being shuffled.
    """
    text_hash = xxhash64("lang", "text")
    duplicate_hashes_df = materialize(
        df.groupBy(text_hash.alias("digest")).count().where("count > 1"), "shared-texts"
    )
    is_candidate = may_be_among(duplicate_hashes_df, "digest", text_hash)
    copy_counts_df = (
        df.where(is_candidate)
        .groupBy("lang", "text", "source")
        .agg(F.count("*").alias("copies"))
    )
    deduped_df = copy_counts_df.groupBy("lang", "text").agg(
        collect_list(struct("source", "copies")).alias("sources")
    )
    return deduped_df.union(
        df.where(~is_candidate).selectExpr(
            "lang", "text", "array(struct(source, 1L AS copies))"
        )
    )


def _count_weighted_terms(deduped_df: DataFrame) -> DataFrame:
    """Compute partial ``count`` and ``documents`` aggregates per term and source, tokenizing each text only once."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"], BATCH_BYTES):
                yield _count_block_terms(batch[: len(block)])
                batch = batch[len(block) :]

    return deduped_df.mapInArrow(
        count_partition_terms,
        "lang string, source string, term string, count long, documents long",
    )


def _count_block_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(block["text"], TERM_PATTERN)
    terms = words.each().dictionary_encode()
    term_text_keys = (
        terms.indices.to_numpy().astype(np.int64) << 32
    ) | sizes_to_parent_indices(np.diff(words.offsets))
    term_text_keys, term_freqs = np.unique(term_text_keys, return_counts=True)

    # Flatten to one entry per (text, source) pair.
    entries = block["sources"].flatten()
    n_entries = block["sources"].value_lengths().to_numpy()
    langs = block["lang"].take(sizes_to_parent_indices(n_entries))
    sources = entries.field("source")
    lang_codes, source_codes = (
        names.dictionary_encode().indices.to_numpy() for names in (langs, sources)
    )
    _, first_entry_idx, group_ids = np.unique(
        (lang_codes.astype(np.int64) << 32) | source_codes, True, True
    )

    text_idx = term_text_keys & 0xFFFFFFFF
    key_idx = sizes_to_parent_indices(n_entries[text_idx])
    entry_idx = ranges(
        (np.cumsum(n_entries) - n_entries)[text_idx], n_entries[text_idx]
    )
    agg_keys = (term_text_keys - text_idx)[key_idx] | group_ids[entry_idx]
    order = np.argsort(agg_keys)
    key_starts = np.flatnonzero(np.diff(agg_keys[order], prepend=-1))
    copies = entries.field("copies").to_numpy()[entry_idx[order]]
    agg_keys = agg_keys[order[key_starts]]
    return pa.record_batch(
        {
            "lang": langs.take(first_entry_idx[agg_keys & 0xFFFFFFFF]),
            "source": sources.take(first_entry_idx[agg_keys & 0xFFFFFFFF]),
            "term": terms.dictionary.take(agg_keys >> 32),
            "count": np.add.reduceat(copies * term_freqs[key_idx[order]], key_starts),
            "documents": np.add.reduceat(copies, key_starts),
        }
    )


def _aggregate_vocabulary_counts(
    partial_counts_df: DataFrame, min_documents: int
) -> DataFrame:
    """Sum the counts of each vocabulary term per source that contains it and across its language."""
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_counts_df.groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(
            "*",
            F.sum("count").over(term_window).alias("lang_count"),
            F.sum("documents").over(term_window).alias("lang_documents"),
            (col("source") == F.min("source").over(term_window)).alias("is_first"),
        )
        .where(col("lang_documents") >= min_documents)
        .drop("documents", "lang_documents")
    )


def _compute_pairwise_divergence(
    sources_df: DataFrame, probs_df: DataFrame
) -> DataFrame:
    """Compute the divergence for each ordered pair of sources in a language, without generating rows for absent terms.

    The base value assumes neither source contains any term, so every term has probability ``unseen``. The correction
    for each source's terms depends only on their probabilities, so it is computed from a histogram of those. Only
    terms that occur in both sources are joined.
    """
    other_sources_df = sources_df.select(
        "lang", col("source").alias("item"), col("unseen").alias("item_unseen")
    )

    def join_other_sources(df: DataFrame, salt_by: str) -> DataFrame:
        return join_spread(df, other_sources_df, ["lang"], salt_by, "inner").where(
            "source != item"
        )

    unseen_divergence = _divergence("unseen", "item_unseen")
    base_df = join_other_sources(sources_df, "source").select(
        *_PAIR_KEY, (col("vocabulary") * unseen_divergence).alias("value")
    )

    histogram_df = join_other_sources(
        materialize(
            probs_df.groupBy(*_GROUP_KEY, "unseen", "p").count(), "share-levels"
        ),
        "p",
    )
    forward_delta = col("count") * (_divergence("p", "item_unseen") - unseen_divergence)
    reverse_delta = col("count") * (
        _divergence("item_unseen", "p") - _divergence("item_unseen", "unseen")
    )
    one_sided_df = histogram_df.select(*_PAIR_KEY, forward_delta).union(
        histogram_df.select("lang", "item", "source", reverse_delta)
    )

    terms_df = probs_df.select("lang", "term", "source", "p", "unseen")
    overlap_df = terms_df.join(
        terms_df.toDF("lang", "term", "item", "q", "item_unseen"), ["lang", "term"]
    ).where("source != item")
    overlap_delta = (
        _divergence("p", "q")
        - _divergence("p", "item_unseen")
        - _divergence("unseen", "q")
        + unseen_divergence
    )
    return (
        base_df.union(one_sided_df)
        .union(overlap_df.select(*_PAIR_KEY, overlap_delta))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("value").alias("value"))
    )


def _smoothed_share(count: Column, total_col: str) -> Column:
    scaled = (count + 1).cast("decimal(19,0)") * PROBABILITY_SCALE
    return 1 + call_function(
        "div", scaled, expr(f"greatest({total_col} + vocabulary, 1)")
    )


def _divergence(p: str, q: str) -> Column:
    return expr(f"({p} - {q}) * ({p} - {q}) DIV {q}")


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
