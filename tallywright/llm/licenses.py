"""License detection by diagonal voting, using only built-in DataFrame functions.

When a document matches a template, their shared word n-grams have a constant position offset, called a diagonal.
Inserting or deleting a word shifts the rest of the passage to an adjacent diagonal.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallywright.llm.columns import select_id_and_text, lower_ascii
from tallywright.llm.license_templates import TEMPLATES, LicenseTemplate
from tallywright.llm.segments import PLAIN_WORD_PATTERN
from tallywright.session import create_small_df

# Limits the size of the broadcast template n-grams. This is several times the word count of all common licenses.
MAX_TEMPLATE_WORDS = 1_000_000

_DOCUMENT_KEY = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all template matches in each document, ignoring punctuation and ASCII case.

    Returns ``doc_id``, ``n_words`` and ``spans`` (sorted by position) for each input row. A span has ``start`` and
    ``stop`` (zero-based word offsets, ``stop`` exclusive), ``template`` (its index in ``templates``), ``label`` and
    ``similarity``: the number of words matched in order, divided by the longer of the span and the template.
    Diagonals up to ``max_drift`` words apart are merged into one span, unless the template requires an exact match.

    Null and empty texts have no words or spans. Duplicate rows and null ids each produce an output row, other columns
    are ignored, and empty input returns no rows. The texts are scanned once and never shuffled.
    """
    template_ngrams, sizes = _build_template_ngrams(
        docs.sparkSession, templates, gram_words
    )
    doc_ngrams = _explode_ngrams(select_id_and_text(docs, id_col, text_col), sizes)
    # Keep each document's sentinel row along with the votes, so documents without a match still appear in the output.
    is_sentinel = col("size") == 0
    votes = doc_ngrams.join(broadcast(template_ngrams), "hash", "left").where(
        col("template").isNotNull() | is_sentinel
    )

    is_exact_match = concat_ws(" ", F.slice(array("gram.*"), 1, col("size"))) == col(
        "template_gram"
    )
    diagonals = votes.groupBy(
        *_DOCUMENT_KEY, "template", (col("at") - col("template_at")).alias("diagonal")
    ).agg(
        collect_set(when(is_exact_match, struct("at", "template_at", "size"))).alias(
            "votes"
        ),
        count_if(is_sentinel).alias("copies"),
    )
    spans = _verify_matches(
        _merge_diagonals(diagonals.repartition(*_DOCUMENT_KEY), max_drift)
    )
    per_document = spans.groupBy(*_DOCUMENT_KEY).agg(
        array_sort(collect_list("span")).alias("spans"), F.sum("copies").alias("copies")
    )
    per_input_row = per_document.withColumn("copy", explode(sequence(lit(1), "copies")))
    return per_input_row.select("doc_id", "n_words", "spans")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the template n-grams with their positions, and the n-gram sizes used. A short template is one n-gram."""
    rows, sizes = [], {gram_words}
    for template_index, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(PLAIN_WORD_PATTERN, text.encode().lower().decode())
        if not words:
            raise ValueError(f"The template for {label!r} has no words.")
        size = min(gram_words, len(words))
        sizes.add(size)
        for pos in range(len(words) - size + 1):
            rows.append(
                (
                    template_index,
                    label,
                    len(words),
                    float(min_similarity),
                    pos,
                    words[pos : pos + size],
                )
            )
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_WORDS} words together; scan for a part of them at a time."
        )

    schema = "number int, label string, length int, min_similarity double, template_at int, words array<string>"
    ngrams = create_small_df(spark, rows, schema).select(
        _ngram_hash(
            F.size("words"), [get("words", n) for n in range(gram_words)], sizes
        ).alias("hash"),
        struct("number", "label", "length", "min_similarity").alias("template"),
        "template_at",
        concat_ws(" ", "words").alias("template_gram"),
    )
    return ngrams, sorted(sizes)


def _explode_ngrams(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per word position and n-gram size, plus one sentinel row per text with size 0 and a null hash."""
    words = texts.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        regexp_extract_all(lower_ascii(col("text")), lit(PLAIN_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    shifted = [
        F.slice("words", n + 1, F.size("words")).alias(f"word_{n}")
        for n in range(sizes[-1])
    ]
    ngrams = words.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        arrays_zip(*shifted).alias("grams"),
    ).select(*_DOCUMENT_KEY, posexplode_outer("grams").alias("at", "gram"))
    ngram_hash = _ngram_hash(
        col("size"), [col(f"gram.word_{n}") for n in range(sizes[-1])], sizes
    )
    row_sizes = when(col("at") > 0, lit(sizes)).otherwise(lit([0, *sizes]))
    return ngrams.withColumn("size", explode(row_sizes)).withColumn("hash", ngram_hash)


def _ngram_hash(size: Column, words: list[Column], sizes: Iterable[int]) -> Column:
    """Hash ``size`` and the first ``size`` words, so an n-gram truncated at the end of a text can't match a shorter one."""
    return coalesce(*[when(size == k, xxhash64(lit(k), *words[:k])) for k in sizes])


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, with each band's votes sorted by text position."""
    window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    allowed_drift = when(
        col("template.min_similarity") < 1,
        least(lit(max_drift), col("template.length") / 2),
    )
    is_same_band = col("diagonal") - lag("diagonal").over(window) <= allowed_drift
    return (
        diagonals.withColumn("opens_band", when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(window))
        .groupBy(*_DOCUMENT_KEY, "template", "band")
        .agg(
            array_sort(flatten(collect_list("votes"))).alias("votes"),
            F.sum("copies").alias("copies"),
        )
    )


def _verify_matches(bands: DataFrame) -> DataFrame:
    """Add a ``span`` column, which is null unless enough words match the template in order to reach its threshold."""

    def extend_chain(chain: Column, vote: Column) -> Column:
        stop = vote["at"] + vote["size"]
        template_stop = vote["template_at"] + vote["size"]
        new_words = least(
            vote["size"], stop - chain["stop"], template_stop - chain["template_stop"]
        )
        return when(
            new_words > 0,
            make_chain(stop, template_stop, chain["agreeing"] + new_words),
        ).otherwise(chain)

    def make_chain(
        stop: Column, template_stop: Column, matched_words: Column
    ) -> Column:
        return struct(
            stop.alias("stop"),
            template_stop.alias("template_stop"),
            matched_words.alias("agreeing"),
        )

    chained = bands.withColumn(
        "chain", aggregate("votes", make_chain(lit(0), lit(0), lit(0)), extend_chain)
    )
    start = get("votes", 0)["at"].cast("long")
    stop = col("chain.stop").cast("long")
    similarity = col("chain.agreeing") / greatest("template.length", stop - start)
    span = struct(
        start.alias("start"),
        stop.alias("stop"),
        col("template.number").alias("template"),
        col("template.label").alias("label"),
        similarity.alias("similarity"),
    )
    return chained.withColumn(
        "span", when(similarity >= col("template.min_similarity"), span)
    )
