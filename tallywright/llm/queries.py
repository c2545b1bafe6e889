"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text), each as ``<table>.parquet``. Most
queries return reports with digests and counts instead of the texts, spans and token ids that the operators produce.

A document with a null id is not assigned to a fold: its ``held_out`` is null, and its label and language are excluded
from training.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallywright.llm.columns import assign_fold, text_or_empty
from tallywright.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from tallywright.llm.decontamination import find_contamination
from tallywright.llm.exact_dedup import find_exact_duplicates
from tallywright.llm.language_id import identify_languages, train_language_model
from tallywright.llm.license_templates import LICENSE_NAMES, TEMPLATES
from tallywright.llm.licenses import scan_licenses
from tallywright.llm.lm_scoring import cross_entropy_difference
from tallywright.llm.packing import build_sequences, pack_documents
from tallywright.llm.quality import score_quality, train_quality_model
from tallywright.llm.rule_ensemble import RuleEnsemble
from tallywright.llm.shuffles import bloom_semi_join
from tallywright.llm.simhash import find_near_duplicates
from tallywright.llm.source_divergence import compute_source_divergence
from tallywright.llm.suffix_dedup import remove_repeated_substrings
from tallywright.llm.token_counts import count_tokens
from tallywright.llm.tokenizer import load_tokenizer
from tallywright.llm.url_filter import filter_urls
from tallywright.session import create_small_df

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
PAD_ID = 0
REPEAT_BYTES = 200

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier on 80% of the labels, holding out the rest for evaluation."""
    return train_quality_model(docs, labels.where(~_is_quality_holdout()))


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality, and flag whether it meets ``threshold`` and whether its label was held out."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(
        docs, train_quality_classifier(docs, read_table(spark, source_dir, "labels"))
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text SHA-256. The largest id in each group is marked to keep."""
    docs = read_table(spark, source_dir, "documents")
    hashed = docs.select(
        "doc_id", "text", sha2(text_or_empty("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(hashed, keep="largest", carry=["text_sha256"])


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the licenses detected in each document.

    The base columns give the count and positions of matches for the four main license names. ``labels`` also includes
    matches from the other templates, and ``score`` is the highest span similarity, or 0 if nothing matches.
    """
    base_indices = [TEMPLATES.index(template) for template in LICENSE_NAMES]
    scanned = scan_licenses(read_table(spark, source_dir, "documents"), TEMPLATES)

    def format_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{spans_col}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_indices))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    docs = read_table(spark, source_dir, "documents")
    groups = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Pack ``docs`` into training sequences of token ids; see ``build_sequences``."""
    pieces = pack_documents(
        docs,
        load_tokenizer(tokenizer_file),
        sequence_length=SEQUENCE_LENGTH,
        end_id=END_ID,
    )
    return build_sequences(
        pieces,
        sequence_length=SEQUENCE_LENGTH,
        pad_id=PAD_ID,
        carry=["doc_id", "start"],
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a CRC-32 instead of its token ids."""
    docs = read_table(spark, source_dir, "documents")
    tokenizer = load_tokenizer(tokenizer_file)
    pieces = pack_documents(
        docs, tokenizer, sequence_length=SEQUENCE_LENGTH, end_id=END_ID, digest=crc32
    )
    return pieces.withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus; the rest is ``held_out``."""
    docs = read_table(spark, source_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return filter_urls(read_table(spark, source_dir, "pages"), rules)


def target_likeness(
    spark: SparkSession, source_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Score each document's similarity to those labeled high quality; a lower ``score`` means more similar.

    The target set is the high-quality documents that are not ``held_out``, and the background set is all documents. No
    document is scored with n-gram counts from its own text.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    positive_labels = read_table(spark, source_dir, "labels").where(
        (col("quality") == 1) & ~_is_quality_holdout()
    )
    scores = cross_entropy_difference(
        docs,
        bloom_semi_join(docs, positive_labels, "doc_id"),
        load_tokenizer(tokenizer_file),
    )
    return scores.withColumn("held_out", _is_quality_holdout())


def document_lengths(
    spark: SparkSession, source_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"), load_tokenizer(tokenizer_file)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the bytes that substring deduplication removes from each document, with a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, source_dir, "documents"), min_bytes=REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text after substring deduplication, along with the removed byte spans."""
    deduped = remove_repeated_substrings(
        read_table(spark, source_dir, "documents"), min_bytes=REPEAT_BYTES, as_text=True
    )
    return deduped.select("doc_id", col("kept").alias("text"), "spans")


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each conversation's renumbered turns after its minimum-cost repair."""
    return extract_repaired_turns(
        repair_conversations(read_table(spark, source_dir, "conversations"))
    )


def conversation_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each conversation's defect counts, the minimum-cost edits that repair it and a digest of the result."""
    return build_repair_report(
        repair_conversations(read_table(spark, source_dir, "conversations"))
    )


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and rank its overrepresented terms."""
    return compute_source_divergence(read_table(spark, source_dir, "documents"))


def get_sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL for ``query``, or None if there is none. Tests compare the two results."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _total_span_length() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def _is_quality_holdout() -> Column:
    return assign_fold("doc_id", 5) == 0
