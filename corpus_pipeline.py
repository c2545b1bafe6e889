"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last return a subset of the rows of ``docs``, with all columns unchanged.

Null text is treated as empty, long text is not truncated, and empty input produces empty output. Documents are keyed
by ``doc_id`` and text, so rows with null or duplicate ids are each evaluated on their own text. Rows that match on
both count as one document: the stages that compare documents keep only one of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, xxhash64

from tallywright.llm import queries
from tallywright.llm.columns import text_or_empty
from tallywright.llm.decontamination import find_contamination
from tallywright.llm.exact_dedup import find_exact_duplicates
from tallywright.llm.quality import quality_score
from tallywright.llm.shuffles import filter_by_verdicts, materialize
from tallywright.llm.simhash import find_near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, which is trained on the tables in ``sf_dir``, not ``docs``."""
    model = queries.train_quality_classifier(
        *[queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    )
    return docs.where(quality_score(model) >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the smallest id."""
    return filter_by_verdicts(
        docs, _doc_key(), find_exact_duplicates(_select_keyed_docs(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    clusters = find_near_duplicates(
        _select_keyed_docs(docs),
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_BIT_DISTANCE,
    )
    return filter_by_verdicts(
        docs,
        _doc_key(),
        clusters.withColumn("kept", col("doc_id") == col("component_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    overlaps = find_contamination(
        _select_keyed_docs(docs), benchmark, window_words=queries.WINDOW_WORDS
    )
    return filter_by_verdicts(
        docs, _doc_key(), overlaps.withColumn("kept", size("spans") == 0)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences that list their source ``doc_ids``."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _doc_key() -> Column:
    """Build the composite document key. It is never null, and sorts by ``doc_id`` with nulls last."""
    text_hash = xxhash64(text_or_empty("text"))
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        text_hash.alias("text_hash"),
    )


def _select_keyed_docs(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_key().alias("doc_id"), "text")
