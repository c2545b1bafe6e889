"""Document quality classification using a sparse rule ensemble over text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallywright.llm.columns import select_id_and_text
from tallywright.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallywright.llm.text_statistics import STATISTICS, text_statistics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> RuleEnsemble:
    """Train a binary classifier on the texts in ``docs`` and their 0/1 ``labels``. Print the model to see its rules.

    Training uses at most ``max_examples`` labeled documents, sampled by id hash, so the model is deterministic
    regardless of partitioning. Labels other than 0 or 1, labels without a matching document, and documents with
    conflicting labels are ignored. Rows are deduplicated. With no training examples every text scores 0.5; with only
    one class, every text scores the smoothed positive rate.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    label = col(label_col).try_cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(col(id_col).alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with_stats = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "label", text_statistics("text").alias("of")
    )
    # Reapply the limit because one id may have multiple texts.
    examples = (
        with_stats.select("doc_id", "label", "of.*")
        .distinct()
        .orderBy("doc_id", *STATISTICS)
        .limit(max_examples)
    )
    table = examples.toArrow()
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, table["label"].to_numpy().astype(np.float64), penalty=penalty
    )


def quality_score(model: RuleEnsemble, text_col: str = "text") -> Column:
    """Return the predicted probability that a text has label 1. The score depends only on the full text."""
    return model.probability(text_statistics(text_col))


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying ``statistics`` for each row, without a shuffle.

    A null text is scored as an empty string, whose statistics are all 0. Identical texts get the same score. Duplicate
    rows and null ids each produce an output row, other columns are ignored, and empty input returns no rows.
    """
    with_stats = docs.select(
        col(id_col).alias("doc_id"), text_statistics(text_col).alias("statistics")
    )
    return with_stats.select(
        "doc_id", model.probability(col("statistics")).alias("score"), "statistics"
    )
