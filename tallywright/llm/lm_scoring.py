"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

A document resembles the target if its loss is lower under a target model than under a model of the whole corpus. Both
n-gram models use the same order, smoothing and vocabulary. The vocabulary comes from the tokenizer, so neither model
has out-of-vocabulary words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallywright.llm.blocks import (
    BATCH_BYTES,
    EncodedLists,
    ids_to_binary,
    dictionary_encode_lists,
    binary_to_ids,
    map_blocks,
    limit_arrow_batch_size,
)
from tallywright.llm.columns import select_id_and_text, text_or_empty
from tallywright.llm.shuffles import materialize
from tallywright.llm.tallies import MAX_BROADCAST_KEYS, partial_counts, sum_weights
from tallywright.llm.tokenizer import Tokenizer

_MODELS = ("target", "background")

# Losses are summed as fixed-point integers, so scores do not depend on task completion order.
_UNITS_PER_BIT = 2**24


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    tokenizer: Tokenizer,
    *,
    order: int = 2,
    discount: float = 0.75,
    folds: int = 2,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each document with a target model trained on ``target`` and a background model trained on ``docs``.

    Returns for each input row ``doc_id``, ``n_tokens`` (including one end token), ``target_loss`` and
    ``background_loss`` in bits per token, and their difference ``score``. Lower scores are closer to the target. Both
    models use interpolated absolute discounting, from n-grams of ``order`` down to the uniform distribution. Counts
    are never sampled or pruned.

    A model has an artificially low loss on its own training data. To avoid this leakage, texts from both tables are
    assigned to ``folds`` by the sum of their token ids, which keeps duplicates in the same fold, and each fold is
    scored with counts from the other folds. With ``folds=1``, the single fold is scored with its own counts.

    A null or empty text contains only the end token. An empty target yields a uniform model. Duplicate rows are all
    counted and, like null ids, each produce an output row. Other columns are ignored, and empty input returns no rows.
    """
    # Encode an n-gram as an integer with one digit per token id, the last token least significant. One extra digit
    # value is reserved for the boundary token at the start and end of a text.
    base = tokenizer.size + 1
    if min(order, folds) < 1 or base**order * folds >= 2**63 or not 0 < discount <= 1:
        raise ValueError(
            "An n-gram and its fold must fit into 63 bits, and the discount be above 0 and at most 1."
        )

    def tokenize(texts: pa.Array) -> pa.Array:
        return ids_to_binary(*tokenizer.ids(texts, end_id=base - 1))

    def ngrams_from_ids(block: pa.Array) -> EncodedLists:
        return _encode_ngrams(*binary_to_ids(block), order, base, folds)

    def ngrams_from_texts(texts: pa.Array) -> EncodedLists:
        return _encode_ngrams(
            *tokenizer.ids(texts, end_id=base - 1), order, base, folds
        )

    tokenized = map_blocks(
        tokenize,
        select_id_and_text(docs, id_col, text_col),
        "text",
        "binary",
        BATCH_BYTES,
    )
    target_texts = target.select(text_or_empty(text_col).alias("text"))
    with limit_arrow_batch_size(docs.sparkSession):
        tokenized = materialize(
            tokenized.withColumnRenamed("text", "ids"), "token-ids", compression="zstd"
        )
        target_counts = partial_counts(
            target_texts, "text", ngrams_from_texts, "long"
        ).toDF("key", "target")
        background_counts = partial_counts(
            tokenized, "ids", ngrams_from_ids, "long"
        ).toDF("key", "background")
        combined_counts = target_counts.unionByName(
            background_counts, allowMissingColumns=True
        )
        counts = materialize(_counts_for_folds(combined_counts, folds), "gram-counts")

    losses = [
        F.round(-log2(f"p_{model}") * _UNITS_PER_BIT).cast("long").alias(model)
        for model in _MODELS
    ]
    weights = _with_probabilities(counts, order, base, discount).where(
        "occurrences > 0"
    )
    weights = materialize(
        weights.select(expr(f"key * {folds} + fold AS key"), "occurrences", *losses),
        "gram-losses",
    )
    with_token_counts = tokenized.withColumn("n_tokens", expr("length(ids) div 4"))
    total_losses = sum_weights(
        with_token_counts, "ids", ngrams_from_ids, weights, max_broadcast_keys
    )

    def to_bits_per_token(scaled_loss: Column) -> Column:
        return scaled_loss / _UNITS_PER_BIT / col("n_tokens")

    return total_losses.select(
        "doc_id",
        "n_tokens",
        *[to_bits_per_token(col(model)).alias(f"{model}_loss") for model in _MODELS],
        to_bits_per_token(col("target") - col("background")).alias("score"),
    )


def _encode_ngrams(
    ids: np.ndarray, offsets: np.ndarray, order: int, base: int, folds: int
) -> EncodedLists:
    """Encode the n-gram ending at each token, with the fold as the last digit. Texts are left-padded with boundary tokens."""
    ngrams, lagged_ids = ids.astype(np.int64), ids
    for lag in range(1, order):
        lagged_ids = np.roll(lagged_ids, 1)
        lagged_ids[offsets[:-1]] = base - 1
        ngrams += lagged_ids * np.int64(base**lag)
    ngrams *= folds
    ngrams += np.repeat(
        np.add.reduceat(ids, offsets[:-1], dtype=np.int64) % folds, np.diff(offsets)
    )
    return dictionary_encode_lists(pa.ListArray.from_arrays(offsets, ngrams))


def _counts_for_folds(partials: DataFrame, folds: int) -> DataFrame:
    """Return, per n-gram and fold, the in-fold ``occurrences`` and each model's training count for scoring that fold."""

    def aggregate_fold(fold: int) -> Column:
        in_fold = col("key") % folds == fold
        sums = [
            zeroifnull(F.sum(when(~in_fold | (folds == 1), col(model)))).alias(model)
            for model in _MODELS
        ]
        return struct(
            lit(fold).alias("fold"),
            F.sum(when(in_fold, col("background"))).alias("occurrences"),
            *sums,
        )

    per_ngram = partials.groupBy(expr(f"key DIV {folds} AS gram")).agg(
        array(*map(aggregate_fold, range(folds))).alias("folds")
    )
    return per_ngram.select(col("gram").alias("key"), inline("folds"))


def _with_probabilities(
    counts: DataFrame, order: int, base: int, discount: float
) -> DataFrame:
    """Add each model's conditional probability of an n-gram's last token given its context.

    The number of n-grams that share a context or suffix is at most the vocabulary size, so group sizes are bounded.
    """
    if order == 1:
        with_backoff = counts.withColumns(
            {f"shorter_{model}": lit(1 / base) for model in _MODELS}
        )
    else:
        suffix = col("key") % base ** (order - 1)
        lower_order = counts.groupBy("fold", suffix.alias("key")).agg(
            *[F.sum(model).alias(model) for model in _MODELS]
        )
        lower_order = _with_probabilities(
            lower_order, order - 1, base, discount
        ).select(
            "fold",
            col("key").alias("suffix"),
            *[col(f"p_{model}").alias(f"shorter_{model}") for model in _MODELS],
        )
        with_backoff = counts.withColumn("suffix", suffix).join(
            lower_order, ["fold", "suffix"]
        )
    context_window = Window.partitionBy("fold", "context")

    def smoothed_probability(model: str) -> Column:
        count = col(model)
        backoff_prob = col(f"shorter_{model}")
        discounted_mass = discount * count_if(count > 0).over(context_window)
        smoothed_count = (
            greatest(count - discount, lit(0.0)) + discounted_mass * backoff_prob
        )
        return coalesce(
            try_divide(smoothed_count, F.sum(count).over(context_window)), backoff_prob
        )

    return with_backoff.withColumn("context", expr(f"key div {base}")).select(
        *counts.columns,
        *[smoothed_probability(model).alias(f"p_{model}") for model in _MODELS],
    )
