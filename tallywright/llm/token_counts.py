"""Count tokens per document without materializing token ids."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallywright.llm.blocks import apply_blockwise, limit_arrow_batch_size
from tallywright.llm.columns import select_id_and_text
from tallywright.llm.shuffles import materialize
from tallywright.llm.tallies import MAX_BROADCAST_KEYS, partial_counts, sum_weights
from tallywright.llm.tokenizer import Tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each text, excluding BOS and EOS tokens. Counts match the tokenizer's library exactly.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Both counts are 0 for null and empty texts.
    Duplicate rows and null ids each get their own result, other columns are ignored, and empty input yields no rows.

    The first pass finds the distinct pre-tokens in the corpus and encodes each once to get its token count. The second
    joins those counts to each document's pre-token frequencies and sums them (see ``sum_weights``).
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )

    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pc.list_value_length(tokenizer.encode(pre_tokens)).cast(pa.int64())

    vocabulary = (
        partial_counts(texts, "text", tokenizer.pre_tokens, "string")
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("n_tokens", apply_blockwise(count_subwords, col("key"), "long"))
    )
    with limit_arrow_batch_size(docs.sparkSession):
        vocabulary = materialize(vocabulary, "vocabulary")
    return sum_weights(
        texts, "text", tokenizer.pre_tokens, vocabulary, max_broadcast_keys
    )
