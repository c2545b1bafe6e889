"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, translate


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select an operator's two input columns as ``doc_id`` and ``text``."""
    return docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``n_folds - 1`` for holdout splits, or null if the ID is null."""
    return crc32(col(id_col).cast("string")) % n_folds
