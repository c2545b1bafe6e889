"""Set-based equivalents of row-level database writes: upsert, patch and insert-if-absent.

All are implemented as aggregates, so the versions of a hot key are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

# Metadata columns that sort the rows of a file scan in delivery order.
ARRIVAL_ORDER = (
    "_metadata.file_modification_time",
    "_metadata.file_path",
    "_metadata.row_index",
)


def get_latest_by_cursor(
    df: DataFrame, key: str | Sequence[str], cursor: str
) -> DataFrame:
    """Return the row with the highest ``cursor`` for each key, preserving nulls in its other columns.

    The cursor must not be null. Rows with the same key and cursor are assumed to be exact duplicates.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # One aggregate per column, rather than one over a struct, lets Spark prune unused columns.
    latest_cols = [
        expr(f"max_by(`{name}`, `{cursor}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols).select(*df.columns)


def get_latest_by_order(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the last row for each key, sorted by the ``order_by`` columns with nulls first."""
    packed = df.select(
        key, struct(*df.columns).alias("_row"), struct(*order_by).alias("_order")
    )
    return (
        packed.groupBy(key).agg(max_by("_row", "_order").alias("_row")).select("_row.*")
    )


def get_latest_delivered(
    scan: DataFrame, key: str, cursor: str | None = None
) -> DataFrame:
    """Return the latest row for each key of a file scan, by ``cursor`` if given and then by delivery order."""
    return get_latest_by_order(scan, key, *filter(None, [cursor]), *ARRIVAL_ORDER)


def last_non_null(column: str, order_by: str) -> Column:
    """Aggregate ``column`` to its last non-null value, equivalent to applying patches in order."""
    return expr(f"max_by({column}, IF({column} IS NULL, NULL, {order_by}))")


def flag_new_keys(
    df: DataFrame, existing: DataFrame, key: str, order_by: str, eligible: Column
) -> DataFrame:
    """Add ``is_new``, which is true for the first ``eligible`` row of each key that is not in ``existing``.

    ``order_by`` must uniquely identify a row. Null keys never conflict, so all eligible rows with a null key are new.
    """
    first_rows = (
        df.where(eligible)
        .groupBy(key)
        .agg(F.min(order_by).alias(order_by))
        .join(existing.select(key).distinct(), key, "left_anti")
        .select(order_by, lit(True).alias("is_new"))
    )
    is_new = eligible & (col(key).isNull() | col("is_new").isNotNull())
    return df.join(first_rows, order_by, "left").withColumn("is_new", is_new)
