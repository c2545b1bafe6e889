"""Bitmap encoding of integer ids. Each bucket (``neighbourhood``) packs 64 consecutive ids into one row's long."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.types import IntegralType

# Ids that differ only in this many low-order bits share a bitmap bucket.
BITMAP_OFFSET_BITS = 6


def is_integer_key(key: str, *dfs: DataFrame) -> bool:
    """Return whether ``key`` has an integral type in all the given DataFrames."""
    return all(
        isinstance(df.select(key).schema[0].dataType, IntegralType) for df in dfs
    )


def neighbourhood(key: str) -> Column:
    """Return the bitmap bucket number of an id."""
    return shiftright(col(key).cast("long"), BITMAP_OFFSET_BITS)


def id_bit_mask(key: str) -> Column:
    """Return the bit mask of an id within its bitmap bucket."""
    return expr(f"shiftleft(1L, int(`{key}` & {2**BITMAP_OFFSET_BITS - 1}))")
