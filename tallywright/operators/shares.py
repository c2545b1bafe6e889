"""Compute each row's share of a total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywright.functions.money import ratio
from tallywright.session import cut_lineage


def with_share(totals: DataFrame, value: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: ``value`` as a fraction of its sum over all rows, or 0 where that sum is 0.

    With ``within``, the sum is computed over a window partitioned by those columns. Each partition should hold
    aggregated rows, such as the category totals of one chart, rather than raw fact rows.
    """
    if within:
        return totals.withColumn(
            "share", ratio(value, F.sum(value).over(Window.partitionBy(*within)))
        )
    totals = cut_lineage(totals)
    return totals.withColumn("share", ratio(value, totals.agg(F.sum(value)).scalar()))
