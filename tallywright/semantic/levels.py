"""Grouping sets for subtotals. Unlike Spark's grouping IDs, level numbers match across facts with different keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

# The full list of group-by attributes, followed by the subsets to compute subtotals for.
GroupingSets = Sequence[Sequence[str]]


def restrict_levels(levels: GroupingSets, attributes: Collection[str]) -> GroupingSets:
    """Restrict each grouping set to the given ``attributes``."""
    return [[name for name in level if name in attributes] for level in levels]


def expand_grouping_sets(df: DataFrame, levels: GroupingSets) -> DataFrame:
    """Replicate each row once per grouping set, ready to be grouped by ``level`` and the attributes."""
    level = explode(lit(list(range(len(levels))))) if len(levels) > 1 else lit(0)
    return nullify_rolled_up_attributes(df.withColumn("level", level), levels)


def nullify_rolled_up_attributes(df: DataFrame, levels: GroupingSets) -> DataFrame:
    """Set to null the attributes that are not in the grouping set of each row's ``level``."""
    level_ids_by_attribute = {
        name: [i for i, level in enumerate(levels) if name in level]
        for name in levels[0]
    }
    masked_columns = {
        name: when(col("level").isin(level_ids), col(name))
        for name, level_ids in level_ids_by_attribute.items()
        if len(level_ids) < len(levels)
    }
    return df.withColumns(masked_columns) if masked_columns else df
