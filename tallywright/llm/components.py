"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tallywright.llm.shuffles import join_spread, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ``one`` and ``other``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves have no output row. In each iteration, every node takes its smallest neighbour as its parent.
    Parent edges are redirected to the grandparent, and all other edges to the parents of their endpoints (Liu and
    Tarjan, 2019). This halves path lengths, so the number of iterations is logarithmic in the component size.
    """
    edges = materialize(
        _canonicalize_edges(input_edges.withColumn("moved", lit(True))), "links"
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_low_parent = join_spread(
            edges, parents.toDF("low", "low_parent"), ["low"], "high", "left"
        )
        with_parents = join_spread(with_low_parent, parents, ["high"], "low", "inner")
        is_parent_edge = col("low") == col("parent")
        updated_edges = with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
            coalesce("low_parent", "low").alias("other"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges), "links")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher node to the lower, and deduplicate."""
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return (
        edges.where("one <> other")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )
