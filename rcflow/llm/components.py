"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcflow.llm.staging import staged


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (columns ``a`` and ``b``, longs).

    ``component`` is the smallest node reachable. Each round hangs every
    node's greater neighbours, then its smaller ones, on the smallest node it
    knows, until all edges are stars. The minimum of a node is found with
    partial sums, so a node with very many links is no single task's work.
    Links of a node with itself and links with a null are no links; nodes
    without a link are not returned.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
                   "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.select("high", "low").union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        stars = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        lower = stars.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(lower.union(least).distinct(), "links")
        before, now = now, _state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
