"""Connected components of a graph that is never held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one link, to a node ``b`` that has none to a smaller one."""
    ends = edges.select("a", F.lit(1).alias("down")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.sum("down").alias("down"), F.count("*").alias("n")).where("down > 0 and n > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``.  In every round each node
    hands the smallest neighbour to its other neighbours (larger ones, then
    smaller ones), which halves distances, until all nodes point at their root.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours are linked to the smallest one.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        # Smaller neighbours and the node itself are linked to the smallest one.
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = materialize(large.join(small, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("x")).select("x.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
