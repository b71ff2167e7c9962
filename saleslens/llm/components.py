"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of the edges
    (a, b), both long.

    Each turn links every node's neighbours to the smallest of them, first
    towards smaller nodes only, then for all. Paths shorten by half or better,
    and the table never outgrows the edges, whatever the number of neighbours.
    """
    forward = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a > b").distinct(), "graph")
    while not _all_stars(forward):
        both = forward.union(forward.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        forward = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "graph")
    roots = forward.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return forward.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _all_stars(forward: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = forward.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        forward.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return nodes.agg(F.count_if(F.col("out") + F.col("in") > 1)).first()[0] == 0
