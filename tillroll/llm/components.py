"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_counted
from tillroll.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Alternates two steps that keep connectivity: every larger neighbour of a
    node is linked to the smallest node around it, then every node's smaller
    neighbours are.  Each component ends as a star around its smallest node
    after a number of turns that grows with the logarithm of its size.  A
    node's neighbourhood is only ever aggregated or joined, never gathered.
    """

    def to_smallest(links: DataFrame) -> DataFrame:
        """Links ``(a, b)`` with b and a itself tied to the smallest of a and its b's."""
        least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"), F.count("*").alias("n"))
        return join_counted(links, least, ["a"])

    def unfinished(links: DataFrame) -> bool:
        """Whether some node has two links to smaller ones, or one of each kind."""
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return bool(seen.where("up > 1 or up = 1 and down = 1").limit(1).count())

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while unfinished(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a != b").distinct()
        small = to_smallest(down)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .where("a != b").distinct()
        )
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
