"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of its neighbourhood."""
    both = _directed(edges)
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))
    )


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``),
    where root is the least node reachable.

    Alternates the two star steps until the edges no longer change, which takes
    about log(longest path) rounds. Every round is cut off with a reliable
    checkpoint. Rows with a null end and self links are ignored.
    """
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        edges = _small_star(_large_star(edges)).where("a <> b").distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def tree_roots(parents: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of a forest with one row ``(node, parent)``
    for each node below a root. Paths halve in every round."""
    tops = parents.select("node", F.col("parent").alias("root"), F.lit(True).alias("moved"))
    while not tops.where("moved").isEmpty():
        above = tops.select(F.col("node").alias("root"), F.col("root").alias("above"))
        tops = tops.join(above, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")
        ).checkpoint()
    return tops.select("node", "root")
