"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``a``-``b``; the root is the smallest node it is linked to.

    Each round hangs the neighbours of every node on the smallest of them, first
    the larger neighbours, then the smaller ones, until every component is a star.
    Neighbours are never gathered: a node's smallest neighbour is an aggregate.
    """
    checkpoint_dir(edges.sparkSession)
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = ordered.distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(lowest, "a")
        links = joined.select("a", F.col("m").alias("b")).union(joined.where("b != m").select("b", "m")).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def joined_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``roots`` as ``components`` returns them, after more ``edges``; a node without a root so far is its own."""

    def root_of(side: str) -> DataFrame:
        return roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))

    between = edges.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
    between = between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    moved = components(between).select(F.col("node").alias("root"), F.col("root").alias("new_root")).checkpoint()
    old = roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
    new = moved.join(roots, moved["root"] == roots["node"], "left_anti").select(F.col("root").alias("node"), F.col("new_root").alias("root"))
    return old.union(new)


def _state(links: DataFrame) -> tuple:
    """A count and an order-free digest, equal for equal edge lists."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(h % 1_000_000_007), F.bit_xor(h)).first())
