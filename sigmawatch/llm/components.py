"""Connected components of a large graph, by alternating star operations.

Each round hangs every node's larger neighbours on the smallest node it knows, then
does the same for its smaller neighbours.  Rounds repeat until no link changes; their number
grows with the logarithm of the longest chain.  Links stay in shared tables and never
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links to itself
    do not matter.  Without links the result is empty.
    """
    edges = staged(_down(links), "links")
    before = _state(edges)
    while before[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, once each."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    """The number of links and a digest of them; equal states mean that nothing changed."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1] or 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest of its neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
