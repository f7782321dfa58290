"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.store import stored

#: Links that one task writes, where there are enough for ``LEAST_PARTS`` tasks.
PART_LINKS, LEAST_PARTS = 200_000, 12


def _star(links: DataFrame, every: DataFrame, parts: int) -> DataFrame:
    """Link the ends ``v`` of ``links`` to the smallest neighbour that ``every`` has of ``u``."""
    least = every.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    # Joined with a stored table, a node with very many neighbours is split over tasks.
    return links.join(stored(least.coalesce(parts), "least-neighbours"), "u")


def _not_in_stars(links: DataFrame, parts: int) -> int:
    """Number of nodes with two smaller neighbours, or with a smaller and a larger one."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionAll(
        links.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 0 AND smaller + larger > 1").coalesce(parts).count()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for ``(a, b)`` links; a component is its smallest node.

    Large-star and small-star steps alternate: each node's neighbours are
    linked to the smallest of them, first those above the node, then those
    below.  The number of links never grows, no node's neighbours need fit in
    one task, and the links end as one star per component after about as many
    rounds as its diameter has binary digits.  Each round is a stored table,
    in no more parts than its links need: with few links, rounds would
    otherwise spend their time on starting tasks.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    parts = max(LEAST_PARTS, ceil(links.count() / PART_LINKS))
    while _not_in_stars(links, parts):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both.where("v > u"), both, parts).select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        large = stored(large.coalesce(parts), "links")
        small = _star(large, large, parts)
        below = small.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = stored(below.unionByName(small.select("u", F.col("least").alias("v"))).distinct().coalesce(parts), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
