"""Connected components of a graph given as links, by alternating large-star
and small-star steps until nothing changes.

Both steps only group by a node and join the group's minimum back, so a node
with very many links is spread over tasks (map-side minima, splittable join)
and no list of neighbours is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvault.llm.common import keep


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its
    neighbourhood."""
    both = _both_ways(links)
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, u: str, v: str) -> DataFrame:
    """(node, component) for every node that has a link; the component is its
    smallest node. Loops, repeated links and either direction are fine, links
    with a null end are ignored, and no links give no rows."""
    edges = links.where(F.col(u) != F.col(v)).select(
        F.greatest(F.col(u), F.col(v)).alias("u"), F.least(F.col(u), F.col(v)).alias("v")
    )
    edges = keep(edges.distinct(), "links")
    before = _state(edges)
    while before[0]:
        edges = keep(_small_star(_large_star(edges).distinct()).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
