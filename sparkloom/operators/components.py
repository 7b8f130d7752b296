"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node on a link; component is its smallest reachable node.

    Each round points all neighbours of a node at the smallest one among
    them, first those above the node, then those below it. That keeps one
    link per node in the end and needs about log(longest path) rounds. The
    minima are ordinary aggregates, so a node with very many links is folded
    before the shuffle. Links with a null end, and links of a node to itself,
    only declare their nodes.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    nodes = (ends.select(F.col("u").alias("node")).union(ends.select("v"))
             .where("node IS NOT NULL").distinct())
    edges = cut_lineage(ends.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _settled(edges):
        edges = cut_lineage(_point_down(_point_up(edges)))
    return (nodes.join(edges.withColumnsRenamed({"u": "node", "v": "component"}), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node either has one link down or is only linked to from above."""
    roles = (edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("top"))
             .union(edges.select("v", F.lit(0), F.lit(1)))
             .groupBy("node").agg((F.sum("down") + F.max("top")).alias("roles")))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1


def _point_up(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where("v > u").select(
        F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()


def _point_down(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
