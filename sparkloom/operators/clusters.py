"""Density-based clusters of integer points, the counterpart of the outlier search.

A coordinate is dense if enough points lie around it. Dense coordinates in one
small tile are all near each other, so a tile is one node, and tiles are linked
where two of their dense coordinates are near. Clusters are the connected
components of the tiles. Equal coordinates are one row until the end, so the
work follows the occupied places, not the points on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.grid import packed, tile
from sparkloom.operators import spatial
from sparkloom.operators.components import connected_components
from sparkloom.operators.joins import lookup, shuffled
from sparkloom.session import cut_lineage


def _tile_links(dense: DataFrame, r: float, side: int) -> DataFrame:
    """(a, b): tiles of ``side`` with dense coordinates (x, y) closer than ``r``, each two once."""
    gap = lambda steps: max(0, (abs(steps) - 1) * side + 1) if steps else 0  # the least distance along one axis
    far = 1
    while gap(far + 1) < r:
        far += 1
    ahead = [(i, j) for i in range(far + 1) for j in range(-far, far + 1) if (i, j) > (0, 0) and gap(i) ** 2 + gap(j) ** 2 < r * r]
    tiles = (dense.groupBy(tile(F.col("x"), side).alias("tx"), tile(F.col("y"), side).alias("ty"))
             .agg(F.collect_list(F.struct("x", "y")).alias("spots")))
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ahead)).cast("array<struct<i:int,j:int>>")
    asking = tiles.withColumn("o", F.explode(steps)).select(
        packed(F.col("tx"), F.col("ty")).alias("a"), packed(F.col("tx") + F.col("o.i"), F.col("ty") + F.col("o.j")).alias("b"),
        F.col("spots").alias("a_spots"))

    def near(p: Column, q: Column) -> Column:
        d_x, d_y = (p[c].cast("long") - q[c] for c in ("x", "y"))
        return d_x * d_x + d_y * d_y < F.lit(r * r)

    return (shuffled(asking).join(tiles.select(packed(F.col("tx"), F.col("ty")).alias("b"), "spots"), "b")
            .where(F.exists("a_spots", lambda p: F.exists("spots", lambda q: near(p, q)))).select("a", "b"))


def density_clusters(points: DataFrame, r: float, k: int) -> DataFrame:
    """(point_id, cluster_id, dense) for every point (point_id, x, y) with both coordinates.

    A point is dense if at least ``k`` points, itself included, are closer than
    ``r``. Dense points closer than ``r`` share a cluster, also through others;
    ``cluster_id`` is the smallest point_id among its dense points. Another
    point joins the cluster of the closest dense point that is near it, of
    equally close ones the smallest point_id. All others have no cluster.
    """
    kept = cut_lineage(points.where("x IS NOT NULL AND y IS NOT NULL").select("point_id", "x", "y", packed(F.col("x"), F.col("y")).alias("place")))
    places = kept.groupBy("place", "x", "y").agg(F.min("point_id").alias("least"), F.count("*").alias("n"))
    side = spatial.dense_tile_side(r)
    node = packed(tile(F.col("x"), side), tile(F.col("y"), side)).alias("node")
    places = cut_lineage(places.select("*", node).withColumn("crowd", F.sum("n").over(Window.partitionBy("node"))))
    # Who shares a tile with enough points is dense; only the others count what lies around them.
    around = (spatial.neighbour_counts(kept, r, places.where(F.col("crowd") < k).select("x", "y"))
              .select(packed(F.col("x"), F.col("y")).alias("place"), "neighbours"))
    places = cut_lineage(places.join(around, "place", "left").select(
        "place", "x", "y", "least", "n", (F.coalesce("neighbours", "crowd") >= k).alias("dense"), "node"))
    dense = places.where("dense")
    probe = lambda rows, *more: rows.select(F.col("x").alias("a_x"), F.col("y").alias("a_y"), *more)

    links = _tile_links(dense, r, side)
    grouped = cut_lineage(dense.join(connected_components(links).withColumnRenamed("component", "top"), "node", "left")
                          .select("place", "x", "y", "least", F.coalesce("top", "node").alias("top")))
    ids = grouped.groupBy("top").agg(F.min("least").alias("cluster_id"))
    clustered = cut_lineage(lookup(grouped, ids, "top"))

    d_x, d_y = (F.col(f"a_{c}").cast("long") - F.col(c) for c in ("x", "y"))
    border = (spatial.near_pairs(probe(places.where("NOT dense"), F.col("place").alias("a_place")), clustered, r)
              .groupBy(F.col("a_place").alias("place"))
              .agg(F.min_by("cluster_id", F.struct(d_x * d_x + d_y * d_y, F.col("least"))).alias("cluster_id")))
    found = clustered.select("place", "cluster_id").union(border)
    result = places.select("place", "dense").join(found, "place", "left")
    return lookup(kept, result, "place", places.select("place", "n")).select("point_id", "cluster_id", "dense")
