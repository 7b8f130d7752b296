"""Overlapping boxes, found by an equi-join on tiles whose size follows the boxes'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.functions.grid import covering_level, level_tile
from sparkloom.operators.joins import shuffled

TILE = 8


def box_overlaps(boxes: DataFrame, tile: int = TILE) -> DataFrame:
    """(rect_a, rect_b, area) for every two boxes that share an area, rect_a being the smaller id.

    A box is laid out on the least level of tiles on which few tiles cover it. It
    meets boxes of its own level there, and the smaller ones, which are laid out on
    the levels above theirs too. So small boxes under one large tile never meet each
    other there. A pair that shares several tiles counts in the tile that holds the
    lower-left corner of the shared area. Boxes without an area overlap nothing.
    """
    edges = ("x_lo", "x_hi", "y_lo", "y_hi")
    x, y = F.col("x").cast("bigint"), F.col("y").cast("bigint")
    laid = (boxes.where("dx > 0 AND dy > 0")
            .select("rect_id", x.alias("x_lo"), (x + F.col("dx") - 1).alias("x_hi"), y.alias("y_lo"), (y + F.col("dy") - 1).alias("y_hi"))
            .withColumn("own", covering_level(edges, tile)))
    levels = sorted(row.own for row in laid.select("own").distinct().collect())  # at most one per level
    at = lambda coord: level_tile(F.col(coord), tile, F.col("level"))

    def tiles(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("tx", F.explode(F.sequence(at("x_lo"), at("x_hi"))))
                .withColumn("ty", F.explode(F.sequence(at("y_lo"), at("y_hi")))))

    above = F.filter(F.array(*map(F.lit, levels)).cast("array<int>"), lambda level: level >= F.col("own"))
    everywhere = tiles(laid.withColumn("level", F.explode(above)))
    large = tiles(laid.withColumn("level", F.col("own"))).drop("own").withColumnsRenamed(
        {"rect_id": "other_id", **{edge: f"o_{edge}" for edge in edges}})
    left, low = F.greatest("x_lo", "o_x_lo"), F.greatest("y_lo", "o_y_lo")
    width, height = F.least("x_hi", "o_x_hi") - left + 1, F.least("y_hi", "o_y_hi") - low + 1
    once = (F.col("own") < F.col("level")) | (F.col("rect_id") < F.col("other_id"))
    corner = (level_tile(left, tile, F.col("level")) == F.col("tx")) & (level_tile(low, tile, F.col("level")) == F.col("ty"))
    return (shuffled(everywhere).join(large, ["level", "tx", "ty"])
            .where(once & (width > 0) & (height > 0) & corner)
            .select(F.least("rect_id", "other_id").alias("rect_a"), F.greatest("rect_id", "other_id").alias("rect_b"),
                    (width * height).alias("area")))
