"""Points in any window of grid cells, by four lookups in a table of running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.grid import grid_col, grid_row
from sparkloom.operators.spatial import grid_cells


def running_totals(points: DataFrame, cell: int = 20, extent: int = 10_000) -> DataFrame:
    """(row, totals): ``totals[c]`` is the number of points above row ``row`` and left of column ``c``.

    There is one row for each edge between grid rows, 0 to n, whatever the number
    of points. Store the table to answer later questions without the points.
    """
    n = extent // cell
    spark = points.sparkSession
    counts = grid_cells(points, cell, extent).groupBy("row", "col").agg(F.count("*").alias("n"))
    edges = spark.range((n + 1) ** 2).select(
        F.floor(F.col("id") / (n + 1)).alias("row"), (F.col("id") % (n + 1)).alias("col"))
    shifted = counts.select((F.col("row") + 1).alias("row"), (F.col("col") + 1).alias("col"), "n")
    above = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("col").orderBy("row"))
    left = F.sum("n").over(Window.partitionBy("row").orderBy("col"))
    return (edges.join(shifted, ["row", "col"], "left").withColumn("n", above).withColumn("n", left)
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("col", "n"))).alias("at"))
            .select("row", F.col("at.n").alias("totals")))


def points_around_boxes(boxes: DataFrame, totals: DataFrame, margin: int = 0, cell: int = 20,
                        extent: int = 10_000) -> DataFrame:
    """(rect_id, num_cells, num_points) for the cells that a box touches and ``margin`` more on each side.

    ``totals`` comes from ``running_totals`` for the same grid. Cells off the plane
    don't count. A box off the plane, or with a missing or negative extent, touches no cell.
    """
    n = extent // cell
    x, y = F.col("x").cast("bigint"), F.col("y").cast("bigint")
    right, top = x + F.col("dx"), y + F.col("dy")
    touches = (F.col("dx") >= 0) & (F.col("dy") >= 0) & (right >= 0) & (top >= 0) & (x <= extent) & (y <= extent)
    inside = lambda coord: F.greatest(F.lit(0), F.least(coord, F.lit(extent)))
    first = lambda index: F.greatest(index - margin, F.lit(0)).cast("int")
    end = lambda index: F.least(index + margin + 1, F.lit(n)).cast("int")
    windows = boxes.select(
        "rect_id", F.coalesce(touches, F.lit(False)).alias("touches"),
        first(grid_col(inside(x), cell, n)).alias("left"), end(grid_col(inside(right), cell, n)).alias("right"),
        first(grid_row(inside(top), cell, n, extent)).alias("top"), end(grid_row(inside(y), cell, n, extent)).alias("bottom"))
    # n + 1 rows of n + 1 numbers
    edge = lambda side: F.broadcast(totals.select(F.col("row").alias(side), F.col("totals").alias(f"to_{side}")))
    between = lambda side: F.get(f"to_{side}", F.col("right")) - F.get(f"to_{side}", F.col("left"))
    only_touching = lambda value: F.when(F.col("touches"), value).otherwise(0).cast("bigint")
    return windows.join(edge("top"), "top", "left").join(edge("bottom"), "bottom", "left").select(
        "rect_id", only_touching((F.col("right") - F.col("left")) * (F.col("bottom") - F.col("top"))).alias("num_cells"),
        only_touching(between("bottom") - between("top")).alias("num_points"))
