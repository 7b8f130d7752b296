"""Spatial jobs on integer points: point-in-box joins, radius joins, grid density.

Spark plans a bare range predicate as a nested-loop join, so every join
here is turned into an equi-join first:

* Point in box. A point lies strictly inside a box when
  ``x < px < x + dx`` and ``y < py < y + dy``. A box is expanded into the
  cells it covers, joined with the points of those cells and checked with
  the exact predicate. A box of modest area takes cells of side
  ``FINE_CELL``, so it makes a few rows, not one per point of the plane
  inside it. Boxes whose interior exceeds ``lattice_limit`` points (long
  strips) take coarse cells. The cells of a larger box are larger, so no
  box makes more than a few hundred. (Grid partitioning in the spirit of
  Patel and DeWitt's partition-based spatial-merge join.)
* Radius join. Points are keyed by tiles of side ``2 r``; each point probes
  the tiles that its radius reaches, one to four, and the exact squared
  distance is compared in 64-bit integers.
* Outliers. Points are first folded to distinct coordinates with a
  weight, so candidates per coordinate are bounded by the lattice points
  in nine tiles however dense the plane gets, and tiles that are certain
  to hold no outlier are pruned before the join (cell-based outlier
  search after Knorr and Ng).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.grid import (cell_id, covering_level, grid_col, grid_row, in_grid_neighbours,
                                      level_tile, offsets, packed, tile)
from sparkloom.operators.joins import DEFAULT_BROADCAST_ROWS, is_bounded, shuffled

LATTICE_LIMIT = 4096
FINE_BITS = 3
FINE_CELL = 1 << FINE_BITS
COARSE_CELL = 64


def _valid_points(points: DataFrame) -> DataFrame:
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .select("point_id", "x", "y")


def _box_interior(boxes: DataFrame) -> DataFrame:
    """Boxes that can hold an integer point, with their interior bounds (inclusive)."""
    return (boxes.where(F.col("dx").isNotNull() & F.col("dy").isNotNull()
                        & (F.col("dx") > 1) & (F.col("dy") > 1))
            .select("rect_id",
                    (F.col("x").cast("bigint") + 1).alias("x_lo"),
                    (F.col("x").cast("bigint") + F.col("dx") - 1).alias("x_hi"),
                    (F.col("y").cast("bigint") + 1).alias("y_lo"),
                    (F.col("y").cast("bigint") + F.col("dy") - 1).alias("y_hi")))


def _clip(boxes: DataFrame, window: tuple[int, int, int, int] | None) -> DataFrame:
    """Intersect box interiors with a closed window, dropping boxes that miss it."""
    if window is None:
        return boxes
    x1, y1, x2, y2 = window
    return (boxes.select("rect_id",
                         F.greatest("x_lo", F.lit(x1).cast("bigint")).alias("x_lo"),
                         F.least("x_hi", F.lit(x2).cast("bigint")).alias("x_hi"),
                         F.greatest("y_lo", F.lit(y1).cast("bigint")).alias("y_lo"),
                         F.least("y_hi", F.lit(y2).cast("bigint")).alias("y_hi"))
            .where((F.col("x_lo") <= F.col("x_hi")) & (F.col("y_lo") <= F.col("y_hi"))))


def _area(x_lo: str = "x_lo", x_hi: str = "x_hi", y_lo: str = "y_lo", y_hi: str = "y_hi") -> Column:
    return (F.col(x_hi) - F.col(x_lo) + 1) * (F.col(y_hi) - F.col(y_lo) + 1)


def _cells(boxes: DataFrame, cell: Callable[[str], Column]) -> DataFrame:
    """Every cell (cx, cy) that each box covers; ``cell`` gives the index of a bound's cell."""
    return (boxes.withColumn("cx", F.explode(F.sequence(cell("x_lo"), cell("x_hi"))))
            .withColumn("cy", F.explode(F.sequence(cell("y_lo"), cell("y_hi")))))


def _fine_spans(boxes: DataFrame) -> DataFrame:
    """(rect_id, cell, span) for every fine cell that each box covers.

    ``span`` packs the box's first and last column and row within the cell into one
    number, as most of a join's shuffle is these rows.
    """
    span = F.lit(0)
    for lo, hi, at in (("x_lo", "x_hi", "cx"), ("y_lo", "y_hi", "cy")):
        start = F.col(at) * FINE_CELL
        for side in (F.greatest(F.col(lo) - start, F.lit(0)), F.least(F.col(hi) - start, F.lit(FINE_CELL - 1))):
            span = span * FINE_CELL + side
    return (_cells(boxes, lambda coord: tile(F.col(coord), FINE_CELL))
            .select("rect_id", packed(F.col("cx"), F.col("cy")).alias("cell"), span.cast("int").alias("span")))


def _in_span() -> Column:
    """Whether a point (x, y) of the same fine cell lies within ``span``."""
    x_lo, x_hi, y_lo, y_hi = (F.shiftright("span", n * FINE_BITS).bitwiseAND(F.lit(FINE_CELL - 1)) for n in (3, 2, 1, 0))
    column, row = (F.pmod(F.col(coord), F.lit(FINE_CELL)) for coord in ("x", "y"))
    return column.between(x_lo, x_hi) & row.between(y_lo, y_hi)


def _probe_join(exploded: DataFrame, other: DataFrame, keys: list[str],
                broadcast_other: bool) -> DataFrame:
    """Join an exploded side to ``other``: broadcast ``other`` when it is proven
    small, else a shuffled sort-merge join (never a broadcast of the exploded side)."""
    if broadcast_other:
        return exploded.join(F.broadcast(other), keys)
    return shuffled(exploded).join(other, keys)


def _small(points: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether the point side is proven small; anything derived from it
    (such as folded coordinates) has at most as many rows."""
    return is_bounded(points, broadcast_rows)


def _match_boxes(interiors: DataFrame, targets: DataFrame, lattice_limit: int,
                 coarse_cell: int, broadcast_targets: bool) -> DataFrame:
    """Join box interiors with targets keyed by (x, y); returns rect_id plus target columns."""
    small = interiors.where(_area() <= lattice_limit)
    large = interiors.where(_area() > lattice_limit)
    edges = ("x_lo", "x_hi", "y_lo", "y_hi")

    by_fine_cell = targets.withColumn("cell", packed(tile(F.col("x"), FINE_CELL), tile(F.col("y"), FINE_CELL)))
    exact = _probe_join(_fine_spans(small), by_fine_cell, ["cell"], broadcast_targets).where(_in_span()).drop("cell", "span")
    large = large.withColumn("level", covering_level(edges, coarse_cell))
    levels = sorted(row.level for row in large.select("level").distinct().collect())  # at most one per level
    if not levels:
        return exact
    at = lambda coord: level_tile(F.col(coord), coarse_cell, F.col("level"))
    by_cell = (targets.withColumn("level", F.explode(F.array(*map(F.lit, levels))))
               .withColumn("cx", at("x")).withColumn("cy", at("y")))
    inside = F.col("x").between(F.col("x_lo"), F.col("x_hi")) & F.col("y").between(F.col("y_lo"), F.col("y_hi"))
    return exact.unionByName(_probe_join(_cells(large, at), by_cell, ["level", "cx", "cy"], broadcast_targets)
                             .where(inside).drop("level", "cx", "cy", *edges))


def points_in_boxes(points: DataFrame, boxes: DataFrame,
                    window: tuple[int, int, int, int] | None = None,
                    lattice_limit: int = LATTICE_LIMIT,
                    coarse_cell: int = COARSE_CELL) -> DataFrame:
    """Every (box, point) pair with the point strictly inside the box.

    ``window = (x1, y1, x2, y2)`` keeps only points in that closed window;
    boxes crossing its edge still match their points inside it.
    """
    pts = _valid_points(points)
    if window is not None:
        pts = points_in_window(pts, window)
    interiors = _clip(_box_interior(boxes), window)
    return _match_boxes(interiors, pts, lattice_limit, coarse_cell, _small(pts)) \
        .select("rect_id", "point_id", "x", "y")


def points_in_window(points: DataFrame, window: tuple[int, int, int, int]) -> DataFrame:
    """Points in the closed window ``x1 <= x <= x2, y1 <= y <= y2``."""
    x1, y1, x2, y2 = window
    return points.where(F.col("x").between(x1, x2) & F.col("y").between(y1, y2))


def boxes_in_window(boxes: DataFrame, window: tuple[int, int, int, int],
                    mode: str = "overlap") -> DataFrame:
    """Boxes that meet the window.

    ``mode='overlap'``: the closed box ``[x, x+dx] x [y, y+dy]`` intersects
    the closed window, so boxes spanning it are kept. ``mode='corner'``:
    some corner lies in the half-open window ``(x1, x2] x (y1, y2]``.
    """
    if mode == "corner":
        return boxes_in_window_corner(boxes, window)
    x1, y1, x2, y2 = window
    x, y = F.col("x").cast("bigint"), F.col("y").cast("bigint")
    lo_x, hi_x = F.least(x, x + F.col("dx")), F.greatest(x, x + F.col("dx"))
    lo_y, hi_y = F.least(y, y + F.col("dy")), F.greatest(y, y + F.col("dy"))
    return boxes.where((lo_x <= x2) & (hi_x >= x1) & (lo_y <= y2) & (hi_y >= y1))


def box_hit_counts(points: DataFrame, boxes: DataFrame, lattice_limit: int = LATTICE_LIMIT,
                   coarse_cell: int = COARSE_CELL) -> DataFrame:
    """Number of points strictly inside every box, zero included.

    Points are folded to (x, y, weight) first, so repeated coordinates and
    dense spots cost one row each.
    """
    weights = _weights(points)
    hits = (_match_boxes(_box_interior(boxes), weights, lattice_limit, coarse_cell,
                         _small(_valid_points(points)))
            .groupBy("rect_id").agg(F.sum("weight").alias("num_points")))
    return (boxes.select("rect_id").join(hits, "rect_id", "left")
            .select("rect_id", F.coalesce("num_points", F.lit(0)).cast("bigint").alias("num_points")))


def boxes_in_window_corner(boxes: DataFrame, window: tuple[int, int, int, int]) -> DataFrame:
    """Boxes with at least one corner in the half-open window ``(x1, x2] x (y1, y2]``."""
    x1, y1, x2, y2 = window
    x, y = F.col("x").cast("bigint"), F.col("y").cast("bigint")
    xr, yt = x + F.col("dx"), y + F.col("dy")

    def inside(cx: Column, cy: Column) -> Column:
        return (cx > x1) & (cx <= x2) & (cy > y1) & (cy <= y2)

    cond = inside(x, y) | inside(x, yt) | inside(xr, y) | inside(xr, yt)
    return boxes.where(F.col("dx").isNotNull() & F.col("dy").isNotNull() & cond) \
        .select("rect_id", "x", "y", "dx", "dy")


def _reach(r: float) -> int:
    """The most that the coordinates of two points closer than ``r`` differ."""
    return max(0, math.ceil(r) - 1)


def _neighbour_candidates(left: DataFrame, right: DataFrame, r: float,
                          broadcast_right: bool) -> DataFrame:
    """Pairs (left, right) with the right one in a tile that the left one's radius reaches; left columns prefixed ``a_``."""
    reach = _reach(r)
    side = 2 * (reach + 1)
    near = lambda c: F.sequence(tile(F.col(c).cast("bigint") - reach, side), tile(F.col(c).cast("bigint") + reach, side))
    probe = left.withColumn("tx", F.explode(near("a_x"))).withColumn("ty", F.explode(near("a_y")))
    build = right.withColumn("tx", tile(F.col("x"), side)).withColumn("ty", tile(F.col("y"), side))
    return _probe_join(probe, build, ["tx", "ty"], broadcast_right).drop("tx", "ty")


def _closer_than(r: float) -> Column:
    ddx = F.col("a_x").cast("bigint") - F.col("x").cast("bigint")
    ddy = F.col("a_y").cast("bigint") - F.col("y").cast("bigint")
    return (ddx * ddx + ddy * ddy) < F.lit(r * r)


def near_pairs(left: DataFrame, right: DataFrame, r: float) -> DataFrame:
    """Rows of ``left`` (a_x, a_y, ...) with those of ``right`` (x, y, ...) at distance strictly below ``r``."""
    return _neighbour_candidates(left, right, r, _small(right)).where(_closer_than(r))


def within_radius_pairs(points: DataFrame, r: float = 5) -> DataFrame:
    """Ordered point pairs at distance strictly below ``r``, each point with itself too."""
    pts = _valid_points(points)
    left = pts.select(F.col("point_id").alias("a_id"), F.col("x").alias("a_x"),
                      F.col("y").alias("a_y"))
    return (_neighbour_candidates(left, pts, r, _small(pts)).where(_closer_than(r))
            .select(F.col("a_id").alias("point_id"), F.col("point_id").alias("other_id")))


def _weights(points: DataFrame) -> DataFrame:
    """Distinct coordinates with the number of points at each."""
    return _valid_points(points).groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))


def neighbour_counts(points: DataFrame, r: float, probes: DataFrame | None = None) -> DataFrame:
    """Per distinct coordinate: points (itself included) within distance < r.

    ``probes`` restricts the coordinates counted for (columns x, y); every
    point still counts as a neighbour.
    """
    weights = _weights(points)
    probes = weights if probes is None else probes
    left = probes.select(F.col("x").alias("a_x"), F.col("y").alias("a_y"))
    return (_neighbour_candidates(left, weights, r, _small(_valid_points(points)))
            .where(_closer_than(r))
            .groupBy("a_x", "a_y").agg(F.sum("weight").alias("neighbours"))
            .select(F.col("a_x").alias("x"), F.col("a_y").alias("y"), "neighbours"))


def dense_tile_side(r: float) -> int:
    """Largest tile side s whose points are all closer than r to each other.

    Integer points in one tile differ by at most s - 1 per axis.
    """
    s = 1
    while 2 * s * s < r * r:  # a side of s + 1 spans s per axis
        s += 1
    return s


def distance_outliers(points: DataFrame, r: float = 5, k: int = 3) -> DataFrame:
    """Points with fewer than ``k`` points (itself included) at distance below ``r``.

    Cell pruning (Knorr and Ng): all points in a tile of side
    ``dense_tile_side(r)`` are within r of each other, so a tile holding
    at least ``k`` points contains no outlier and is never probed. Dense
    regions, which would otherwise dominate the radius join, drop out
    after one aggregation.
    """
    side = dense_tile_side(r)
    weights = _weights(points)
    tiles = [tile(F.col("x"), side).alias("sx"), tile(F.col("y"), side).alias("sy")]
    sparse_tiles = (weights.groupBy(*tiles).agg(F.sum("weight").alias("tile_points"))
                    .where(F.col("tile_points") < k).select("sx", "sy"))
    probes = (weights.select("x", "y", *tiles).join(sparse_tiles, ["sx", "sy"], "left_semi")
              .select("x", "y"))
    sparse = neighbour_counts(points, r, probes).where(F.col("neighbours") < k)
    return (_valid_points(points).join(sparse, ["x", "y"])
            .select("point_id", "x", "y", F.col("neighbours").cast("bigint")))


# --- grid density -------------------------------------------------------------

def grid_cells(points: DataFrame, cell: int = 20, extent: int = 10_000) -> DataFrame:
    """Points on the plane with their (row, col); nulls and off-plane points dropped."""
    n = extent // cell
    x, y = F.col("x"), F.col("y")
    return (points.where(x.between(0, extent) & y.between(0, extent))
            .select(grid_row(y, cell, n, extent).alias("row"), grid_col(x, cell, n).alias("col")))


def grid_counts(points: DataFrame, cell: int = 20, extent: int = 10_000) -> DataFrame:
    """Per cell: own points and points in the adjacent cells, without wrap-around.

    Points are counted per cell first; only the (at most n*n) occupied
    cells are spread to their neighbours.
    """
    n = extent // cell
    own = grid_cells(points, cell, extent).groupBy("row", "col") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    spread = (own.withColumn("o", F.explode(offsets(1)))
              .select((F.col("row") + F.col("o.dr")).alias("row"),
                      (F.col("col") + F.col("o.dc")).alias("col"),
                      ((F.col("o.dr") == 0) & (F.col("o.dc") == 0)).alias("is_self"), "cnt")
              .where(F.col("row").between(0, n - 1) & F.col("col").between(0, n - 1)))
    return (spread.groupBy("row", "col")
            .agg(F.sum(F.when(F.col("is_self"), F.col("cnt")).otherwise(0)).alias("own"),
                 F.sum(F.when(~F.col("is_self"), F.col("cnt")).otherwise(0)).alias("around"))
            .select(cell_id(F.col("row"), F.col("col"), n).alias("cell_id"),
                    F.col("own").cast("bigint"), F.col("around").cast("bigint"),
                    "row", "col"))


def relative_density(points: DataFrame, cell: int = 20, extent: int = 10_000) -> DataFrame:
    """``own * m / around`` per cell, m the number of in-grid neighbours; +Infinity if around = 0."""
    n = extent // cell
    g = grid_counts(points, cell, extent)
    m = in_grid_neighbours(F.col("row"), F.col("col"), n)
    density = F.when(F.col("around") == 0, F.lit(float("inf"))) \
        .otherwise(F.col("own") * m / F.col("around"))
    return g.select("cell_id", density.cast("double").alias("density"))


def top_density_cells(density: DataFrame, k: int = 50, ascending: bool = False) -> DataFrame:
    """First ``k`` cells by density (descending by default), ties by smaller cell id, ranked."""
    order = F.col("density").asc() if ascending else F.col("density").desc()
    top = density.orderBy(order, F.col("cell_id").asc()).limit(k)
    # the window runs over at most k rows
    w = Window.orderBy(order, F.col("cell_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell_id", "density")


def top_cell_neighbours(density: DataFrame, k: int = 50, extent: int = 10_000,
                        cell: int = 20) -> DataFrame:
    """Density of every adjacent cell of each of the ``k`` densest cells."""
    n = extent // cell
    top = top_density_cells(density, k).select("cell_id")
    row = F.floor((F.col("cell_id") - 1) / n).cast("bigint")
    col = F.pmod(F.col("cell_id") - 1, F.lit(n)).cast("bigint")
    around = (top.select("cell_id", row.alias("row"), col.alias("col"))
              .withColumn("o", F.explode(offsets(1, include_centre=False)))
              .select("cell_id", (F.col("row") + F.col("o.dr")).alias("nr"),
                      (F.col("col") + F.col("o.dc")).alias("nc"))
              .where(F.col("nr").between(0, n - 1) & F.col("nc").between(0, n - 1))
              .select("cell_id", cell_id(F.col("nr"), F.col("nc"), n).alias("neighbour_id")))
    # at most 8 * k rows: a proven bound
    return (density.select(F.col("cell_id").alias("neighbour_id"),
                           F.col("density").alias("neighbour_density"))
            .join(F.broadcast(around), "neighbour_id")
            .select("cell_id", "neighbour_id", "neighbour_density"))
