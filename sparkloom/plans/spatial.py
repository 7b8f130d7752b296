"""Spatial jobs over ``grid_points`` and ``boxes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators import spatial as S
from sparkloom.operators.clusters import density_clusters
from sparkloom.operators.nearest import nearest_points as nearest
from sparkloom.operators.overlaps import box_overlaps as overlaps
from sparkloom.operators.windows import points_around_boxes, running_totals
from sparkloom.session import cut_lineage
from sparkloom.sources.sinks import sink_text_lines
from sparkloom.sources.tables import read_table

# Query window of the windowed point-in-box job and the corner filter: (x1, y1, x2, y2).
WINDOW = (2000, 2000, 7000, 7000)
RADIUS = 5
MIN_NEIGHBOURS = 3
CLUSTER_RADIUS = 10
CLUSTER_NEIGHBOURS = 4
NEAREST = 3
CELL = 20
EXTENT = 10_000
TOP_K = 50
MARGIN_CELLS = 5

_INSIDE = "b.x < p.x AND p.x < b.x + b.dx AND b.y < p.y AND p.y < b.y + b.dy"

POINTS_IN_BOXES_SQL = f"""
SELECT b.rect_id, p.point_id, p.x, p.y FROM boxes b JOIN grid_points p ON {_INSIDE}"""

POINTS_IN_BOXES_WINDOW_SQL = f"""
SELECT b.rect_id, p.point_id, p.x, p.y FROM boxes b JOIN grid_points p ON {_INSIDE}
WHERE p.x BETWEEN 2000 AND 7000 AND p.y BETWEEN 2000 AND 7000"""

BOXES_IN_WINDOW_CORNER_SQL = """
SELECT rect_id, x, y, dx, dy FROM boxes
WHERE dx IS NOT NULL AND dy IS NOT NULL AND (
     (x > 2000 AND x <= 7000 AND y > 2000 AND y <= 7000)
  OR (x > 2000 AND x <= 7000 AND y + dy > 2000 AND y + dy <= 7000)
  OR (x + dx > 2000 AND x + dx <= 7000 AND y > 2000 AND y <= 7000)
  OR (x + dx > 2000 AND x + dx <= 7000 AND y + dy > 2000 AND y + dy <= 7000))"""

POINTS_IN_BOXES_CORNER_SQL = f"""
WITH b AS ({BOXES_IN_WINDOW_CORNER_SQL})
SELECT b.rect_id, p.point_id, p.x, p.y FROM b JOIN grid_points p ON {_INSIDE}
WHERE p.x BETWEEN 2000 AND 7000 AND p.y BETWEEN 2000 AND 7000"""

BOX_HIT_COUNTS_SQL = f"""
SELECT b.rect_id, count(p.point_id) AS num_points
FROM boxes b LEFT JOIN grid_points p ON {_INSIDE} GROUP BY b.rect_id"""

_CLOSE = """b.x BETWEEN a.x - 5 AND a.x + 5 AND b.y BETWEEN a.y - 5 AND a.y + 5
AND (CAST(a.x AS BIGINT) - b.x) * (CAST(a.x AS BIGINT) - b.x)
  + (CAST(a.y AS BIGINT) - b.y) * (CAST(a.y AS BIGINT) - b.y) < 25"""

WITHIN_RADIUS_PAIRS_SQL = f"""
SELECT a.point_id, b.point_id AS other_id FROM grid_points a JOIN grid_points b ON {_CLOSE}"""

DISTANCE_OUTLIERS_SQL = f"""
SELECT a.point_id, a.x, a.y, count(*) AS neighbours
FROM grid_points a JOIN grid_points b ON {_CLOSE}
GROUP BY a.point_id, a.x, a.y HAVING count(*) < 3"""

_GRID = """
cells AS (SELECT CAST(least(floor((10000 - y) / 20), 499) AS BIGINT) AS r,
                 CAST(least(floor(x / 20), 499) AS BIGINT) AS c
          FROM grid_points WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000),
occupied AS (SELECT r, c, count(*) AS n FROM cells GROUP BY r, c),
spread AS (SELECT o.r, o.c, unnest([{'dr': -1, 'dc': -1}, {'dr': -1, 'dc': 0}, {'dr': -1, 'dc': 1}, {'dr': 0, 'dc': -1}, {'dr': 0, 'dc': 0}, {'dr': 0, 'dc': 1}, {'dr': 1, 'dc': -1}, {'dr': 1, 'dc': 0}, {'dr': 1, 'dc': 1}]) AS d FROM occupied o),
area AS (SELECT DISTINCT r + d.dr AS r, c + d.dc AS c FROM spread
         WHERE r + d.dr BETWEEN 0 AND 499 AND c + d.dc BETWEEN 0 AND 499),
counts AS (
  SELECT a.r, a.c,
         coalesce(sum(o.n) FILTER (WHERE o.r = a.r AND o.c = a.c), 0) AS own,
         coalesce(sum(o.n) FILTER (WHERE NOT (o.r = a.r AND o.c = a.c)), 0) AS around
  FROM area a JOIN occupied o ON abs(o.r - a.r) <= 1 AND abs(o.c - a.c) <= 1
  GROUP BY a.r, a.c),
density AS (
  SELECT r * 500 + c + 1 AS cell_id, r, c,
         CASE WHEN around = 0 THEN CAST('inf' AS DOUBLE)
              ELSE own * ((least(r + 1, 499) - greatest(r - 1, 0) + 1)
                        * (least(c + 1, 499) - greatest(c - 1, 0) + 1) - 1) / around END AS density
  FROM counts)"""

GRID_COUNTS_SQL = f"""WITH {_GRID}
SELECT r * 500 + c + 1 AS cell_id, CAST(own AS BIGINT) AS own, CAST(around AS BIGINT) AS around
FROM counts"""

RELATIVE_DENSITY_SQL = f"""WITH {_GRID}
SELECT cell_id, CAST(density AS DOUBLE) AS density FROM density"""

TOP_DENSITY_CELLS_SQL = f"""WITH {_GRID}
SELECT CAST(row_number() OVER (ORDER BY density DESC, cell_id) AS INTEGER) AS rank, cell_id, density
FROM density ORDER BY density DESC, cell_id LIMIT 50"""

TOP_DENSITY_CELLS_ASCENDING_SQL = f"""WITH {_GRID}
SELECT CAST(row_number() OVER (ORDER BY density, cell_id) AS INTEGER) AS rank, cell_id, density
FROM density ORDER BY density, cell_id LIMIT 50"""

TOP_CELL_NEIGHBOURS_SQL = f"""WITH {_GRID},
top AS (SELECT cell_id, r, c FROM density ORDER BY density DESC, cell_id LIMIT 50)
SELECT t.cell_id, d.cell_id AS neighbour_id, d.density AS neighbour_density
FROM top t JOIN density d ON abs(d.r - t.r) <= 1 AND abs(d.c - t.c) <= 1
 AND NOT (d.r = t.r AND d.c = t.c)"""

BOX_SURROUNDINGS_SQL = """
WITH cells AS (
  SELECT least((10000 - y) // 20, 499) AS r, least(x // 20, 499) AS c, count(*) AS n FROM grid_points
  WHERE x BETWEEN 0 AND 10000 AND y BETWEEN 0 AND 10000 GROUP BY ALL),
areas AS (
  SELECT rect_id,
    greatest(least((10000 - least(y + dy, 10000)) // 20, 499) - 5, 0) AS r1, least(least((10000 - greatest(y, 0)) // 20, 499) + 5, 499) AS r2,
    greatest(least(greatest(x, 0) // 20, 499) - 5, 0) AS c1, least(least(least(x + dx, 10000) // 20, 499) + 5, 499) AS c2
  FROM boxes WHERE dx >= 0 AND dy >= 0 AND x + dx >= 0 AND y + dy >= 0 AND x <= 10000 AND y <= 10000)
SELECT b.rect_id, CAST(coalesce(any_value((r2 - r1 + 1) * (c2 - c1 + 1)), 0) AS BIGINT) AS num_cells,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS num_points
FROM boxes b LEFT JOIN areas a ON a.rect_id = b.rect_id
LEFT JOIN cells ON r BETWEEN r1 AND r2 AND c BETWEEN c1 AND c2
GROUP BY b.rect_id"""

BOX_OVERLAPS_SQL = """
WITH solid AS (SELECT * FROM boxes WHERE dx > 0 AND dy > 0)
SELECT a.rect_id AS rect_a, b.rect_id AS rect_b,
       CAST(least(a.x + a.dx, b.x + b.dx) - greatest(a.x, b.x) AS BIGINT)
     * CAST(least(a.y + a.dy, b.y + b.dy) - greatest(a.y, b.y) AS BIGINT) AS area
FROM solid a JOIN solid b ON a.rect_id < b.rect_id AND a.x < b.x + b.dx AND b.x < a.x + a.dx
                         AND a.y < b.y + b.dy AND b.y < a.y + a.dy"""

NEAREST_POINTS_SQL = """
WITH p AS (SELECT point_id, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y FROM grid_points WHERE x IS NOT NULL AND y IS NOT NULL),
pairs AS (SELECT a.point_id, b.point_id AS other_id, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
          FROM p a JOIN p b ON a.point_id <> b.point_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY point_id ORDER BY d2, other_id) AS INTEGER) AS rank FROM pairs)
SELECT point_id, rank, other_id, sqrt(d2) AS distance FROM ranked WHERE rank <= 3"""


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grid_points")


def _boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "boxes")


def points_in_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point paired with every box holding it strictly inside."""
    return S.points_in_boxes(_points(spark, base_dir), _boxes(spark, base_dir))


def points_in_boxes_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-box pairs with the point inside the query window."""
    return S.points_in_boxes(_points(spark, base_dir), _boxes(spark, base_dir), window=WINDOW)


def boxes_in_window_corner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes with a corner inside the half-open query window."""
    return S.boxes_in_window_corner(_boxes(spark, base_dir), WINDOW)


def points_in_boxes_corner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The literal windowed join: only boxes with a corner in the half-open window
    take part, paired with the points of the closed window strictly inside them."""
    boxes = S.boxes_in_window_corner(_boxes(spark, base_dir), WINDOW)
    return S.points_in_boxes(_points(spark, base_dir), boxes, window=WINDOW)


def box_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points strictly inside each box, zero included."""
    return S.box_hit_counts(_points(spark, base_dir), _boxes(spark, base_dir))


def within_radius_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of points closer than the radius."""
    return S.within_radius_pairs(_points(spark, base_dir), RADIUS)


def distance_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points with fewer than k points within the radius."""
    return S.distance_outliers(_points(spark, base_dir), RADIUS, MIN_NEIGHBOURS)


def grid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own and adjacent point counts per grid cell."""
    return S.grid_counts(_points(spark, base_dir), CELL, EXTENT).select("cell_id", "own", "around")


def box_surroundings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How crowded the cells in and around each box are."""
    totals = cut_lineage(running_totals(_points(spark, base_dir), CELL, EXTENT))
    return points_around_boxes(read_table(spark, base_dir, "boxes"), totals, MARGIN_CELLS, CELL, EXTENT)


def relative_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative density of every counted grid cell."""
    return S.relative_density(_points(spark, base_dir), CELL, EXTENT)


def top_density_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty densest cells."""
    return S.top_density_cells(relative_density(spark, base_dir), TOP_K)


def top_density_cells_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty least dense counted cells."""
    return S.top_density_cells(relative_density(spark, base_dir), TOP_K, ascending=True)


def top_cell_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Densities of the cells adjacent to the fifty densest."""
    return S.top_cell_neighbours(relative_density(spark, base_dir), TOP_K, EXTENT, CELL)


def write_points_in_boxes(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``rect_id,x,y`` text lines."""
    df = points_in_boxes(spark, base_dir)
    sink_text_lines(df, out_dir, ["rect_id", "x", "y"])
    return df


def write_distance_outliers(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the outliers' ``x,y`` text lines."""
    df = distance_outliers(spark, base_dir)
    sink_text_lines(df, out_dir, ["x", "y"])
    return df


def point_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density-based cluster of every point, if it belongs to one."""
    return density_clusters(read_table(spark, base_dir, "grid_points"), CLUSTER_RADIUS, CLUSTER_NEIGHBOURS)


def box_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two boxes that overlap, with the area they share."""
    return overlaps(_boxes(spark, base_dir))


def nearest_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other points of every point."""
    return nearest(_points(spark, base_dir), NEAREST)
