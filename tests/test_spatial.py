import pytest

from sparkloom.operators import spatial as S
from sparkloom.plans import spatial as P
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    ("points_in_boxes", P.points_in_boxes, P.POINTS_IN_BOXES_SQL),
    ("points_in_boxes_window", P.points_in_boxes_window, P.POINTS_IN_BOXES_WINDOW_SQL),
    ("boxes_in_window_corner", P.boxes_in_window_corner, P.BOXES_IN_WINDOW_CORNER_SQL),
    ("points_in_boxes_corner", P.points_in_boxes_corner, P.POINTS_IN_BOXES_CORNER_SQL),
    ("box_hit_counts", P.box_hit_counts, P.BOX_HIT_COUNTS_SQL),
    ("within_radius_pairs", P.within_radius_pairs, P.WITHIN_RADIUS_PAIRS_SQL),
    ("distance_outliers", P.distance_outliers, P.DISTANCE_OUTLIERS_SQL),
    ("grid_counts", P.grid_counts, P.GRID_COUNTS_SQL),
    ("relative_density", P.relative_density, P.RELATIVE_DENSITY_SQL),
    ("top_density_cells", P.top_density_cells, P.TOP_DENSITY_CELLS_SQL),
    ("top_density_cells_ascending", P.top_density_cells_ascending,
     P.TOP_DENSITY_CELLS_ASCENDING_SQL),
    ("top_cell_neighbours", P.top_cell_neighbours, P.TOP_CELL_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


def _pts(spark, rows):
    return spark.createDataFrame([(i + 1, x, y) for i, (x, y) in enumerate(rows)],
                                 "point_id bigint, x int, y int")


def test_box_edges_and_long_strip(spark):
    boxes = spark.createDataFrame([("a", 498, 498, 5, 5), ("s", 0, 0, 1600, 10)],
                                  "rect_id string, x int, y int, dx int, dy int")
    pts = _pts(spark, [(499, 499), (501, 501), (498, 500), (750, 5)])
    got = sorted((r.rect_id, r.point_id) for r in S.points_in_boxes(pts, boxes).collect())
    assert got == [("a", 1), ("a", 2), ("s", 4)]
    # the strip goes through the coarse path when the lattice limit is small
    got2 = sorted((r.rect_id, r.point_id)
                  for r in S.points_in_boxes(pts, boxes, lattice_limit=10, coarse_cell=7).collect())
    assert got2 == got


def test_outliers_exact_radius(spark):
    pts = _pts(spark, [(49, 10), (51, 10), (100, 100), (103, 104)])
    got = sorted(r.point_id for r in S.distance_outliers(pts, r=5, k=2).collect())
    assert got == [3, 4]


def test_density_small_grid(spark):
    pts = _pts(spark, [(1, 60), (1, 60), (30, 30)])
    dens = {r.cell_id: r.density for r in S.relative_density(pts, cell=20, extent=60).collect()}
    assert dens[1] == 6 and dens[5] == 4
    assert sorted(v for k, v in dens.items() if k not in (1, 5)) == [0.0] * 7
    alone = {r.cell_id: r.density
             for r in S.relative_density(_pts(spark, [(1, 60)]), cell=20, extent=60).collect()}
    assert alone == {1: float("inf"), 2: 0.0, 4: 0.0, 5: 0.0}
    pairs = S.top_cell_neighbours(S.relative_density(pts, 20, 60), k=2, extent=60, cell=20)
    assert pairs.count() == 11


def test_outliers_match_brute_force_with_dense_spots(spark):
    import random
    rng = random.Random(5)
    # invented points: a dense clump, repeated coordinates, scattered points, negatives
    rows = [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(60)]
    rows += [(rng.randint(-40, 80), rng.randint(-40, 80)) for _ in range(120)]
    rows += [(100, 100)] * 2 + [(103, 104)]
    pts = _pts(spark, rows)
    for r, k in [(5, 3), (2, 2), (7.5, 4), (1, 2)]:
        want = set()
        for i, (ax, ay) in enumerate(rows):
            n = sum(1 for bx, by in rows if (ax - bx) ** 2 + (ay - by) ** 2 < r * r)
            if n < k:
                want.add((i + 1, n))
        got = {(row.point_id, row.neighbours) for row in S.distance_outliers(pts, r, k).collect()}
        assert got == want, (r, k)


def test_grid_own_sums_to_kept_points(spark):
    from pyspark.sql import functions as F
    from sparkloom.sources.tables import read_table
    pts = read_table(spark, data_dir("odd"), "grid_points")
    kept = pts.where(F.col("x").between(0, 10000) & F.col("y").between(0, 10000)).count()
    assert S.grid_counts(pts).agg(F.sum("own")).first()[0] == kept


def test_hit_counts_sum_to_pairs(spark):
    from pyspark.sql import functions as F
    base = data_dir("odd")
    pairs = P.points_in_boxes(spark, base).count()
    assert P.box_hit_counts(spark, base).agg(F.sum("num_points")).first()[0] == pairs


def test_corner_filter_with_extreme_extents(spark):
    boxes = spark.createDataFrame([("big", 2_147_483_000, 2500, 2000, 1), ("in", 2500, 2500, 1, 1),
                                   ("span", 1000, 1000, 9000, 9000), ("nodx", 2500, 2500, None, 1)],
                                  "rect_id string, x int, y int, dx int, dy int")
    got = sorted(r.rect_id for r in S.boxes_in_window_corner(boxes, (2000, 2000, 7000, 7000)).collect())
    assert got == ["in"]


def test_box_window_modes(spark):
    boxes = spark.createDataFrame([("span", 1000, 1000, 9000, 9000), ("in", 2500, 2500, 3, 3),
                                   ("out", 100, 100, 5, 5), ("edge", 1990, 2500, 10, 2)],
                                  "rect_id string, x int, y int, dx int, dy int")
    w = (2000, 2000, 7000, 7000)
    assert sorted(r.rect_id for r in S.boxes_in_window(boxes, w).collect()) == ["edge", "in", "span"]
    assert sorted(r.rect_id for r in S.boxes_in_window(boxes, w, "corner").collect()) == ["in"]
    pts = _pts(spark, [(2000, 7000), (1999, 3000), (7000, 7001)])
    assert [r.point_id for r in S.points_in_window(pts, w).collect()] == [1]


def _most_rows_per_box(spark, cells):
    boxes = spark.createDataFrame([("a", 5, 24, 3, 7), ("b", -20, -1, -4, 0)], "rect_id string, x_lo long, x_hi long, y_lo long, y_hi long")
    return cells(boxes).groupBy("rect_id").count().agg({"count": "max"}).first()[0]


def test_a_box_takes_a_few_cells_not_every_point_inside(spark):
    assert _most_rows_per_box(spark, lambda boxes: S._cells(boxes, lambda c: S.tile(S.F.col(c), S.FINE_CELL))) == 6  # of 100 points inside


def test_a_row_of_a_fine_cell_holds_two_numbers_beside_the_box(spark):
    boxes = spark.createDataFrame([("a", -3, 9, 6, 7)], "rect_id string, x_lo long, x_hi long, y_lo long, y_hi long")
    spans = S._fine_spans(boxes)
    assert [dtype for _, dtype in spans.dtypes] == ["string", "bigint", "int"]
    points = spark.range(-20, 20).selectExpr("int(id) AS x").crossJoin(spark.range(-20, 20).selectExpr("int(id) AS y"))
    cell = S.packed(S.tile(S.F.col("x"), S.FINE_CELL), S.tile(S.F.col("y"), S.FINE_CELL))
    got = spans.join(points.withColumn("cell", cell), "cell").where(S._in_span()).select("x", "y").collect()
    assert sorted(map(tuple, got)) == [(x, y) for x in range(-3, 10) for y in (6, 7)]


def test_hits_of_a_box_over_several_cells_count_once(spark):
    points = spark.createDataFrame([(i, i % 20, i // 20) for i in range(400)] + [(900, 7, 7), (901, None, 7)], "point_id long, x int, y int")
    boxes = spark.createDataFrame([("a", 3, 3, 14, 10), ("b", 7, 7, 1, 9), ("c", 6, 6, 2, 2)], "rect_id string, x int, y int, dx int, dy int")
    assert dict(S.box_hit_counts(points, boxes).collect()) == {"a": 13 * 9 + 1, "b": 0, "c": 2}


@pytest.mark.parametrize("r, copies", [(5, 4), (0.5, 1), (2.5, 4)])
def test_a_radius_reaches_at_most_four_tiles(spark, r, copies):
    places = spark.range(-12, 12).selectExpr("int(id) AS a_x", "int(id) AS a_y")
    everywhere = spark.range(-1600, 1600).selectExpr("int(id % 40) AS x", "int(id div 40) AS y").distinct()
    reached = S._neighbour_candidates(places, everywhere, r, True).groupBy("a_x", "a_y").count().agg({"count": "max"}).first()[0]
    assert reached <= copies * (2 * (S._reach(r) + 1)) ** 2
