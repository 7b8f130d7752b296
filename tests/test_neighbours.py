"""Nearest points and overlapping boxes against brute force."""

import random

import pytest

from sparkloom.functions.grid import covering_level, level_tile
from sparkloom.operators import nearest
from sparkloom.operators.nearest import nearest_points
from sparkloom.operators.overlaps import box_overlaps
from sparkloom.operators.spatial import points_in_boxes
from sparkloom.plans import spatial as P
from tests.conftest import assert_matches_sql, data_dir

POINTS = "point_id long, x int, y int"
BOXES = "rect_id string, x int, y int, dx int, dy int"


def nearest_by_hand(rows, k):
    found = {}
    for a, x, y in rows:
        near = sorted(((x - u) ** 2 + (y - v) ** 2, b) for b, u, v in rows if b != a)[:k]
        found |= {(a, rank): (b, d2) for rank, (d2, b) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("spread,k", [(8, 3), (300, 5), (40_000, 3)])
def test_nearest_points_match_brute_force(spark, spread, k):
    rng = random.Random(spread)
    rows = [(n, rng.randrange(-spread, spread), int(rng.gauss(0, spread / 9))) for n in range(300)]
    rows += [(1000 + n, 5, 5) for n in range(2 * k)]  # many points at one place
    got = {(r.point_id, r.rank): (r.other_id, round(r.distance ** 2)) for r in
           nearest_points(spark.createDataFrame([*rows, (-1, None, 2)], POINTS), k).collect()}
    assert got == nearest_by_hand(rows, k)


def test_no_distance_is_too_large_and_few_points_have_few_rows(spark):
    far = 2**31 - 1
    rows = [(1, -far, -far), (2, far, far), (3, far, far - 1)]
    got = {(r.point_id, r.rank): r.other_id for r in nearest_points(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == {(1, 1): 3, (1, 2): 2, (2, 1): 3, (2, 2): 1, (3, 1): 2, (3, 2): 1}
    assert nearest_points(spark.createDataFrame(rows[:1], POINTS)).count() == 0
    assert nearest_points(spark.createDataFrame([], POINTS)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlaps_match_sql(spark, scale):
    assert_matches_sql(P.box_overlaps(spark, data_dir(scale)), P.BOX_OVERLAPS_SQL, data_dir(scale))


def test_boxes_of_all_sizes_overlap(spark):
    rng = random.Random(3)
    size = lambda: int(10 ** rng.uniform(0, 5))
    rows = [(f"r{n}", rng.randrange(-50_000, 50_000), rng.randrange(-50_000, 50_000), size(), size()) for n in range(250)]
    rows += [("same1", 0, 0, 9, 9), ("same2", 0, 0, 9, 9), ("touching", 9, 0, 9, 9), ("flat", 0, 0, 5, 0), ("open", 0, 0, None, 5)]
    expected = {}
    for a, x, y, dx, dy in rows:
        for b, u, v, du, dv in rows:
            if a < b and None not in (dx, du):
                w, h = min(x + dx, u + du) - max(x, u), min(y + dy, v + dv) - max(y, v)
                if w > 0 and h > 0 and min(dx, dy, du, dv) > 0:
                    expected[a, b] = w * h
    got = box_overlaps(spark.createDataFrame(rows, BOXES)).collect()
    assert len(got) == len(expected) and {(r.rect_a, r.rect_b): r.area for r in got} == expected
    assert box_overlaps(spark.createDataFrame(rows[-2:], BOXES)).count() == 0


def test_a_large_box_is_covered_by_few_tiles(spark):
    box = spark.createDataFrame([(1, 9_999, 1, 9_999)], "x_lo long, x_hi long, y_lo long, y_hi long")
    level = covering_level(("x_lo", "x_hi", "y_lo", "y_hi"), 64)
    widths = box.select(*[level_tile(box[hi], 64, level) - level_tile(box[lo], 64, level) + 1
                          for lo, hi in (("x_lo", "x_hi"), ("y_lo", "y_hi"))]).first()
    assert 1 < widths[0] * widths[1] < 1000


def test_points_in_boxes_of_several_levels(spark):
    rng = random.Random(5)
    points = [(n, rng.randrange(100_000), rng.randrange(100_000)) for n in range(300)]
    boxes = [("whole", -5, -5, 200_000, 200_000), ("strip", 0, 40_000, 100_000, 900), ("half", 0, 0, 50_000, 90_000), ("small", 7, 7, 90, 90)]
    expected = {(r, p) for r, x, y, dx, dy in boxes for p, u, v in points if x < u < x + dx and y < v < y + dy}
    got = points_in_boxes(spark.createDataFrame(points, POINTS), spark.createDataFrame(boxes, BOXES)).collect()
    assert len(got) == len(expected) and {(r.rect_id, r.point_id) for r in got} == expected


def test_a_crowded_tile_takes_several_arrays_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ARRAY_POINTS", 20)
    monkeypatch.setattr(nearest, "BLOCK", 50)
    monkeypatch.setattr(nearest, "FEW_PAIRS", 0)
    pick = random.Random(4)
    rows = [(i, pick.randint(0, 30), pick.randint(0, 30)) for i in range(150)] + [(900, 2000, 5)]
    got = {(r.point_id, r.rank): (r.other_id, round(r.distance ** 2)) for r in nearest_points(spark.createDataFrame(rows, POINTS)).collect()}
    assert got == nearest_by_hand(rows, 3)
