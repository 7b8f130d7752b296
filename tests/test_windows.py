import random

import pytest

from sparkloom.operators.windows import points_around_boxes, running_totals
from sparkloom.plans import spatial
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_box_surroundings(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(spatial.box_surroundings(spark, base), spatial.BOX_SURROUNDINGS_SQL, base)


@pytest.mark.parametrize("margin", [0, 2])
def test_totals_equal_direct_counts(spark, margin):
    rng = random.Random(margin)
    points = [(rng.randint(-5, 105), rng.randint(-5, 105)) for _ in range(300)] + [(7, 7)] * 40 + [(None, 3)]
    boxes = [(f"r{i}", rng.randint(-30, 120), rng.randint(-30, 120), rng.randint(-1, 60), rng.choice([None, 0, 5, 200])) for i in range(60)]
    totals = running_totals(spark.createDataFrame(points, "x int, y int"), 10, 100)
    assert totals.count() == 11
    got = points_around_boxes(spark.createDataFrame(boxes, "rect_id string, x int, y int, dx int, dy int"), totals, margin, 10, 100)
    found = {r.rect_id: (r.num_cells, r.num_points) for r in got.collect()}
    place = lambda x, y: (min((100 - y) // 10, 9), min(x // 10, 9))
    cells = [place(x, y) for x, y in points if x is not None and 0 <= x <= 100 and 0 <= y <= 100]
    for name, x, y, dx, dy in boxes:
        wanted = set()
        if dy is not None and dx >= 0:
            touched = {place(u, v) for u in range(max(x, 0), min(x + dx, 100) + 1) for v in range(max(y, 0), min(y + dy, 100) + 1)}
            wanted = {(r + i, c + j) for r, c in touched for i in range(-margin, margin + 1) for j in range(-margin, margin + 1)
                      if 0 <= r + i < 10 and 0 <= c + j < 10}
        assert found[name] == (len(wanted), sum(cell in wanted for cell in cells)), name
