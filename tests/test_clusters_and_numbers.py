import random
import re

import pytest

from sparkloom.operators import clusters
from sparkloom.operators.clusters import density_clusters
from sparkloom.operators.numbering import number_forest, related
from tests.conftest import assert_matches_sql, data_dir


def clusters_by_hand(points, r, k):
    points = [p for p in points if None not in p]
    near = {p: [q for q in points if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 < r * r] for p in points}
    dense = {p for p in points if len(near[p]) >= k}
    cluster = {}
    for p in sorted(dense):
        todo = [p] if p not in cluster else []
        while todo:
            q = todo.pop()
            if q not in cluster:
                cluster[q] = p[0]
                todo += [n for n in near[q] if n in dense]
    for p in set(points) - dense:
        closest = min((((p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2, q[0], cluster[q]) for q in near[p] if q in dense), default=None)
        cluster[p] = closest and closest[2]
    return sorted((p[0], cluster[p], p in dense) for p in points)


@pytest.mark.parametrize("r, k", [(10, 4), (2.5, 3), (1, 2)])
def test_clusters_equal_all_pairs(spark, r, k):
    pick = random.Random(k)
    places = [(pick.randint(-60, 200), pick.randint(0, 200)) for _ in range(350)]
    places += [(int(pick.gauss(90, 6)), int(pick.gauss(90, 6))) for _ in range(120)] + [(5, 5)] * 40
    points = [(i, *place) for i, place in zip(pick.sample(range(10_000), len(places)), places)]
    points += [(20_000, None, 5), (20_001, 5, None)]
    got = density_clusters(spark.createDataFrame(points, "point_id long, x int, y int"), r, k)
    assert sorted(map(tuple, got.collect())) == clusters_by_hand(points, r, k)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id long, x int, y int"), 10, 4).collect() == []


def numbers_by_hand(parents):
    ids = sorted(parents)
    up = {i: p if p in parents else None for i, p in parents.items()}
    for i in ids:
        seen, at = [], i
        while at is not None and at not in seen:
            seen.append(at)
            at = up[at]
        if at is not None:
            up[min(seen[seen.index(at):])] = None
    rows = []

    def number(node, level):
        first = len(rows)
        rows.append(None)
        for child in ids:
            if up[child] == node:
                number(child, level + 1)
        rows[first] = (node, first + 1, len(rows), level)

    for i in ids:
        if up[i] is None:
            number(i, 0)
    return sorted(rows)


def test_numbers_equal_a_walk(spark):
    pick = random.Random(8)
    parents = {f"n{i}": f"n{pick.randrange(i)}" if i % 9 else None for i in range(1, 120)} | {"n0": None}
    parents |= {f"wide{i:03d}": "n5" for i in range(150)} | {f"deep{i}": f"deep{i - 1}" if i else "n7" for i in range(40)}
    parents |= {"a": "b", "b": "c", "c": "a", "under": "c", "self": "self", "lost": "nowhere", "É": "Z", "Z": None, "z": "Z"}
    numbers = number_forest(spark.createDataFrame(list(parents.items()), "id string, parent string"))
    expected = numbers_by_hand(parents)
    assert sorted(map(tuple, numbers.collect())) == expected

    stored = spark.createDataFrame(expected, numbers.schema)
    got = {tuple(row) for row in related(stored, ["deep3", "n5", "unknown"]).collect()}
    by_id = {row[0]: row for row in expected}
    assert got == {(s, i, "below" if first > by_id[s][1] else "above", abs(level - by_id[s][3]))
                   for s in ("deep3", "n5") for i, first, last, level in expected
                   if by_id[s][1] < first <= by_id[s][2] or first < by_id[s][1] <= last}
    assert related(stored, ["unknown"]).collect() == []


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    chain = spark.range(70).selectExpr("concat('n', id) AS id", "if(id = 0, null, concat('n', id - 1)) AS parent")
    number_forest(chain).explain("cost")
    assert set(re.findall(r"sizeInBytes=[\d.]+([^\d,)]+)", capsys.readouterr().out)) <= {" B", " KiB"}


def test_tiles_are_linked_once_where_dense_places_are_near(spark):
    pick = random.Random(6)
    places = sorted({(pick.randint(-40, 80), pick.randint(-40, 80)) for _ in range(150)})
    links = clusters._tile_links(spark.createDataFrame(places, "x int, y int"), 10, 7).collect()
    tiles = {tuple(sorted(((a // 7, b // 7), (c // 7, d // 7)))) for a, b in places for c, d in places
             if (a - c) ** 2 + (b - d) ** 2 < 100 and (a // 7, b // 7) != (c // 7, d // 7)}
    assert len(links) == len(set(links)) == len(tiles)
