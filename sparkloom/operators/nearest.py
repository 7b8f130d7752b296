"""The nearest other points of every point, searched outwards in growing tiles.

A tile and a margin of half its width settle a point once enough neighbours lie
within that margin. The others go on with tiles four times as wide. Points that
are still open then have few others near them, so they are few in any tile. The
points of a tile are one array, and each place keeps only its nearest ones from
it, so no table of candidate pairs is ever moved or sorted. Equal coordinates are
one place, however many points lie there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.grid import packed, tile
from sparkloom.operators.joins import DEFAULT_BROADCAST_ROWS, lookup
from sparkloom.session import cut_lineage

FIRST_TILE = 16
# About so many points are in one array at most; a fuller tile takes several.
ARRAY_POINTS = 65_536
# So few pairs of an open place and any point are compared at once.
FEW_PAIRS = 10_000_000
# Distances that a task holds at a time.
BLOCK = 1 << 20


def _closest(places: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, most: int | None) -> tuple[np.ndarray, ...]:
    """(row of the place, squared distance, id) of the ``k`` points nearest to each place, in order; none beyond ``most``.

    ``points`` come in order of their ids, which settles ties.
    """
    d2 = ((places[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    limit = np.partition(d2, k - 1, axis=1)[:, k - 1:k] if len(points) > k else d2.max(axis=1, keepdims=True)
    row, col = np.nonzero(d2 <= (limit if most is None else np.minimum(limit, most)))
    found = d2[row, col]
    order = np.lexsort((found, row))
    row, col, found = row[order], col[order], found[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], found[first], ids[col[first]]


def _search(k: int, most: int | None, wide: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows (asked, known) into (place, x, y, near); ``wide`` squares exceed 64 bits."""
    def column(values: pa.StructArray, name: str) -> np.ndarray:
        return values.field(name).to_numpy(zero_copy_only=False)

    def xy(values: pa.StructArray) -> np.ndarray:
        both = np.stack([column(values, "x"), column(values, "y")], axis=1).astype(np.int64)
        return both.astype(object) if wide else both

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, known = (batch.column(name) for name in ("asked", "known"))
            a, b = asked.flatten(), known.flatten()
            a_xy, b_xy, b_ids = xy(a), xy(b), column(b, "id")
            a_end, b_end = (np.cumsum(lists.value_lengths().to_numpy()) for lists in (asked, known))
            rows, squares, ids, a_from, b_from = [], [], [], 0, 0
            for a_to, b_to in zip(a_end, b_end):
                by_id = b_from + np.argsort(b_ids[b_from:b_to])
                step = max(1, BLOCK // len(by_id))
                for at in range(a_from, a_to, step):
                    row, d2, near = _closest(a_xy[at:min(a_to, at + step)], b_xy[by_id], b_ids[by_id], k, most)
                    rows.append(row + at)
                    squares.append(d2)
                    ids.append(near)
                a_from, b_from = a_to, b_to
            ends = np.searchsorted(np.concatenate(rows), np.arange(len(a) + 1)).astype(np.int32)
            d2 = np.concatenate(squares)
            d2 = pa.array([Decimal(int(v)) for v in d2], pa.decimal128(20, 0)) if wide else pa.array(d2)
            near = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([d2, pa.array(np.concatenate(ids))], ["d2", "id"]))
            yield pa.RecordBatch.from_arrays([a.field("place"), a.field("x"), a.field("y"), near], ["place", "x", "y", "near"])

    return search


def _nearest(todo: DataFrame, points: DataFrame, side: int, k: int, few: bool, whole: bool, arrays: int, wide: bool) -> DataFrame:
    """(place, x, y, near): the ``k`` nearest (d2, id) of each open place, searched up to half a tile's width away.

    ``whole`` takes all points, however far away; one tile then holds them all.
    """
    half = side // 2
    at = lambda c, width: F.lit(0).cast("long") if whole else tile(F.col(c), width)
    asked = (todo.groupBy(at("x", side).alias("tx"), at("y", side).alias("ty"))
             .agg(F.collect_list(F.struct("place", "x", "y")).alias("asked")))
    # A tile with its margin is 4 x 4 cells, and each cell belongs to two tiles per axis.
    reached = lambda c: F.array(F.col(c)) if whole else F.array(*(F.floor((F.col(c) + d) / 2) for d in (-1, 1)))
    cells = (points.groupBy(at("x", half).alias("cx"), at("y", half).alias("cy"), F.pmod(F.xxhash64("id"), F.lit(arrays)).alias("array"))
             .agg(F.collect_list(F.struct("x", "y", "id")).alias("found"))
             .withColumn("tx", F.explode(reached("cx"))).withColumn("ty", F.explode(reached("cy"))))
    if few:
        cells = cells.join(F.broadcast(asked.select("tx", "ty")), ["tx", "ty"], "left_semi")
    known = cells.groupBy("tx", "ty", "array").agg(F.flatten(F.collect_list("found")).alias("known"))
    square = "decimal(20,0)" if wide else "long"
    found = asked.join(known, ["tx", "ty"]).select("asked", "known").mapInArrow(
        _search(k, None if whole else half * half, wide), f"place long, x int, y int, near array<struct<d2:{square},id:long>>")
    if arrays == 1:
        return found
    return found.groupBy("place", "x", "y").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))


def nearest_points(points: DataFrame, k: int = 3, first_tile: int = FIRST_TILE) -> DataFrame:
    """(point_id, rank, other_id, distance): the ``k`` nearest others of every point (point_id, x, y).

    Ties go to the smaller point_id; distances are compared as exact squares.
    Points without both coordinates take no part. A point has fewer than ``k`` rows
    only if fewer others exist.
    """
    by_id = Window.partitionBy("place").orderBy("point_id")
    kept = cut_lineage(points.where("x IS NOT NULL AND y IS NOT NULL")
                       .select("point_id", "x", "y", packed(F.col("x"), F.col("y")).alias("place")).withColumn("nth", F.row_number().over(by_id)))
    near = kept.where(F.col("nth") <= k + 1).select("x", "y", F.col("point_id").alias("id"))  # more of a place are never needed
    width = lambda c: F.max(c).cast("long") - F.min(c)
    total, left, extent = kept.agg(F.count("*"), F.count_if(F.col("nth") == 1), F.coalesce(F.greatest(width("x"), width("y")), F.lit(0))).first()

    todo = kept.where("nth = 1").select("place", "x", "y")
    side, settled, whole = max(2, first_tile), [], False
    while not whole and (left or not settled):
        whole = left * total <= FEW_PAIRS or side > 2 * extent
        in_tile = total if whole else min(total, 4 * side * side)
        found = cut_lineage(_nearest(todo, near, side, k + 1, left <= DEFAULT_BROADCAST_ROWS, whole,
                                     max(1, -(-in_tile // ARRAY_POINTS)), whole and extent >= 2**31))
        done = F.lit(whole) | (F.size("near") > k)
        settled.append(found.where(done).select("place", F.transform("near", lambda n: F.struct(
            F.sqrt(n["d2"].cast("double")).alias("distance"), n["id"].alias("id"))).alias("near")))
        todo = found.where(~done).select("place", "x", "y")
        left = todo.count()
        side *= 4
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("point_id")), 1, k)
    return (lookup(kept.select("point_id", "place"), reduce(DataFrame.union, settled), "place")
            .select("point_id", F.posexplode(others).alias("pos", "n"))
            .select("point_id", (F.col("pos") + 1).alias("rank"), F.col("n.id").alias("other_id"), F.col("n.distance").alias("distance")))
