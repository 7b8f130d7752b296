"""Sparse matrix product over coordinate triples (i, j, v)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.joins import is_bounded, shuffled

# Entries of the right-hand matrix we are willing to copy to every executor.
RIGHT_BROADCAST_ROWS = 5_000_000
# Rows and columns of a block that one task multiplies whole.
BLOCK = 256


def matrix_multiply(a: DataFrame, b: DataFrame, broadcast_rows: int = RIGHT_BROADCAST_ROWS) -> DataFrame:
    """C = A x B: join on A's column = B's row, multiply, sum per (i, j).

    Absent entries are zero, so only shared inner indexes contribute.
    Products are exact 64-bit integers.

    When B is proven small it is broadcast and A is hash-partitioned on
    its row index first: every product of a row then lands in the task
    that owns the row, so the sum per (i, j) needs no further shuffle and
    the expanded products never cross the network. A row of A holds at
    most one entry per inner index, which is bounded by B's size, so the
    row partitioning cannot be skewed beyond that. Otherwise both sides
    are shuffled on the inner index and the sum is partially aggregated.
    """
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    if is_bounded(right, broadcast_rows):
        joined = left.repartition("i").join(F.broadcast(right), "k")
    else:
        joined = left.join(right, "k")
    return joined.groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).cast("bigint").alias("v"))


def _blocks(m: DataFrame, row: str, inner: str, side: int) -> DataFrame:
    """One row per block that has entries: its place, and the entries' places in it with their values."""
    names = [f"{row}_block", f"{inner}_block"]
    place = lambda c: F.pmod(F.col(c), F.lit(side))
    entries = m.where(F.col("v").isNotNull()).groupBy(*[((F.col(c) - place(c)) / side).cast("long").alias(n) for c, n in zip((row, inner), names)]).agg(
        F.collect_list(F.struct(place(row).alias("at"), place(inner).alias("k"), "v")).alias("e"))
    return entries.select(*names, *[F.col(f"e.{c}").alias(f"{row}_{c}") for c in ("at", "k", "v")])


def multiply_blocks(a: DataFrame, b: DataFrame, side: int = BLOCK) -> DataFrame:
    """The same product as ``matrix_multiply``, for matrices that are mostly filled.

    Blocks of ``side`` x ``side`` entries are multiplied whole inside a task. A pair
    of blocks hands on at most side^2 sums instead of side^3 products, which are then
    added up per entry. Memory of a task is a few blocks, whatever the matrices' size.
    """
    left = _blocks(a.select("i", F.col("j").alias("k"), "v"), "i", "k", side)
    right = _blocks(b.select("j", F.col("i").alias("k"), "v"), "j", "k", side)

    def filled(at, k, v) -> tuple[np.ndarray, np.ndarray]:
        values, known = np.zeros((side, side), np.int64), np.zeros((side, side), np.float32)
        np.add.at(values, (at, k), v)
        known[at, k] = 1
        return values, known

    def product(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if float(np.abs(x).max()) * float(np.abs(y).max()) * side < 2**62:
            return x @ y
        return (x.astype(object) @ y.astype(object)).astype(np.int64)  # exact, and fails beyond 64 bits

    def products(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                x, x_known = filled(pair.i_at, pair.i_k, pair.i_v)
                y, y_known = filled(pair.j_at, pair.j_k, pair.j_v)
                rows, columns = np.nonzero(x_known @ y_known.T)  # a sum of 0 is an entry too
                yield pd.DataFrame({"i": rows + pair.i_block * side, "j": columns + pair.j_block * side,
                                    "v": product(x, y.T)[rows, columns]})

    pairs = shuffled(left).join(right, "k_block").repartition("i_block", "j_block")
    return (pairs.mapInPandas(products, "i long, j long, v long")
            .groupBy("i", "j").agg(F.sum("v").alias("v")))
