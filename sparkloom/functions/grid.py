"""Grid and tile arithmetic on integer coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tile(coord: Column, size: float) -> Column:
    """Index of the half-open tile of side ``size`` holding ``coord`` (floors negatives)."""
    return F.floor(coord / F.lit(float(size))).cast("bigint")


def packed(x: Column, y: Column) -> Column:
    """Two 32-bit values as one key."""
    return F.shiftleft(x.cast("long"), 32).bitwiseOR(y.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


# Tiles of one level are this many times as wide as those of the level below.
LEVEL_FACTOR = 8
# Enough for boxes as wide as the range of 32-bit integers.
LEVELS = 10


def level_tile(coord: Column, base: int, level: Column) -> Column:
    """Index of the tile holding ``coord`` among those of a level; tiles of level 0 have side ``base``."""
    return F.floor(coord / (F.lit(float(base)) * F.pow(F.lit(LEVEL_FACTOR), level))).cast("bigint")


def covering_level(box: tuple[str, str, str, str], base: int, most: int = 512) -> Column:
    """The least level at which at most ``most`` tiles cover a box (columns x_lo, x_hi, y_lo, y_hi)."""
    def tiles(level: Column) -> Column:
        x_lo, x_hi, y_lo, y_hi = (level_tile(F.col(side), base, level) for side in box)
        return (x_hi - x_lo + 1) * (y_hi - y_lo + 1)

    return F.coalesce(*[F.when(tiles(F.lit(n)) <= most, n) for n in range(LEVELS)], F.lit(LEVELS))


def grid_col(x: Column, cell: int, n: int) -> Column:
    """Column of the top-left-numbered grid, the last column closed on the right."""
    return F.least(F.floor(x / F.lit(cell)).cast("bigint"), F.lit(n - 1).cast("bigint"))


def grid_row(y: Column, cell: int, n: int, extent: int) -> Column:
    """Row counted from the top edge (``y = extent``) downwards."""
    return F.least(F.floor((F.lit(extent) - y) / F.lit(cell)).cast("bigint"),
                   F.lit(n - 1).cast("bigint"))


def cell_id(row: Column, col: Column, n: int) -> Column:
    """Cells numbered 1..n*n row by row from the top left."""
    return row * F.lit(n) + col + F.lit(1)


def in_grid_neighbours(row: Column, col: Column, n: int) -> Column:
    """Number of the up to eight adjacent cells that lie inside an n x n grid."""
    rows = F.least(row + 1, F.lit(n - 1)) - F.greatest(row - 1, F.lit(0)) + 1
    cols = F.least(col + 1, F.lit(n - 1)) - F.greatest(col - 1, F.lit(0)) + 1
    return rows * cols - 1


def offsets(radius: int = 1, include_centre: bool = True) -> Column:
    """Array of (dr, dc) structs for the square neighbourhood of ``radius``."""
    pairs = [(dr, dc) for dr in range(-radius, radius + 1) for dc in range(-radius, radius + 1)
             if include_centre or (dr, dc) != (0, 0)]
    return F.array(*[F.struct(F.lit(dr).cast("bigint").alias("dr"),
                              F.lit(dc).cast("bigint").alias("dc")) for dr, dc in pairs])
