"""Repeatable pseudo-random values computed from (seed, column, row id).

Every value is a hash of its coordinates, so a generated table does not
depend on partitioning, task order or cluster size, and any slice can be
regenerated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _h(seed: int, column: str, *parts: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(column), *parts)


def uniform_int(seed: int, column: str, row: Column, lo: int, hi: int) -> Column:
    """Integer in ``lo..hi`` inclusive."""
    return (F.pmod(_h(seed, column, row), F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")


def uniform_decimal(seed: int, column: str, row: Column, lo: float, hi: float,
                    scale: int = 2) -> Column:
    """Decimal in ``lo..hi`` inclusive with ``scale`` decimals."""
    unit = 10 ** scale
    cents = uniform_int(seed, column, row, int(round(lo * unit)), int(round(hi * unit)))
    return (cents / F.lit(unit)).cast(f"decimal(12,{scale})")


def lowercase_word(seed: int, column: str, row: Column, min_len: int, max_len: int) -> Column:
    """Random lower-case ASCII word whose length is uniform in ``min_len..max_len``."""
    length = uniform_int(seed, column + ":len", row, min_len, max_len)
    letters = F.transform(
        F.sequence(F.lit(1).cast("bigint"), length),
        lambda i: F.chr(F.pmod(_h(seed, column, row, i), F.lit(26)) + F.lit(97)))
    return F.array_join(letters, "")
