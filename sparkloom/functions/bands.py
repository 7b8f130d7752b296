"""Age banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges of the age report: six bands of ten years from 10 to 70; the last
# band includes its upper edge.
AGE_EDGES = (10, 20, 30, 40, 50, 60, 70)


def age_band(age: Column | str, edges: tuple[int, ...] = AGE_EDGES) -> Column:
    """Label ``[lo,hi)`` bands, closing the last one as ``[lo,hi]``.

    Ages outside the edges, and null ages, get a null label.
    """
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    pairs = list(zip(edges[:-1], edges[1:]))
    for pos, (lo, hi) in enumerate(pairs):
        last = pos == len(pairs) - 1
        cond = (age >= lo) & ((age <= hi) if last else (age < hi))
        label = f"[{lo},{hi}]" if last else f"[{lo},{hi})"
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
