"""General relational building blocks used by the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded


def filter_threshold(df: DataFrame, col: str, above=None, below=None) -> DataFrame:
    """Rows with ``col > above`` and/or ``col < below`` (both strict)."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col(col) > above)
    if below is not None:
        cond = cond & (F.col(col) < below)
    return df.where(cond)


def project_columns(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Pick, derive and rename columns: ``name=expression``."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join."""
    return left.join(right, on, "inner")


def join_full(left: DataFrame, right: DataFrame, on: str | list[str],
              defaults: dict[str, object] | None = None) -> DataFrame:
    """Full outer equi-join; ``defaults`` fill columns of keys missing on one side."""
    out = left.join(right, on, "full")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def join_lookup(facts: DataFrame, dim: DataFrame, on: str, on_missing: str = "drop",
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add dimension attributes to each fact row.

    The dimension is broadcast only when proven to have at most
    ``broadcast_rows`` rows; otherwise the join is shuffled. Facts whose
    key is missing from the dimension are dropped (``'drop'``), kept with
    nulls (``'keep'``) or fail the job (``'error'``).
    """
    side = broadcast_if_bounded(dim, broadcast_rows)
    if on_missing == "drop":
        return facts.join(side, on, "inner")
    marked = side.withColumn("_found", F.lit(True))
    out = facts.join(marked, on, "left")
    if on_missing == "error":
        # a filter, so the check cannot be pruned away
        out = out.where(F.when(F.col("_found").isNull(), F.raise_error(
            F.concat(F.lit(f"no {on} in lookup: "), F.col(on).cast("string")))).otherwise(F.lit(True)))
    return out.drop("_found")


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL that names intermediate results as ``{name}`` placeholders.

    The frames are bound for this statement only; no view is left behind.
    """
    return spark.sql(sql, **frames)


def map_reduce(docs: DataFrame, emit: Callable[[DataFrame], Column],
               reduce: Callable[[Column], Column] = F.sum,
               where: Column | None = None) -> DataFrame:
    """Emit any number of (key, value) pairs per row and fold them per key.

    ``emit`` returns an array of ``struct(key, value)`` for a row; ``reduce``
    is an aggregate (a built-in such as ``F.sum`` or a grouped-aggregate
    pandas UDF). Partial aggregation folds pairs before the shuffle.
    """
    rows = docs if where is None else docs.where(where)
    pairs = rows.select(F.inline(emit(rows)))
    return pairs.groupBy("key").agg(reduce(F.col("value")).alias("value"))
