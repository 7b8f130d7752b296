"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we ship to every executor without a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check stops after ``max_rows + 1`` rows. A larger side is returned
    unhinted so the planner (and adaptive execution) picks a shuffled join.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A limit with an offset is answered by a collect that reads a few
    partitions at a time and stops once ``max_rows + 1`` rows are found,
    so a large input is not scanned whole and no task receives every
    partition's rows (as ``limit(...).count()`` would); at most one row,
    of no columns read from the data, comes back.
    """
    probe = df.select(F.lit(0).alias("_row")).limit(max_rows + 1).offset(max_rows)
    return not probe.collect()


def shuffled(df: DataFrame) -> DataFrame:
    """Keep a generated (exploded) side out of a static broadcast.

    The planner estimates an explode's output as the size of its input,
    so a side that fans out to many rows per input row can look small
    enough to broadcast while being far larger. A sort-merge hint keeps
    the join shuffled, which spills and scales with the cluster.
    """
    return df.hint("merge")


# A key counts as hot when it holds more than this part of all rows, so there are at most as many hot keys.
HOT_KEY_PARTS = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, counts: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per ``key``, whatever share of the rows a key holds.

    At most ``HOT_KEY_PARTS`` keys are hot; their table rows are broadcast, so the
    rows of a hot key stay where they are. All other rows are shuffled. ``rows``
    is read several times and should be stored; its keys are not null.
    ``counts`` (key, n) are the rows of each key, if known.
    """
    many = rows.count() // HOT_KEY_PARTS
    counts = rows.groupBy(key).agg(F.count("*").alias("n")) if counts is None else counts
    hot = counts.where(F.col("n") > many).select(key)
    values = F.broadcast(hot.join(table, key, "left").withColumn("_hot", F.lit(True)))
    marked = rows.join(values, key, "left")
    others = marked.where("_hot IS NULL").select(rows.columns).join(table, key, "left")
    return marked.where("_hot").drop("_hot").unionByName(others)
