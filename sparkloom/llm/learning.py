"""Helpers that several operators share: rows that classifiers learn from, and names for added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1_000_000


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no classifier learns from; also where the id is null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all of them if there are no more."""
    total = rows.count()
    share = min(_STEPS, size * _STEPS // max(1, total))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_STEPS)) < share)


def sample_of_each(rows: DataFrame, group: str, size: int, key: str = "doc_id", totals: dict | None = None) -> DataFrame:
    """About ``size`` rows of each ``group``, chosen by a hash of ``key``; all rows of a group that has no more.

    ``totals`` are the rows of each group, if known; groups without a total are left out.
    """
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_STEPS))
    if totals is not None:
        return rows.where(reduce(Column.__or__, ((F.col(group) == value) & (place * F.lit(n) < size * _STEPS)
                                                 for value, n in totals.items()), F.lit(False)))
    counts = rows.groupBy(group).agg(F.count("*").alias("_total"))
    return rows.join(F.broadcast(counts), group).where(place * F.col("_total") < size * _STEPS).drop("_total")


def common_hashes(labelled: DataFrame, hashes: Callable[[str | None], np.ndarray], size: int) -> dict[str, np.ndarray]:
    """By language, the ``size`` most frequent values that ``hashes`` gives for its texts (lang, text)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                values, n = np.unique(np.concatenate([hashes(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "value": values.view(np.int64), "n": n})

    counts = (labelled.select("lang", "text").mapInPandas(count, "lang string, value long, n long")
              .groupBy("lang", "value").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "value"))
    common = counts.withColumn("rank", rank).where(F.col("rank") <= size).select("lang", "value").toPandas()
    return {lang: values.to_numpy().view(np.uint64) for lang, values in common.groupby("lang").value}
