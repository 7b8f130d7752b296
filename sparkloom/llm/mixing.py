"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks.

The words that the mix shall take are counted in equal blocks. Each block goes
to the source with the highest quotient, then to one of the source's shards in
the same way. In a shard the documents lie in seeded order on a line of words;
its quota is filled by whole rounds over the line and then by a seeded run of
blocks.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.session import cut_lineage

# Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (3, 1, 2)
# Words of the mix, as a multiple of all words, and most rounds over one source.
TOTAL_SHARE, MOST_ROUNDS = 1.5, 2
BLOCK_WORDS = 16
# Words of a shard: one task sorts its documents. More words make larger shards, not ever more of them.
SHARD_WORDS, MOST_SHARDS = 500_000, 200_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_rounds: int = MOST_ROUNDS) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources share the total by weight. A target stops at ``most_rounds`` times
    the source's size, and what is above is shared again by the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_to = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    rest, targets = total_share * sum(sizes.values()), {}
    while open_to:
        unit = rest / sum(open_to.values())
        full = [s for s, weight in open_to.items() if weight * unit > most_rounds * sizes[s]]
        if not full:
            return targets | {s: weight * unit for s, weight in open_to.items()}
        for source in full:
            del open_to[source]
            targets[source] = float(most_rounds * sizes[source])
            rest -= targets[source]
    return targets


def apportion(blocks: int, weights: list[float], most: list[int]) -> list[int]:
    """Sainte-Lague: give each block to the highest weight / (2 * given + 1), up to ``most`` each."""
    given = [0] * len(weights)
    open_to = [i for i, w in enumerate(weights) if w > 0 and most[i] > 0]
    while open_to and blocks > 0:
        # Blocks that are certain to be given, then the last few one by one.
        unit = max(0.0, blocks - len(open_to) / 2) / sum(weights[i] for i in open_to)
        seats = {i: int(weights[i] * unit + 0.5) for i in open_to}
        heap = [(-weights[i] / (2 * seats[i] + 1), i) for i in open_to]
        heapq.heapify(heap)
        for _ in range(blocks - sum(seats.values())):
            i = heap[0][1]
            seats[i] += 1
            heapq.heapreplace(heap, (-weights[i] / (2 * seats[i] + 1), i))
        full = [i for i in open_to if seats[i] > most[i]]
        for i in full or open_to:
            given[i] = min(seats[i], most[i])
            blocks -= given[i]
        open_to = [i for i in open_to if i not in set(full)] if full else []
    return given


def mix_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` (doc_id, source, text) with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (its source's) and
    ``taken``, which is ``rounds`` times the whole text and the words from
    ``from_1`` to ``to_1`` and from ``from_2`` to ``to_2``. A null text has no
    words; a null source is a source of its own. The same rows and seed give
    the same mix. Columns that already have these names are replaced. One row
    per source and per shard comes to the driver.
    """
    sized = docs.withColumns({"size": word_count(), "_spot": F.xxhash64("doc_id", F.lit(seed))})
    narrow = cut_lineage(sized.select("source", "size", "_spot"))
    sizes = {row.source: row.size for row in narrow.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes)
    shard_words = max(SHARD_WORDS, sum(sizes.values()) // MOST_SHARDS)
    spark = docs.sparkSession
    sources = F.broadcast(spark.createDataFrame(
        [(s, n, targets[s], -(-n // shard_words) or 1) for s, n in sizes.items()],
        "_source string, source_size long, target double, _shards long"))
    placed = lambda rows: (rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                           .withColumn("_shard", F.pmod(F.xxhash64("_spot"), "_shards")))
    words = placed(narrow).groupBy("source", "_shard").agg(F.sum("size").alias("size")).collect()
    quotas = F.broadcast(spark.createDataFrame(
        _quotas(targets, words), "_source string, _at long, _blocks long, _quota long"))

    line = Window.partitionBy("source", "_shard").orderBy("_spot", "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    on = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_at"))
    fresh = placed(sized.drop("source_size", "target")).withColumn("_start", end - F.col("size")).join(quotas, on)
    length = F.col("_blocks") * BLOCK_WORDS
    first = F.pmod(F.xxhash64("source", "_shard", F.lit(seed)), F.greatest("_blocks", F.lit(1))) * BLOCK_WORDS
    last = first + F.pmod("_quota", F.greatest("_blocks", F.lit(1))) * BLOCK_WORDS
    within = lambda at: F.least(F.greatest(at - F.col("_start"), F.lit(0)), "size")
    return (fresh.withColumns({
        "rounds": F.floor(F.col("_quota") / F.greatest("_blocks", F.lit(1))).cast("int"),
        "from_1": within(first), "to_1": within(F.least(last, length)),
        "from_2": F.lit(0).cast("long"), "to_2": within(last - length)})
        .withColumn("taken", F.col("rounds") * F.col("size") + F.col("to_1") - F.col("from_1")
                    + F.col("to_2") - F.col("from_2"))
        .drop("_spot", "_shards", "_shard", "_start", "_source", "_at", "_blocks", "_quota"))


def _quotas(targets: dict[str | None, float], words: list) -> list[tuple]:
    """(source, shard, blocks it has, blocks to take) for every shard."""
    order = list(targets)
    blocks = {(row.source, row["_shard"]): -(-row.size // BLOCK_WORDS) for row in words}
    shards: dict[str | None, list] = {source: [] for source in order}
    for row in words:
        shards[row.source].append(row)
    most = [sum(MOST_ROUNDS * blocks[s, row["_shard"]] for row in shards[s]) for s in order]
    given = apportion(round(sum(targets.values()) / BLOCK_WORDS), [targets[s] for s in order], most)
    quotas = []
    for source, quota in zip(order, given):
        own = shards[source]
        parts = apportion(quota, [row.size for row in own], [MOST_ROUNDS * blocks[source, row["_shard"]] for row in own])
        quotas += [(source, row["_shard"], blocks[source, row["_shard"]], part) for row, part in zip(own, parts)]
    return quotas


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each round or part that is taken.

    ``n_chars``, where there is such a column, is the length of the row's text.
    Texts that are taken whole keep every character; parts keep what stands
    between their words. Documents without words are not part of a mix.
    """
    # Columns that the plan does not need go by their place, so none has a name that the plan gives.
    plain = docs.toDF(*(c if c in ("doc_id", "source", "text") else f"_{i}" for i, c in enumerate(docs.columns)))
    columns = plain.columns
    n_chars = f"_{docs.columns.index('n_chars')}" if "n_chars" in docs.columns else None

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at, texts = [], []
            for i, (text, size, rounds, *ends) in enumerate(frame[["text", "size", "rounds", "from_1", "to_1", "from_2",
                                                                   "to_2"]].itertuples(index=False)):
                spans = [span for span in (ends[:2], ends[2:]) if span[0] < span[1]]
                words = [m.span() for m in _WORD.finditer(text)] if spans and spans != [[0, size]] else []
                parts = [text] * rounds + [text[words[a][0]:words[b - 1][1]] if words else text for a, b in spans]
                at += [i] * len(parts)
                texts += parts
            out = frame.iloc[at][columns].assign(text=texts)
            yield out.assign(**{n_chars: out.text.str.len()}) if n_chars else out

    return mix_plan(plain, seed).where("taken > 0").mapInPandas(cut, plain.schema).toDF(*docs.columns)
