"""The best documents for each search item by term weights, found through blocked posting lists.

A document's score for an item sums, over the item's terms, the term's weight
times the document's *impact* for it, which grows with the term's frequency and
shrinks with the document's length. The search is exact:

1. Every document becomes a short vector of the items' terms that it holds.
2. The lists of an item's rarest terms give its first candidates. The score of
   the last one that would be returned is a threshold that results must reach.
3. An item's most frequent terms together can't reach that threshold, so every
   result stands in the posting list of one of its other terms. Documents are
   sorted by similarity, so that each term's list falls into blocks of similar
   ones. A block's summary is the largest impact of each term among its
   documents. Where the summary's own score misses an item's threshold, so does
   every document of the block, and the block is skipped. All others are scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.session import cut_lineage

RESULTS = 20
BLOCK_DOCS = 64
# Postings that an item's rarest terms hold together, at least, before its threshold is taken.
FIRST_POSTINGS = 1000
# Items searched in one pass over the documents; their terms are sent to every task.
ITEMS_AT_ONCE = 10_000
# Weighted impacts of documents for one item that a task holds at once.
GAINS_AT_ONCE = 2_000_000
# Letters and digits of ASCII and all bytes beyond it make terms; everything else divides them.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_FRAMES = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


class Item(NamedTuple):
    """An item's terms by falling weight, each with its weight times its number of occurrences."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def best_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``results`` best of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Only scores above 0 count; equal ones go by ascending doc_id, null last. An
    item without terms, or whose terms no document holds, has no row. Documents
    without terms take no part. Each row of either table stands for itself, also
    where it repeats an id. Items pass through the driver, ``ITEMS_AT_ONCE`` at
    a time, with one pass over the documents for each.
    """
    found = [_search(docs, list(batch), results) for batch in batched(
        items.select("item_id", "text").toLocalIterator(), ITEMS_AT_ONCE)]
    nothing = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, nothing)


def _search(docs: DataFrame, items: list, results: int) -> DataFrame:
    counts = [Counter(terms_of(item.text)) for item in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    vectors = cut_lineage(docs.select("doc_id", "text").mapInPandas(
        _vectors(numbers), "doc_id long, n_terms long, likeness long, terms array<int>, counts array<int>"))
    total, length = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    impact = f"(1000000000L * c) div (1000L * c + 12 * (75 + (25 * n_terms * {total}) div {length or 1}))"
    vectors = cut_lineage(vectors.where(F.size("terms") > 0).repartitionByRange("likeness", "doc_id")
                          .sortWithinPartitions("likeness", "doc_id")
                          .select("doc_id", "terms", F.expr(f"transform(counts, c -> int({impact}))").alias("impacts")))
    held = {row.term: row for row in vectors.select(F.explode(F.arrays_zip("terms", "impacts")).alias("t")).groupBy(
        F.col("t.terms").alias("term")).agg(F.count("*").alias("df"), F.max("t.impacts").alias("most")).collect()}
    df, most = (np.array([getattr(held[t], name) if t in held else 0 for t in range(len(numbers))], dtype=np.int64)
                for name in ("df", "most"))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)

    searched = []
    for number, count in enumerate(counts):
        terms = np.array([t for t in sorted((numbers[term] for term in count), key=df.__getitem__) if df[t]], dtype=np.int64)
        times = {numbers[term]: n for term, n in count.items()}
        searched.append(Item(number, terms, weights[terms] * np.array([times[t] for t in terms.tolist()], dtype=np.int64)))

    first = {item.number: np.searchsorted(np.cumsum(df[item.terms]), FIRST_POSTINGS) + 1 for item in searched}
    ranked = _ranked(_scores(vectors, searched, first, {}, len(numbers)), results)
    least = dict(ranked.where(F.col("rank") == results).select("item", "score").collect())
    # The last terms of an item that together stay below its threshold need no list.
    needed = {item.number: np.count_nonzero(np.cumsum((item.weights * most[item.terms])[::-1]) >= least.get(item.number, 1))
              for item in searched}
    ranked = _ranked(_scores(vectors, searched, needed, least, len(numbers)), results)
    ids = docs.sparkSession.createDataFrame([(n, item.item_id) for n, item in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _ranked(scores: DataFrame, results: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def _vectors(numbers: dict[bytes, int]) -> _FRAMES:
    """Documents with terms, as the numbers and counts of those terms that ``numbers`` has."""
    orders = np.random.Generator(np.random.PCG64(5)).permuted(np.tile(np.arange(len(numbers)), (3, 1)), axis=1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                terms = terms_of(text)
                if terms:
                    known = np.fromiter(map(numbers.get, terms, repeat(-1)), dtype=np.int32, count=len(terms))
                    held, counts = np.unique(known[known >= 0], return_counts=True)
                    # Documents that share many terms tend to share their first ones in a random order.
                    likeness = 0
                    for first in orders[:, held].min(axis=1).tolist() if len(held) else ():
                        likeness = likeness << 21 | first & 0x1FFFFF
                    rows.append((doc_id, len(terms), likeness, held, counts.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "likeness", "terms", "counts"]).astype({"doc_id": "Int64"})

    return run


def _scores(vectors: DataFrame, items: list[Item], lists: dict[int, int], least: dict[int, int], n_terms: int) -> DataFrame:
    """(item, doc_id, score) of every document in the lists of each item's first ``lists`` terms that reaches its threshold."""
    step = max(1, GAINS_AT_ONCE // max(1, *(len(item.terms) for item in items)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), step):
                yield from _score_lists(frame.iloc[start:start + step], items, lists, least, n_terms)

    return vectors.mapInPandas(run, "item int, doc_id long, score long")


def _score_lists(docs: pd.DataFrame, items: list[Item], lists: dict[int, int], least: dict[int, int],
                 n_terms: int) -> Iterator[pd.DataFrame]:
    """Read the posting lists of neighbouring documents block by block."""
    holders = np.repeat(np.arange(len(docs)), docs.terms.map(len))
    terms, impacts = np.concatenate(docs.terms.to_numpy()), np.concatenate(docs.impacts.to_numpy())
    order = np.argsort(terms, kind="stable")  # by term, with similar documents side by side
    begins = np.searchsorted(terms[order], np.arange(n_terms + 1))
    holders, impacts = holders[order], impacts[order].astype(np.int64)
    for item in items:
        threshold, sizes = least.get(item.number, 1), begins[item.terms + 1] - begins[item.terms]
        place = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = begins[item.terms[place]] + within
        gains = np.zeros((len(sizes), len(docs)), dtype=np.int64)
        gains[place, holders[at]] = impacts[at] * item.weights[place]

        listed = holders[at[:sizes[:lists[item.number]].sum()]]
        if not len(listed):
            continue
        blocks = np.flatnonzero(within[:len(listed)] % BLOCK_DOCS == 0)
        summaries = np.maximum.reduceat(gains[:, listed], blocks, axis=1)
        open_blocks = summaries.sum(axis=0) >= threshold
        read = np.unique(listed[np.repeat(open_blocks, np.diff(blocks, append=len(listed)))])
        scores = gains[:, read].sum(axis=0)
        fits = scores >= threshold
        yield pd.DataFrame({"item": item.number, "doc_id": docs.doc_id.astype("Int64").array[read[fits]], "score": scores[fits]})
