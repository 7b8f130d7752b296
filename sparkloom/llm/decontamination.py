"""Benchmark items inside documents, with a few edits, by the pigeonhole principle.

An item that occurs with at most k edits keeps one of k + 1 pieces intact. So
each item is cut into that many pieces, one automaton finds all pieces in a
text, and the item is then aligned around each hit by Myers' bit-parallel
edit distance. Texts are compared as lower-case words with single spaces.
Items under ``LEAST_CHARS`` characters must occur as whole words, without edits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One edit is allowed for this many characters of an item.
CHARS_PER_EDIT = 20
# Shorter items with an edit occur by chance in clean texts; they must match exactly, as whole words.
LEAST_CHARS = 32
# Items held by one automaton; more are searched in further passes over the documents.
BLOCK_ITEMS = 50_000
_WORD = re.compile(r"\w+")


def normal_text(text: str | None) -> str:
    """Lower-case words of a text, joined by single spaces."""
    return " ".join(_WORD.findall((text or "").lower()))


def best_alignment(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and the end of the first such part."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for place, char in enumerate(text, 1):
        match = masks.get(char, 0)
        vertical = match | down
        match |= ((match & up) + up) ^ up
        rise, fall = down | ~(match | up) & full, up & match
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if edits < best:
            best, end = edits, place
    return best, end


class ItemIndex:
    """Finds a set of items (id, text) in texts, each within its own number of edits."""

    def __init__(self, items: list[tuple[int, str | None]]):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for item_id, text in items:
            text = normal_text(text)
            if not text:
                continue
            if len(text) < LEAST_CHARS:
                pieces.setdefault(f" {text} ", []).append((len(self.items), -1))  # the item itself starts after the space
                self.items.append((item_id, text, 0))
                continue
            cuts = len(text) // CHARS_PER_EDIT + 1
            bounds = [len(text) * i // cuts for i in range(cuts + 1)]
            for start, end in zip(bounds, bounds[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, text, cuts - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(item id, edits, end in the normalised text) of each item's first occurrence."""
        if not self.items:
            return
        text = f" {normal_text(text)} "
        found, tried = set(), set()
        for last, (length, uses) in self.automaton.iter(text):
            for item, offset in uses:
                start = last + 1 - length - offset
                item_id, wanted, allowed = self.items[item]
                if item in found or (item, start) in tried:
                    continue
                tried.add((item, start))
                low = max(0, start - allowed)
                edits, end = best_alignment(wanted, text[low:start + len(wanted) + allowed])
                if edits <= allowed:
                    found.add(item)
                    yield item_id, edits, low + end - 1


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The items (item_id, text) in lists of about ``BLOCK_ITEMS``."""
    items = items.select("item_id", "text").distinct()
    count = -(-items.count() // BLOCK_ITEMS)
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield [tuple(row) for row in rows.collect()]


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, end) for every document (doc_id, text) and item (item_id, text) it contains.

    ``end`` is where the item ends in the document's normalised text. Null and
    empty texts contain nothing, and an item without words occurs nowhere.
    Repeated rows give repeated matches.
    """
    schema = "doc_id long, item_id long, edits int, end int"

    def searcher(block: list) -> Callable:
        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(block)
            for frame in frames:
                rows = [(doc_id, *match) for doc_id, text in zip(frame.doc_id, frame.text) for match in index.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "end"])
        return search

    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        found = found.union(docs.select("doc_id", "text").mapInPandas(searcher(block), schema))
    return found


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains none of the items."""
    def checker(block: list) -> Callable:
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(block)
            for batch in batches:
                yield pd.Series([next(index.find(text), None) is None for text in batch], dtype=bool)
        return clean

    for block in item_blocks(items):
        docs = docs.where(F.pandas_udf(checker(block), "boolean")("text"))
    return docs
