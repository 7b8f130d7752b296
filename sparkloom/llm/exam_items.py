"""Test items inside texts as runs of whole words, with the fewest edits that lead there.

An item that may have k edits is cut into k + 1 pieces, of which one stays intact.
One automaton finds the pieces of all items in a text. Around each piece, the item
is compared with the runs of words that begin near where the item would begin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame

from sparkloom.llm.decontamination import item_blocks

_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def plain_words(text: str | None) -> str:
    """Lower-case runs of letters, combining marks and digits, joined by single spaces."""
    return " ".join(_WORD.findall((text or "").lower()))


def fewest_edits(masks: dict[str, int], length: int, text: str, start: int, most: int) -> int:
    """Fewest edits, up to ``most``, from an item to the words of ``text`` from ``start`` to some word's end; else ``most`` + 1.

    ``masks`` has a bit for each place of a character in the item. All rows of a
    column of the edit table are worked out at once from these bits.
    """
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, edits, best = full, 0, length, most + 1
    for place in range(start, min(start + length + most, len(text) - 1)):
        match = masks.get(text[place], 0)
        vertical = match | down
        match |= ((match & up) + up) ^ up
        rise, fall = down | ~(match | up) & full, up & match
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full  # the run begins at ``start``, so skipping its characters costs
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if edits < best and text[place + 1] == " ":
            best = edits
    return best


class WholeWordIndex:
    """Finds items (id, text) in texts; one edit is allowed for every ``per`` characters of an item."""

    def __init__(self, items: list[tuple[int, str | None]], per: int):
        self.items, pieces = [], {}
        for item_id, text in items:
            text = plain_words(text)
            if not text:
                continue
            cuts = len(text) // per + 1
            bounds = [len(text) * i // cuts for i in range(cuts + 1)]
            for start, end in zip(bounds, bounds[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            self.items.append((item_id, masks, len(text), cuts - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int]]:
        """(item id, fewest edits) of each item in the text."""
        text = f" {plain_words(text)} "
        if not self.items or not text.strip():
            return
        best: dict[int, int] = {}
        tried = set()
        for last, (size, uses) in self.automaton.iter(text):
            for item, offset in uses:
                _, masks, length, allowed = self.items[item]
                begin = last + 1 - size - offset
                space = text.find(" ", max(0, begin - allowed - 1), max(0, begin + allowed))
                while space >= 0 and best.get(item) != 0:
                    if (item, space) not in tried:
                        tried.add((item, space))
                        edits = fewest_edits(masks, length, text, space + 1, allowed)
                        if edits <= min(allowed, best.get(item, allowed)):
                            best[item] = edits
                    space = text.find(" ", space + 1, max(0, begin + allowed))
        for item, edits in best.items():
            yield self.items[item][0], edits


def whole_word_matches(texts: DataFrame, items: DataFrame, per: int = 20) -> DataFrame:
    """(text_id, item_id, edits) for every text (text_id, text) and item (item_id, text) that it contains.

    Texts and items are compared as lower-case words, so punctuation and white
    space don't matter. An item may differ from some run of whole words by one
    character for every ``per`` characters it has. Null texts, and texts or
    items without a word, match nothing.
    """
    schema = "text_id long, item_id long, edits int"

    def searcher(block: list) -> Callable:
        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = WholeWordIndex(block, per)
            for frame in frames:
                rows = [(text_id, *match) for text_id, text in zip(frame.text_id, frame.text) for match in index.find(text)]
                yield pd.DataFrame(rows, columns=["text_id", "item_id", "edits"])
        return search

    found = texts.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        found = found.union(texts.select("text_id", "text").mapInPandas(searcher(block), schema))
    return found
