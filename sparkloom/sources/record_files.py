"""Files of multi-line records, framed by whole lines and read in parallel splits.

A record runs from a line that is ``{`` alone to the next line that is ``}``
alone, with no further ``{`` line between. Every split frames its own lines. What
may go on in a neighbouring split, which is the text before the first and after
the last whole record, is put together per file afterwards, so the result does
not depend on where files are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.session import cut_lineage
from sparkloom.sources.json_records import parse_readings

# kind: a whole record, other text, or text at a split's edge that is still open.
_PIECES = "file string, start long, place int, kind string, text string"


class Framer:
    """Frames lines one by one; each call may complete pieces (kind, text)."""

    def __init__(self):
        self.lines: list[str] = []
        self.inside = False

    def end(self, kind: str = "other") -> Iterator[tuple[str, str]]:
        """Give up what is open, unless it is blank."""
        if any(line.strip() for line in self.lines):
            yield kind, "\n".join(self.lines)
        self.lines, self.inside = [], False

    def add(self, line: str) -> Iterator[tuple[str, str]]:
        if line == "{":
            yield from self.end()
            self.inside = True
        self.lines.append(line)
        if line == "}" and self.inside:
            yield from self.end("record")


def _frame_splits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of each split, with those before its first and after its last record marked as edges."""
    split, framer, held, whole = None, Framer(), [], False

    def edge(place: int) -> list:
        joined = "\n".join(text for _, text in held)
        held.clear()
        return [(*split, place, "edge", joined)] if joined else []

    def finish() -> list:
        held.extend(framer.end())
        return edge(1 if whole else 0)

    for frame in frames:
        rows = []
        for line, *at in zip(frame.value, frame.file, frame.start):
            if at != split:
                rows += finish() if split else []
                split, whole = at, False
            for kind, text in framer.add(line):
                if kind == "other":
                    held.append((kind, text))
                    continue
                rows += [(*split, 1, *piece) for piece in held] if whole else edge(0)
                held.clear()
                rows.append((*split, 1, kind, text))
                whole = True
        yield pd.DataFrame(rows, columns=["file", "start", "place", "kind", "text"])
    if split:
        yield pd.DataFrame(finish(), columns=["file", "start", "place", "kind", "text"])


def _frame_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Whole records and other text from the open edges of one file's splits."""
    framer, pieces = Framer(), []
    for place, text in edges.sort_values(["start", "place"])[["place", "text"]].itertuples(index=False):
        if place:  # whole records lie between this edge and the one before
            pieces += framer.end()
        for line in text.split("\n"):
            pieces += framer.add(line)
    pieces += framer.end()
    return pd.DataFrame(pieces, columns=["kind", "text"])


def frame_records(spark: SparkSession, path: str) -> DataFrame:
    """(kind, text) of the files under ``path``: kind is ``record`` or, for all other text that isn't blank, ``other``.

    A task holds one record, or one run of other text, at a time.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    pieces = cut_lineage(lines.mapInPandas(_frame_splits, _PIECES))
    joined = pieces.where("kind = 'edge'").groupBy("file").applyInPandas(_frame_edges, "kind string, text string")
    return pieces.where("kind != 'edge'").select("kind", "text").union(joined)


def load_reading_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed readings from files of multi-line JSON objects, and (text) of everything that is none.

    Equal records give equal rows. A broken record costs no other one its row.
    """
    framed = frame_records(spark, path)
    readings, invalid = parse_readings(framed.where("kind = 'record'"), body="text", key="kind")
    return readings.drop("kind"), framed.where("kind = 'other'").select("text").union(invalid.select("text"))
