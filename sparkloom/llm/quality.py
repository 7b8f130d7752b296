"""Quality of whole texts: counted rules, and distance from their language's usual text.

A text is described by two histograms, one of character classes and one of its
language's commonest words. The Jensen-Shannon distance to the nearest
language's histograms, over all its documents, shows texts made of symbols, shouting,
codes or word lists. Short texts have noisy histograms, so a distance counts
only from a least length on, and its limit widens as the text gets shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.learning import common_hashes
from sparkloom.llm.shingles import window_hashes
from sparkloom.session import cut_lineage

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Words of each language that its histogram counts one by one.
COMMON_WORDS = 40
# Largest Jensen-Shannon distances (0 to 1) of a long kept text; what is added for a shorter one,
# over the square root of its length; and the lengths from which the distances count.
MOST_CLASS_DISTANCE, CLASS_NOISE, LEAST_CHARS = 0.16, 2.0, 200
MOST_WORD_DISTANCE, WORD_NOISE, LEAST_COMMON_WORDS = 0.36, 1.0, 50

_SPACES = b" \t\n\x0b\x0c\r"
# Character classes by UTF-8 byte: 0 a-z, 1 A-Z, 2 digits, 3 white space, 4 sentence marks,
# 5 other ASCII, 6 all beyond ASCII.
_CLASSES = 7
_CLASS = np.full(256, 5, dtype=np.uint8)
for _number, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), _SPACES, b".,;:!?'\"()-"]):
    _CLASS[list(_bytes)] = _number
_CLASS[128:] = 6

# Languages that a text is held against: those under which its histograms are least surprising.
LIKELY_LANGUAGES = 3
# Histograms that are laid out in full at once.
_ROWS = 1000

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    repeated = 0
    if len(words) > 3:
        _, window, seen = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        twice = np.pad(seen[window] > 1, 2)
        repeated = int((twice[2:] | twice[1:-1] | twice[:-2]).sum())
    return (len(words), len(text) - sum(map(data.count, _SPACES)), sum(map(data.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, lang, text).

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words, null and
    empty ones included, and those that mostly repeat themselves. ``kept`` is
    false for these and for texts far from the histograms of every language.
    Distances are null where no document has a language.
    """
    common = common_hashes(docs.where("lang IS NOT NULL"), lambda text: window_hashes(_words(text), 1), COMMON_WORDS)
    vocabulary = np.unique(np.concatenate([*common.values(), np.empty(0, dtype=np.uint64)]))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text")
            frame[_MEASURES] = np.array([measure(t) for t in texts], dtype=np.int64).reshape(len(frame), 5)
            frame["histogram"] = [_histogram(t, vocabulary) for t in texts]
            yield frame

    described = cut_lineage(docs.select("doc_id", "lang", "text").mapInPandas(
        describe, "doc_id long, lang string, " + ", ".join(f"{m} long" for m in _MEASURES) + ", histogram binary"))
    references = _references(described, _CLASSES + len(vocabulary) + 1)

    def distances(histograms: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts = [slice(0, _CLASSES), slice(_CLASSES, None)]
        limits = np.array([[MOST_CLASS_DISTANCE], [MOST_WORD_DISTANCE]])
        surprise = np.hstack([-np.log((references[:, part] + 0.5) / (references[:, part] + 0.5).sum(axis=1, keepdims=True))
                              for part in parts]) if len(references) else None
        for batch in histograms:
            apart = np.full((len(batch), 2), np.nan)
            for start in range(0, len(batch) if len(references) else 0, _ROWS):
                rows = _laid_out(batch.iloc[start:start + _ROWS], references.shape[1])
                shares = np.hstack([rows[:, part] / np.maximum(rows[:, part].sum(axis=1, keepdims=True), 1) for part in parts])
                likely = np.argsort(shares @ surprise.T, axis=1, kind="stable")[:, :LIKELY_LANGUAGES]
                found = np.stack([[jensen_shannon(rows[:, part], references[own][:, part]) for part in parts] for own in likely.T])
                # Both distances are from one language: the one whose limits the text comes nearest to keeping.
                best = (found / limits).max(axis=1).argmin(axis=0)
                apart[start:start + _ROWS] = found[best, :, np.arange(len(rows))]
            yield pd.DataFrame(apart, columns=["classes", "words"])

    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    distance = F.pandas_udf(distances, "classes double, words double")
    chars = F.col("word_chars")
    odd = (((F.col("class_distance") > MOST_CLASS_DISTANCE + CLASS_NOISE / F.sqrt(chars)) & (chars >= LEAST_CHARS))
           | ((F.col("word_distance") > MOST_WORD_DISTANCE + WORD_NOISE / F.sqrt(n_words))
              & (n_words >= LEAST_COMMON_WORDS)))
    return (described.withColumn("distance", distance("histogram"))
            .withColumns({"class_distance": F.nanvl("distance.classes", F.lit(None)),
                          "word_distance": F.nanvl("distance.words", F.lit(None)), "base_failed": failed})
            .select("doc_id", *_MEASURES, "base_failed", (~failed & ~F.coalesce(odd, F.lit(False))).alias("kept"),
                    "class_distance", "word_distance"))


def _histogram(text: str | None, vocabulary: np.ndarray) -> bytes:
    """Places and counts of what a text has: character classes, then common words, then all other words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = window_hashes(_words(text), 1)
    at = np.searchsorted(vocabulary, words)
    known = np.append(vocabulary, np.uint64(0))[at] == words
    counts = np.bincount(np.where(known, at, len(vocabulary)), minlength=len(vocabulary) + 1)
    counts = np.r_[np.bincount(_CLASS[data], minlength=_CLASSES), counts]
    places = np.flatnonzero(counts)
    return np.stack([places, counts[places]]).astype(np.uint32).tobytes()


def _laid_out(histograms: pd.Series, size: int) -> np.ndarray:
    """One row of ``size`` counts for each histogram."""
    rows = np.zeros((len(histograms), size))
    for row, histogram in zip(rows, histograms):
        places, counts = np.frombuffer(histogram, dtype=np.uint32).reshape(2, -1)
        row[places] = counts
    return rows


def _references(described: DataFrame, size: int) -> np.ndarray:
    """The summed histogram of all documents of each language, one row per language."""
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, histograms in frame.groupby("lang").histogram:
                total = sum(_laid_out(histograms.iloc[i:i + _ROWS], size).sum(axis=0) for i in range(0, len(histograms), _ROWS))
                yield pd.DataFrame({"lang": lang, "place": np.arange(size), "n": total.astype(np.int64)})

    sums = (described.where("lang IS NOT NULL").select("lang", "histogram")
            .mapInPandas(add_up, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")))
    return sums.toPandas().pivot(index="lang", columns="place", values="n").to_numpy(dtype=float)


def jensen_shannon(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each histogram in the rows of ``a`` from that of ``b``, or from ``b`` if it is one; empty ones are at 0."""
    p = a / np.maximum(a.sum(axis=-1, keepdims=True), 1)
    q = np.broadcast_to(b / np.maximum(b.sum(axis=-1, keepdims=True), 1), p.shape)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1) + np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.where(a.sum(axis=-1) > 0, np.sqrt(np.clip(apart / 2, 0, 1)), 0.0)
