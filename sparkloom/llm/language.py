"""Language of whole texts by Bloom filters that hold a bitmask of languages.

One filter serves all languages: each of its positions holds one bit per
language. The AND over an n-gram's positions is the set of languages that
contain the n-gram. A text's hits per language, less those that a filter this
full gives by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.learning import common_hashes, sample_of_each
from sparkloom.llm.shingles import mix

UNDETERMINED = "und"
# Labelled documents to learn from and n-grams to keep, both of each language.
SAMPLE_DOCUMENTS = 20_000
GRAMS_PER_LANGUAGE = 5_000
GRAM_CHARS = 4
FILTER_BITS, HASHES = 1 << 18, 3

_KINDS = np.full(0x110000, 2, dtype=np.uint8)  # by code point: 1 letter, 0 other, 2 not looked up yet


def grams(text: str | None) -> np.ndarray:
    """Hashes of a text's n-grams of lower-case letters; all else counts as one kind of gap."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _KINDS[codes]
    if (letter == 2).any():
        for code in np.unique(codes[letter == 2]):
            _KINDS[code] = chr(code).isalpha()
        letter = _KINDS[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    solid = np.r_[True, (letter[1:] | letter[:-1]) > 0]  # drop all but the first of several gaps
    codes, letter = codes[solid], letter[solid]
    if len(codes) < GRAM_CHARS:
        codes, letter = (np.pad(x, (0, GRAM_CHARS - len(x)), constant_values=v) for x, v in ((codes, 32), (letter, 0)))
    n = len(codes) - GRAM_CHARS + 1
    value, letters = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint8)
    for i in range(GRAM_CHARS):
        value = (value << np.uint64(16)) * np.uint64(31) + codes[i:i + n] + (value >> np.uint64(48))
        letters += letter[i:i + n]
    found = mix(value[letters >= GRAM_CHARS - 2])
    return found if len(found) else mix(value[letters > 0])


@dataclass(frozen=True)
class LanguageFilter:
    """Languages by name, and their n-grams: a row of language bits for each filter position."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, hashes: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(hashes)
        held = np.zeros((FILTER_BITS, len(languages)), dtype=np.uint8)
        for i, language in enumerate(languages):
            held[_positions(hashes[language]).ravel(), i] = 1
        return cls(languages, np.packbits(held, axis=1))

    def chance(self) -> np.ndarray:
        """By language, the probability that an n-gram the filter never saw is found."""
        held = np.unpackbits(self.masks, axis=1, count=len(self.languages))
        return held.mean(axis=0) ** HASHES

    def predict(self, found: np.ndarray, chance: np.ndarray) -> tuple[str, float]:
        """Best language and the share of n-grams it explains; the first by name on a tie."""
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        at = _positions(found)
        sets = np.bitwise_and.reduce(self.masks[at], axis=0)
        hits = np.unpackbits(sets, axis=1, count=len(self.languages)).sum(axis=0, dtype=np.int64)
        shares = np.clip((hits / len(found) - chance) / (1 - chance), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _positions(hashes: np.ndarray) -> np.ndarray:
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(FILTER_BITS) for i in range(HASHES)]).astype(np.int64)


def fit_language_filter(labelled: DataFrame) -> LanguageFilter:
    """Learn from (doc_id, text, lang); rows with a null language are left out."""
    sample = sample_of_each(labelled.where("lang IS NOT NULL").select("doc_id", "lang", "text"), "lang", SAMPLE_DOCUMENTS)
    return LanguageFilter.of(common_hashes(sample, grams, GRAMS_PER_LANGUAGE))


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Every row of ``docs`` with lang_pred and lang_score added.

    ``lang_pred`` is one of the model's languages, or ``und`` with score 0
    where the text is null or has no letter, or the model knows no language.
    The score is the share of the text's n-grams that the language explains.
    Columns of those two names are replaced.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chance = model.chance() if model.languages else None
        for batch in texts:
            yield pd.DataFrame([model.predict(grams(t), chance) for t in batch], columns=["lang", "score"])

    guess = F.pandas_udf(predict, "lang string, score double")
    return (docs.withColumn("_guess", guess("text"))
            .withColumns({"lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score")}).drop("_guess"))
