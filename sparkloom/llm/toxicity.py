"""Toxicity of whole texts by a factorization machine over hashed terms.

The machine adds to each term's own weight a learned weight for every pair of
terms, so that two words count together for more or less than their sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.learning import sample_of_each
from sparkloom.session import cut_lineage

# Documents of each label to learn from.
SAMPLE_DOCUMENTS = 20_000
# Hashed terms that the machine weighs: first those that tell the label alone, where chance hardly
# explains it, then the most frequent others, which may tell it in pairs.
TERMS = 1024
LEAST_CHI_SQUARE = 20.0
BUCKETS = 1 << 24
FACTORS = 4
_WORD = re.compile(r"\w+")


def hashed_terms(text: str | None) -> set[int]:
    """Buckets of the distinct lower-case words of a text."""
    return {crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in set(_WORD.findall((text or "").lower()))}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine; ``places`` maps a term's bucket to its row."""

    places: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability of label 1, from 0 to 1; the bias alone where no known term occurs."""
        at = [self.places[t] for t in hashed_terms(text) & self.places.keys()]
        v = self.factors[at]
        pairs = ((v.sum(axis=0) ** 2) - (v ** 2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def fit_toxicity(labelled: DataFrame, docs: DataFrame | None = None) -> ToxicityModel:
    """Learn from (doc_id, text, toxic), with toxic 0 or 1; null labels are left out.

    With ``docs`` (doc_id, text), ``labelled`` needs no texts: they are looked up there
    for the sampled labels only, and no other text is moved.

    Each label is sampled for itself, so that a rare one is learned from all its
    documents; the model's bias then allows for how frequent it really is. A
    document with two labels counts once for each. Rows of one label only give a
    model that always answers with it.
    """
    known = labelled.where("toxic IN (0, 1)").withColumn("toxic", F.col("toxic").cast("int"))
    if docs is not None:
        known = known.select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    counted = known if docs is None else docs.select("doc_id").join(known, "doc_id")
    totals = counted.groupBy("toxic").agg(F.count("*").alias("n")).collect()  # at most two rows
    everywhere, everywhere_toxic = sum(row.n for row in totals), sum(row.n for row in totals if row.toxic)
    sample = sample_of_each(known, "toxic", SAMPLE_DOCUMENTS, totals={row.toxic: row.n for row in totals})
    if docs is not None:
        sample = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    terms = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(hashed_terms(t))), "array<int>")
    rows = cut_lineage(sample.select("toxic", terms("text").alias("terms")))
    n, n_toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    nothing = np.zeros(0), np.zeros((0, FACTORS))
    if not n or n_toxic in (0, n):
        return ToxicityModel({}, 30.0 if n_toxic else -30.0, *nothing)
    odds = everywhere_toxic / (everywhere - everywhere_toxic)
    places = {term: place for place, term in enumerate(_telling_terms(rows, n, n_toxic / n))}
    if not places:
        return ToxicityModel({}, float(np.log(odds)), *nothing)
    found = rows.select("toxic", F.array_intersect("terms", F.lit(list(places)))).collect()
    examples = labelled.sparkSession.createDataFrame(
        [(float(toxic), Vectors.sparse(len(places), {places[t]: 1.0 for t in terms})) for toxic, terms in found],
        ["label", "features"]).coalesce(1).cache()
    model = FMClassifier(factorSize=FACTORS, maxIter=100, stepSize=0.1, regParam=1e-3, initStd=0.1, seed=5).fit(examples)
    examples.unpersist()
    bias = model.intercept + float(np.log(odds * (n - n_toxic) / n_toxic))
    return ToxicityModel(places, bias, model.linear.toArray(), model.factors.toArray())


def _telling_terms(rows: DataFrame, n: int, share: float) -> list[int]:
    """Up to ``TERMS`` buckets: those whose presence tells about the label (chi-square), then the most frequent others."""
    seen = (rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
            .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")))
    chi_square = F.pow(F.col("toxic") - F.col("seen") * share, 2) / (
        F.col("seen") * (1 - F.col("seen") / (n + 1)) * share * (1 - share))
    telling = F.when(chi_square >= LEAST_CHI_SQUARE, chi_square)
    best = seen.where("seen >= 3").orderBy(telling.desc_nulls_last(), F.desc("seen"), "term").limit(TERMS)
    return [row.term for row in best.collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with column toxicity (0 to 1) added or replaced; null and empty texts get the bias's."""
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score, na_action=None).astype(float)

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))
