import math
import random
import re
from collections import Counter

import pytest

from sparkloom.llm import lexical_search
from sparkloom.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, items, results=20):
    """Score every document for every item."""
    split = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    split = [(doc_id, held, held.total()) for doc_id, held in split if held]
    n_docs, length = len(split), sum(n for *_, n in split)
    df = Counter(term for _, held, _ in split for term in held)
    rows = []
    for item_id, text in items:
        wanted, scored = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc_id, held, n in split:
            m = 75 + 25 * n * n_docs // length
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t, times in wanted.items() if t in held)
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:results], 1)]
    return rows


def found(spark, docs, items, **options):
    return [tuple(row) for row in best_documents(
        spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, term int, score string"),
        spark.createDataFrame([(*row, 2) for row in items], "item_id long, text string, rank int"), **options).collect()]


@pytest.mark.parametrize("block, first", [(2, 1), (64, 1000)])
def test_equals_scoring_every_document(spark, monkeypatch, block, first):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "FIRST_POSTINGS", first)
    pick = random.Random(block)
    words = [f"w{i}" for i in range(200)] + ["Élan", "élan", "x-y", "a1", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(pick.choices(words, weights, k=n))
    docs = [(i, text(pick.randint(1, 80))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(60)]  # ties beyond the number of results
    docs += [(500, None), (501, ""), (502, "-- !"), (503, text(30_000)), (None, text(20))]
    items = [(i, text(25)) for i in range(30)] + [(40, docs[7][1]), (41, None), (42, "..."), (43, "unknown"), (44, "w1 w1 w1 unknown")]
    assert sorted(found(spark, docs, items)) == sorted(by_hand(docs, items))


def test_empty_tables_and_item_batches(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c"), (3, "c d")], [(1, "a"), (2, "b c"), (3, "d")]
    assert found(spark, [], items) == found(spark, docs, []) == []
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    assert sorted(found(spark, docs, items, results=1)) == by_hand(docs, items, results=1)
