import random

import numpy as np
import pytest

import corpus_pipeline
from sparkloom.llm import near_duplicates
from sparkloom.llm.language import fit_language_filter, identify_languages
from sparkloom.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from sparkloom.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, node string, bucket int"


def brute_components(rows):
    """Component of each row by comparing every two sets of five-word shingles."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))}


@pytest.mark.parametrize("block", [4096, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for size in (3, 60, 90, 200):  # copies of one text with more and more changed words
        base = rng.choices(words, k=size)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(size)] = rng.choice(words)
            rows.append((len(rows) * 3 + 5, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, rows[0][1].upper())]
    rng.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text, "a", 1), (7, text, "b", 2), (7, text, "b", 2), (8, "else", "c", 3),
                                  (None, None, "d", 4)], SCHEMA)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(7, text), (8, "else"), (None, None)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_language(spark):
    texts = {"en": "the house and the garden with the old tree", "de": "das haus und der garten mit dem alten baum"}
    rows = [(i, f"{text} {i}", lang, "x") for lang, text in texts.items() for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    model = fit_language_filter(docs)
    odd = spark.createDataFrame([(1, "The Garden and the Tree"), (2, "der alte Baum und das Haus"), (3, None), (4, "12 !"),
                                 (5, ""), (6, "a")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify_languages(odd, model).collect()}
    assert (got[1][0], got[2][0]) == ("en", "de") and got[1][1] > 0.7
    assert got[3] == got[4] == got[5] == ("und", 0.0) and got[6][0] in texts
    nothing = fit_language_filter(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_a_rare_language_is_learned_and_kept(spark):
    # Invented texts: many of one language, three of another.
    docs = (spark.range(60_000).selectExpr("id AS doc_id", "'en' AS lang", "'the house and the garden' AS text")
            .union(spark.createDataFrame([(60_000 + i, "fi", "mutta niin kuin myös hyvää yötä") for i in range(3)],
                                         "doc_id long, lang string, text string")))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.where("lang = 'fi'").count() == 3 and kept.count() == 60_003
    assert fit_language_filter(docs).languages == ["en", "fi"]


def test_texts_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, None, "some text"), (2, None, "ж"), (3, None, "12 !"), (4, None, ""), (5, None, None)],
                                 "doc_id long, lang string, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_toxicity(spark):
    # Invented labels: a text is marked when it has one of two made-up words.
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(300):
        words = rng.choices(plain, k=15)
        if i % 5 == 0:
            words[3] = rng.choice(["grumbo", "snarf"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs)
    tests = spark.createDataFrame([(1, "you grumbo word1"), (2, "word1 word2"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in score_toxicity(tests, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4]) and min(score.values()) >= 0
    for only, limit in ((0, (0, 0.01)), (1, (0.99, 1))):
        same = fit_toxicity(docs.where(docs.toxic == only))
        assert limit[0] <= same.score("anything") <= limit[1]
    assert np.isfinite(fit_toxicity(docs.limit(0)).score(None))
