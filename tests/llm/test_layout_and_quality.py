import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkloom.llm import jobs
from sparkloom.llm import training_order as order
from sparkloom.llm.mixing import apportion, mix_plan, mixed_documents, source_targets
from sparkloom.llm.quality import jensen_shannon, judge_quality, measure
from sparkloom.llm.sharding import SlotMap, shard_records
from tests.conftest import data_dir


def test_apportion_gives_blocks_by_highest_quotient():
    weights, most = [5.0, 3.0, 1.0, 0.0, 7.0], [100, 100, 100, 100, 6]
    for blocks in range(0, 60):
        seats = [0] * 5
        for _ in range(blocks):
            open_to = [i for i in range(5) if weights[i] and seats[i] < most[i]]
            best = max(open_to, key=lambda i: (weights[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1
        assert apportion(blocks, weights, most) == seats


def test_targets_stop_at_two_rounds():
    targets = source_targets({"a": 100, "b": 100, None: 100})
    assert targets == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0.0}


def test_mix_takes_what_it_says(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i % 40)), None if i % 7 == 0 else f"s{i % 3}", 0, "x") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, "s1", 0, "x")], "doc_id long, text string, source string, n_chars long, size string")
    plan = {r.doc_id: r for r in mix_plan(docs).collect()}
    assert len(plan) == 401 and all(0 <= r.taken <= 2 * r["size"] for r in plan.values())
    for source in (None, "s0", "s1", "s2"):
        own = [r for r in plan.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    mixed = mixed_documents(docs)
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert mixed.columns == docs.columns and words == Counter({i: r.taken for i, r in plan.items() if r.taken})
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = [(i if i % 50 else None, "é" * (i % 90), "x") for i in range(2000)] + [(5000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_records(docs, 6).collect()
    loads = Counter()
    for r in got:
        loads[r.shard] += r["size"]
        assert r["size"] == 8 + 2 * len(r.text or "")
    assert max(loads.values()) - min(loads.values()) < 400 and len(got) == 2001
    for shard in range(6):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert shard_records(docs.limit(0), 6).count() == 0


def test_shards_come_from_the_stored_map(spark, tmp_path):
    rows = [(i, "word " * (i % 90), i, i, "x") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int, key int, order string")
    got = shard_records(docs, 6, str(tmp_path)).collect()
    stored = SlotMap.load(spark, str(tmp_path), 0)
    assert len(got) == 500 and all(r.shard == stored.shards[r.virtual_slot] and r.first == r.key == r.doc_id for r in got)


def test_slot_map_moves_few_slots_and_is_stored_by_version(spark, tmp_path):
    loads = [10 + i % 7 for i in range(1000)]
    old = SlotMap.balanced(loads, 9)
    new = old.rebalanced(loads, 10)
    moved = sum(load for load, a, b in zip(loads, old.shards, new.shards) if a != b)
    totals = Counter()
    for load, shard in zip(loads, new.shards):
        totals[shard] += load
    assert moved < 1.05 * sum(loads) / 10 and max(totals.values()) - min(totals.values()) < 40
    for version in (old, new):
        version.save(spark, str(tmp_path))
    assert SlotMap.load(spark, str(tmp_path), 0) == old and SlotMap.load(spark, str(tmp_path), 1) == new


def test_permutation_reaches_every_slot_once():
    for size in (0, 1, 2, 5, 1000, 4097):
        got = order.Permutation(size, 3)(np.arange(size))
        assert sorted(got) == list(range(size))
    assert list(order.Permutation(1000, 3)(np.arange(9))) != list(order.Permutation(1000, 4)(np.arange(9)))


def test_shard_files_give_the_texts_back(spark, tmp_path):
    ranks = order.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {i: f"Text number {i} " * (i % 9) for i in range(60)} | {60: None, 61: "ünï\n\0 <|endoftext|>"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ordered = order.in_training_order(order.token_sequences(docs, ranks, 8), 5, 8, 50)
    rows = sorted(ordered.collect(), key=lambda r: r.slot)
    files = order.write_shards(ordered, str(tmp_path / "shards")).orderBy("shard").collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and sum(f.n_sequences for f in files) == len(rows)
    read = list(order.read_from(str(tmp_path / "shards"), 0, 8, 50))
    assert [x.tobytes() for x in read] == [bytes(r.tokens) for r in rows]
    assert [x.tobytes() for x in order.read_from(str(tmp_path / "shards"), 73, 8, 50)] == [bytes(r.tokens) for r in rows[73:]]
    names = {rank: token for token, rank in ranks.items()}
    found = {}
    for row, ids in sorted(zip(rows, read), key=lambda x: (x[0].doc_id, x[0].part)):
        found[row.doc_id] = found.get(row.doc_id, b"") + b"".join(names.get(i, b"") for i in ids[:row.n_tokens].tolist())
    assert {i: text.decode() for i, text in found.items()} == {i: text or "" for i, text in texts.items()}
    assert order.in_training_order(order.token_sequences(docs.limit(0), ranks), 5).count() == 0


def test_training_order_job_stores_what_it_returns(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "scratch_path", lambda spark, label: str(tmp_path / label))
    rows = jobs.document_training_order(spark, data_dir("sf0.001"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = [bytes(r.tokens) for r in rows.orderBy("slot").collect()]
    assert tokens and [x.tobytes() for x in order.read_from(str(tmp_path / "training-order"), 0)] == tokens


def test_measures():
    assert measure("a b c\n\na b c\n \nd# é") == (8, 9, 1, 1, 6)
    assert measure(None) == measure("") == (0, 0, 0, 0, 0) and measure("a b") == (2, 2, 0, 0, 0)


def test_quality(spark):
    rng = random.Random(6)
    words = "the of and to a in is was that it".split() * 8 + [f"{a}{b}on" for a in "bcdfghklm" for b in ("a", "e", "or", "im")]
    clean = [" ".join(rng.choices(words, k=150)) + "." for _ in range(12)]
    rows = [(i, "en", text) for i, text in enumerate(clean)]
    rows += [(50, "en", " ".join(f"{w}$$$%%%" for w in clean[0].split())), (51, None, None), (52, "en", "too short"),
             (53, "en", "same words again " * 40)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert all(got[i].kept for i in range(12)) and not any(got[i].kept for i in (50, 51, 52, 53))
    assert not got[50].base_failed and got[51].base_failed and got[52].base_failed and got[53].base_failed
    nameless = spark.createDataFrame([(1, None, clean[0])], "doc_id long, lang string, text string")
    assert judge_quality(nameless).first().kept and judge_quality(nameless.limit(0)).count() == 0
    assert jensen_shannon(np.array([[1.0, 0]]), np.array([0, 1.0])) == 1


def test_a_rare_language_has_common_words_too(spark):
    # Invented texts: many short ones of one language, three of another, and one of made-up codes.
    rare = " ".join(f"{a} {b}" for a in ("ja", "ei", "se", "on") for b in ("kun", "niin", "mutta", "myös")) + " "
    docs = (spark.range(60_000).selectExpr("id AS doc_id", "'en' AS lang", "'the house and the garden' AS text")
            .union(spark.createDataFrame([(60_000 + i, "fi", rare * 4) for i in range(3)]
                                         + [(70_000, None, " ".join(f"q{i:o}x".translate(str.maketrans("01234567", "bcdfghjk"))
                                                                    for i in range(300)))], "doc_id long, lang string, text string")))
    codes = judge_quality(docs).where("doc_id = 70000").first()
    assert not codes.base_failed and codes.word_distance > 0.9 and not codes.kept


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_pipeline(spark, scale):
    base = data_dir(scale)
    got = corpus_pipeline.run(spark, base)
    assert got.count() > 0 and got.where(F.col("shard").isNull() | F.col("text").isNull()).count() == 0
