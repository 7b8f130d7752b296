import os
import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from sparkloom.llm.byte_shards import byte_sequences, utf8_bytes
from sparkloom.llm.exam_items import WholeWordIndex, plain_words, whole_word_matches
from sparkloom.llm.training_order import Permutation


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        new = [i]
        for j, d in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row[-1]


def slow_matches(item, text, per):
    item, words = plain_words(item), plain_words(text).split()
    runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
    edits = min((slow_distance(item, run) for run in runs), default=99) if item else 99
    return [(1, edits)] if edits <= len(item) // per else []


def test_matches_equal_all_runs_of_words():
    rng = random.Random(2)
    hits = 0
    for _ in range(400):
        item = "".join(rng.choices("aab ", k=rng.randint(1, 14)))
        near = [rng.choice("ab ") if rng.random() < 0.15 else c for c in item]
        text = "".join(rng.choices("ab ", k=rng.randint(0, 8))) + rng.choice(["", " "]) + "".join(near) + rng.choice(["", " b", "a"])
        per = rng.choice([3, 5, 20])
        want = slow_matches(item, text, per)
        hits += bool(want)
        assert list(WholeWordIndex([(1, item)], per).find(text)) == want, (item, text, per)
    assert 50 < hits < 380


def test_exam_tables(spark):
    items = spark.createDataFrame([(1, "The Red-Fox, again!"), (2, "the red fox again"), (3, None), (4, "?!"), (5, "Café 9")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "See: THE red\nfox -- again.", 0), (2, "the red foxes again", 0), (3, None, 0), (4, "", 0),
                                   (5, "café_9", 0), (6, "cafe 9", 0), (7, "word " * 50_000 + "the red fox again", 0)], "text_id long, text string, edits int")
    assert sorted(map(tuple, whole_word_matches(texts, items).collect())) == [(1, 1, 0), (1, 2, 0), (5, 5, 0), (7, 1, 0), (7, 2, 0)]
    assert whole_word_matches(texts, items.limit(0)).count() == whole_word_matches(texts.limit(0), items).count() == 0


@pytest.mark.parametrize("count, shards", [(0, 3), (1, 3), (50, 7)])
def test_bytes_in_order(spark, count, shards):
    texts = [None, "", "é\n", "x" * 100_000]
    rows = [(i, texts[i] if i < 4 and count > 1 else f"text {i}", i) for i in range(count)]
    folder = tempfile.mkdtemp()

    def stored(name, rows, parts, seed=1):
        docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(parts)
        return sorted(byte_sequences(docs, os.path.join(folder, name), seed, shards).collect(), key=lambda r: r.slot)

    got = stored("a", rows, 3)
    kept = [row for row in rows if row[1] is not None]
    assert [r.slot for r in got] == list(range(len(kept)))
    assert {r.doc_id: bytes(r.tokens).decode() for r in got} == {row[0]: row[1] for row in kept}
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes = [sum(r.shard == shard for r in got) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert stored("b", rows[::-1], 5) == got
    if count > 1:
        assert [r.doc_id for r in stored("c", rows, 3, seed=2)] != [r.doc_id for r in got]


def plain_mix(x):
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
    return x ^ x >> 31


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_one_number_at_a_time(size):
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    slots = []
    for value in range(size):
        while True:
            left, right = value >> half, value % 2**half
            for turn in range(1, 7):
                left, right = right, left ^ plain_mix(right ^ plain_mix(turn + 9 * 7)) % 2**half
            value = left << half | right
            if value < size:
                break
        slots.append(value)
    assert Permutation(size, 9)(np.arange(size)).tolist() == slots and sorted(slots) == list(range(size))


def test_bytes_of_a_slice_of_texts():
    texts = pa.array(["left out", "aé", "", "z"]).slice(1)
    assert utf8_bytes.func(texts).to_pylist() == [[97, 195, 169], [], [122]]
