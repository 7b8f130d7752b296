import random

import pytest
import xxhash

from sparkloom.llm import fingerprints


def by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(rows):
    """Least id reachable over all pairs of (id, fingerprint) within two bits."""
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2:
                parent[top(i)] = top(j)
    least = {}
    for i, (row_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), row_id), row_id)
    return {row_id: least[top(i)] for i, (row_id, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One two"), (6, "one TWO"), (7, "É é x"), (8, "é É x"), (9, "b c " * 150_000)]
    for group in range(12):
        text = pick.choices(words, k=400)
        for _ in range(12):
            rows.append((len(rows) + 100 - group, " ".join(text)))
            text[pick.randrange(400)] = pick.choice(words)
    return rows


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, node string, size int")
    got = {r.doc_id: r for r in fingerprints.fingerprint_groups(docs).collect()}
    marks = [(i, by_hand(t)) for i, t in texts]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{m:016x}" for i, m in marks}
    expected = groups_of(marks)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert 12 < len(set(expected.values())) < len(texts) - 12


@pytest.mark.parametrize("crowd", [1, 256])
def test_links_join_exactly_what_is_close(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    pick = random.Random(crowd)
    values = set()
    for _ in range(25):
        value = pick.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= 1 << pick.randrange(64) | 1 << pick.randrange(64) | (1 << pick.randrange(64)) * pick.randrange(2)
    signed = {v - (v >> 63 << 64): v for v in values}
    links = fingerprints.close_pairs(spark.createDataFrame([(v,) for v in signed], "node long")).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 2 for a, b in links)
    rows = sorted((v, v) for v in values)
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        low, high = sorted((top(signed[a]), top(signed[b])))
        parent[high] = low
    assert {v: top(v) for v in values} == groups_of(rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.fingerprint_groups(empty).collect() == []


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "z y x w v")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect() if r.component_id or r.doc_id)
    assert got == [(0, 7), (7, 7), (7, 7)]
