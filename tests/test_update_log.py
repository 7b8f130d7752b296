"""An update log applied at once against the same updates one by one in plain Python."""

import json
import random

from sparkloom.operators.update_log import apply_log

DOCS = "seq long, title string, born int, tags array<string>, name struct<first:string,last:string>"
LOG = "seq long, step long, op string, field string, value string"


def one_by_one(docs, log):
    stored = {d[0]: dict(zip(["seq", "title", "born", "tags", "name"], d)) for d in docs}
    for seq, _, op, field, value in sorted(set(log), key=lambda u: u[1]):
        doc = stored.get(seq)
        if doc is None:
            continue
        if op in ("set", "unset"):
            doc[field] = json.loads(value) if op == "set" else None
        elif op == "add" and value not in (doc[field] or []):
            doc[field] = (doc[field] or []) + [value]
        elif op == "add":
            pass
        elif doc[field] is not None:
            doc[field] = [e for e in doc[field] if e != value]
    return {seq: (d["title"], d["born"], d["tags"], d["name"]) for seq, d in stored.items()}


def rows(df):
    return {r.seq: (r.title, r.born, r.tags, r.name and r.name.asDict()) for r in df.collect()}


def test_mixed_updates_equal_one_by_one(spark):
    rng = random.Random(1)
    docs = [(n, "x", n, rng.choice([None, [], ["a", "b", "a", None], ["c"]]), {"first": "f", "last": None}) for n in range(40)]
    log = []
    for step in range(1200):
        seq = 0 if step % 3 == 0 else rng.randrange(45)  # one document has a third of all updates
        kind = rng.random()
        if kind < 0.8:
            log.append((seq, step, rng.choice(["add", "pull"]), "tags", rng.choice("abcdefg")))
        else:
            field, value = rng.choice([("tags", ["b", "z"]), ("born", step), ("title", 'a "q"'), ("name", {"first": "n", "last": "m"})])
            log.append((seq, step, *rng.choice([("set", field, json.dumps(value)), ("unset", field, None)])))
    log += log[:50]  # repeated deliveries
    rng.shuffle(log)
    got = apply_log(spark.createDataFrame(docs, DOCS), spark.createDataFrame(log, LOG))
    assert rows(got) == one_by_one(docs, log)


def test_empty_and_unusable_updates_change_nothing(spark):
    docs = spark.createDataFrame([(1, "x", None, ["a"], None)], DOCS)
    log = [(None, 1, "unset", "title", None), (1, None, "unset", "title", None), (1, 2, "pull", "tags", None), (1, 3, "unset", "other", None)]
    assert rows(apply_log(docs, spark.createDataFrame(log, LOG))) == rows(docs)
    assert rows(apply_log(docs, spark.createDataFrame([], LOG))) == rows(docs)
