import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sparkloom.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def by_hand(turns, conversations=()):
    """All openings of the conversations, counted one by one."""
    talks = {c: [] for c in conversations}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for *_, role, text in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    rows = []
    for top, convs in members.items():
        below = [p for p in members if p[:len(top)] == top]
        ends = sorted(c for c in convs if talks[c] == top)
        rows.append((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs),
                     sum(len(p) == len(top) + 1 for p in below), sum(not any(q[:-1] == p and q for q in below) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, turns, conversations=None):
    rows = spark.createDataFrame([(*turn, 1, "x") for turn in turns], SCHEMA)
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(row) for row in trie.conversation_trie(rows, ids).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [12, 500_000])
def test_equals_counting_openings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(4)
    # Made-up turns; few texts, so that conversations share openings and some are copies.
    turns = [(c * 7, t, pick.choice(["user", "tool"]), pick.choice(["", "é", "hello"])) for c in range(40) for t in range(pick.randint(1, 4))]
    turns += [(c, t, "user", "same") for c in range(500, 540) for t in range(3)]
    turns += [(600, None, None, None), (600, 1, "user", None), (600, 1, "user", None), (None, 1, "user", "no conversation"),
              (601, 1, "user", "long " * 100_000), (602, 2, "b", "x"), (602, 2, "a", "y")]
    turns += [(603, t, "user", "deep") for t in range(300)]
    assert found(spark, turns, [1, 2, 7]) == by_hand(turns, [1, 2, 7])


def test_no_conversations_and_only_empty_ones(spark):
    assert found(spark, []) == []
    assert found(spark, [], [3, 5, 3]) == by_hand([], [3, 5])


def test_closing_parentheses_match_a_stack():
    pick = np.random.default_rng(1)
    for n in (1, 5, 400):
        parens, depth, left = [1], 1, n - 1
        while depth:
            go_down = left and (depth == 1 or pick.random() < 0.55)
            parens.append(1 if go_down else -1)
            depth, left = depth + parens[-1], left - bool(go_down)
        stack, closes = [], {}
        for at, paren in enumerate(parens):
            if paren == 1:
                stack.append(at)
            else:
                closes[stack.pop()] = at
        opens = np.flatnonzero(np.array(parens) == 1)
        assert trie.find_closes(np.cumsum(parens), opens).tolist() == [closes[o] for o in opens.tolist()]
