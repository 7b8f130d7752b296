"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

Conversations are sorted by their turns and dealt into shards of neighbouring
ones. Each shard's trie is written as balanced parentheses, one pair per node in
depth-first order. The excess (open less closed ones) with its minimum per block
finds where a node closes, which delimits its subtree; all counts of a subtree
are then differences of cumulative arrays. Only nodes on the first and the last
path of a shard, its spine, can go on in another shard. They are merged by the
digest of their turns; there are two paths per shard, however large the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.joins import broadcast_if_bounded
from sparkloom.session import cut_lineage

# Turns and conversations in one shard, about; one shard is encoded in one task.
SHARD_TURNS = 500_000
BLOCK = 64
DIGEST_BYTES = 16
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
          " saved_tokens long, ends_sha256 string")
_SPINE = "key binary, parent_key binary, n_chars long, ends binary, first_end long"


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is a sequence of first turns, compared by role and text; the root,
    depth 0, has none. Columns: conv_id (the smallest that starts so), depth,
    parent_conv_id (that of the opening one turn shorter; null at the root),
    n_convs, n_children, n_leaves (openings below or at it that none continues),
    saved_tokens (characters of last turns that sharing saves, over all openings
    below or at it) and ends_sha256 (SHA-256 of the ids of the conversations that
    end there, ascending and joined by commas).

    Turns count in order of turn, null first, then of role and text. A null role
    or text is an empty one. Rows without a conv_id belong to no conversation.
    ``conversations`` (conv_id) adds those that may have no turns. Without any
    conversation there is no row. One conversation's turns meet in one task, at
    24 bytes each.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("n_chars"))
        .alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None)))
    ordered = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = cut_lineage(ordered.select(
        "conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.n_chars").alias("n_chars")))
    size = paths.agg(F.sum(F.size("n_chars") + 1)).first()[0] or 0
    nodes = cut_lineage(paths.repartitionByRange(size // SHARD_TURNS + 1, "path", "conv_id")
                        .sortWithinPartitions("path", "conv_id").mapInPandas(_encode, f"{_NODES}, {_SPINE}"))

    inner = nodes.where("key IS NULL")
    merged = (nodes.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "first_end")
              .mapInPandas(_merge, f"{_NODES}, {_SPINE}").drop("ends", "first_end"))
    spine = cut_lineage(merged.groupBy().applyInPandas(_finish_spine, f"{_NODES}, key binary"))
    columns = spine.drop("key").columns
    above = broadcast_if_bounded(spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top")))
    return (inner.where("parent_key IS NOT NULL").join(above, "parent_key")
            .withColumn("parent_conv_id", F.col("top")).select(columns)
            .union(inner.where("parent_key IS NULL").select(columns)).union(spine.select(columns)))


def find_closes(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each open parenthesis closes: the next position with one less excess.

    A block is skipped when its least excess stays above the one looked for.
    """
    filled = np.pad(excess, (0, -len(excess) % BLOCK), constant_values=np.iinfo(excess.dtype).max)
    least = filled.reshape(-1, BLOCK).min(axis=1)
    closes, wanted, pending = opens + 1, excess[opens] - 1, np.arange(len(opens))
    while len(pending):
        at, target = closes[pending], wanted[pending]
        skip = (at % BLOCK == 0) & (least[at // BLOCK] > target)
        going = skip | (filled[at] != target)
        pending = pending[going]
        closes[pending] += np.where(skip[going], BLOCK, 1)
    return closes


def _sha256(ids: np.ndarray) -> str:
    return hashlib.sha256(_joined(ids)).hexdigest()


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shared_turns(paths: list[np.ndarray]) -> np.ndarray:
    """For each path, how many first turns it shares with the one before it."""
    shared = [0]
    for one, other in zip(paths, paths[1:]):
        n = min(len(one), len(other))
        apart = np.flatnonzero((one[:n] != other[:n]).any(axis=1))
        shared.append(apart[0] if len(apart) else n)
    return np.array(shared)


def _encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of one shard. Those on its spine keep what they have apart from other spine nodes."""
    shard = pd.concat([pd.DataFrame({"conv_id": [], "path": [], "n_chars": []}), *(f for f in frames if len(f))])
    if shard.empty:
        return
    ids = shard.conv_id.to_numpy(dtype=np.int64)
    paths = [np.frombuffer(path, dtype=np.uint64).reshape(-1, 2) for path in shard.path]
    length = np.fromiter(map(len, paths), dtype=np.int64, count=len(paths))
    shared = _shared_turns(paths)

    # Nodes in depth-first order: the root, then what each row adds to the row before it.
    added = length - shared
    row = np.repeat(np.arange(len(ids)), added)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(added) - added, added) + shared[row] + 1
    chars = np.concatenate([np.zeros(1, dtype=np.int64), *shard.n_chars])[(np.cumsum(length) - length)[row] + depth]
    row, depth, chars = (np.r_[0, column].astype(np.int64) for column in (row, depth, chars))
    last = np.cumsum(added)  # the node at which each row ends

    closed = np.r_[0, length[:-1] - shared[1:]]
    parens = np.r_[1, np.repeat(np.tile([-1, 1], len(ids)), np.c_[closed, added].ravel()), np.full(length[-1] + 1, -1)]
    opens = np.flatnonzero(parens == 1)
    node = np.arange(len(opens))
    end = node + (find_closes(np.cumsum(parens), opens) - opens + 1) // 2  # one past the subtree's last node

    def below(value: np.ndarray) -> np.ndarray:
        """Sum of a value over each node's subtree."""
        total = np.r_[0, np.cumsum(value)]
        return total[end] - total[node]

    n_convs = np.searchsorted(last, end) - row
    spine = (row == 0) | (row + n_convs == len(ids))
    places = np.sort(depth * len(node) + node)
    parent = places[np.searchsorted(places, (depth - 1) * len(node) + node) - 1] % len(node)
    leaf = parens[opens + 1] == -1
    ends = np.searchsorted(last, node), np.searchsorted(last, node, side="right")
    spans = np.c_[row, row + n_convs].ravel()
    out = pd.DataFrame({
        "conv_id": np.minimum.reduceat(np.r_[ids, np.iinfo(np.int64).max], spans)[::2], "depth": depth,
        "n_convs": n_convs, "n_children": np.bincount(parent[~spine], minlength=len(node)),
        "n_leaves": below(leaf & ~spine), "saved_tokens": below(np.where(spine, 0, (n_convs - 1) * chars)), "n_chars": chars})
    out["parent_conv_id"] = out.conv_id[parent].where(~spine & ~spine[parent]).astype("Int64").array
    out["ends_sha256"] = [None if s else _sha256(ids[a:b]) for s, a, b in zip(spine, *ends)]
    out["ends"] = [_joined(ids[a:b]) if s else None for s, a, b in zip(spine, *ends)]
    out["first_end"] = pd.array(np.r_[ids, 0][ends[0]], dtype="Int64")

    keys: dict[int, bytes] = {}
    for path, member in ((paths[0], 0), (paths[-1], len(ids) - 1)):
        digest = hashlib.md5()
        on_path = node[(row <= member) & (row + n_convs > member)]
        for n, turn in zip(on_path.tolist(), [b"", *path]):
            digest.update(bytes(turn))
            keys[n] = digest.digest()
    out["key"] = [keys.get(n) for n in node.tolist()]
    out["parent_key"] = [keys.get(p) if n else None for n, p in enumerate(parent.tolist())]
    yield out[[column.split()[0] for column in f"{_NODES}, {_SPINE}".split(", ")]]


def _merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per spine node from its sorted rows of all shards, read as a stream."""
    node, digest = None, None
    for frame in frames:
        done = []
        for part in frame.to_dict("records"):
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest = part | {"ends": None}, hashlib.sha256(part["ends"])
                any_ends = bool(part["ends"])
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[count] += part[count]
            if part["ends"]:
                digest.update(b"," * any_ends + part["ends"])
                any_ends = True
        yield pd.DataFrame(done, columns=frame.columns)
    if node is not None:
        yield pd.DataFrame([node | {"ends_sha256": digest.hexdigest()}], columns=list(node))


def _finish_spine(spine: pd.DataFrame) -> pd.DataFrame:
    """Add to each spine node what the spine nodes below it hold."""
    spine = spine.sort_values("depth", ignore_index=True)
    parent = pd.Index(spine.key).get_indexer(spine.parent_key)
    inner = parent >= 0
    spine["n_children"] += np.bincount(parent[inner], minlength=len(spine))
    own = np.c_[spine.n_children == 0, (spine.n_convs - 1) * spine.n_chars].astype(np.int64)
    levels = np.flatnonzero(np.diff(spine.depth, prepend=-1, append=-1))
    for start, stop in reversed(list(zip(levels, levels[1:]))):
        if start:
            np.add.at(own, parent[start:stop], own[start:stop])
    spine["n_leaves"] += own[:, 0]
    spine["saved_tokens"] += own[:, 1]
    spine["parent_conv_id"] = pd.array(np.where(inner, spine.conv_id.to_numpy()[parent], 0), dtype="Int64")
    spine.loc[~inner, "parent_conv_id"] = pd.NA
    return spine[[column.split()[0] for column in f"{_NODES}, key binary".split(", ")]]
