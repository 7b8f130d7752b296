"""Groups of near-duplicate documents, by MinHash bands and odd sketches.

Documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least ``SIMILARITY``; a group is what links connect.
The work runs over *classes*, one for each distinct shingle set, so a text
copied a million times costs one row.

1. Bands of MinHash values put similar classes into common buckets.
2. In each bucket every class is compared with one pivot only, the class that
   shares most buckets with others. This joins a large group of near copies by
   a number of comparisons that is linear in its size.
3. Classes of a bucket that are still in different groups are compared by odd
   sketch, a 256-byte parity bitmap, in blocks of bounded size. First only the
   closest two classes of each two groups are tried, which joins nearly all
   groups that belong together; then whatever two classes may still be linked.
4. Every link is confirmed on the two full shingle sets.

No group, bucket or number of partners is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.learning import free_names
from sparkloom.llm.shingles import (MinHasher, similarity_margin, min_samples, mix, odd_sketch,
                                    shingle_set)
from sparkloom.operators.components import connected_components
from sparkloom.session import cut_lineage

SIMILARITY_PERCENT = 85
# A pair at the similarity limit shares no band with a probability of 4e-7.
BANDS, BAND_ROWS = 20, 4
# Classes compared with each other at once, and rows handed to one comparing call.
BLOCK_ROWS, TASK_ROWS = 4096, 50_000


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id of the document's group and
    ``kept`` marks the row that has it. A null or empty text, or one without
    words, has no shingles and is a group of its own. Rows without a doc_id
    take part by their text; a group of such rows only has a null component
    and keeps them all. Rows that share a doc_id keep their own texts' groups.
    """
    return _grouped(docs).drop("text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that their groups keep; of rows with equal doc_id and text only one."""
    text_hash, kept_hash, kept_id = free_names(docs, "text_hash", "kept_hash", "kept_id")
    kept = _grouped(docs).where("kept").select(F.col("text_hash").alias(kept_hash), F.col("doc_id").alias(kept_id)).distinct()
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    return (hashed.join(kept, (F.col(text_hash) == F.col(kept_hash)) & F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
            .dropDuplicates([text_hash, "doc_id"]).drop(text_hash))


def _grouped(docs: DataFrame) -> DataFrame:
    """The result of ``near_duplicate_groups`` with each row's text_hash."""
    signed = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                         .mapInPandas(_sign, "doc_id long, text_hash long, n_shingles long, node binary,"
                                             " bands array<long>, n_samples int, sketch binary"))
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("at"), F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("n_samples").alias("n_samples"), F.first("sketch").alias("sketch")))
    members = _shared_buckets(classes)
    texts = _texts_of(docs, classes, members)
    sketches = classes.select("node", "n_shingles", "n_samples", "sketch")

    links = _confirmed(_pivot_pairs(members, sketches), texts)
    groups = cut_lineage(members.select("node").distinct().join(connected_components(links), "node", "left")
                         .select("node", F.coalesce("component", "node").alias("component")))
    for closest_only in (True, False):
        more = _confirmed(_pairs_between_groups(members, groups, sketches, closest_only), texts)
        groups = cut_lineage(_merged(groups, more))

    found = (classes.select("node", "least_id").join(groups, "node", "left")
             .select("node", "least_id", F.coalesce("component", "node").alias("top")))
    least = found.groupBy("top").agg(F.min("least_id").alias("component_id"))
    ids = found.join(least, "top").select("node", "component_id")
    columns = ["doc_id", "text_hash", "n_shingles", "component_id"]
    alone = signed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(columns)
    return (signed.where("n_shingles > 0").join(ids, "node").select(columns)
            .union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after links (a, b) between their members."""
    side = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"group_{s}"))
    joined = connected_components(links.join(side("a"), "a").join(side("b"), "b"), "group_a", "group_b")
    return (groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left")
            .select("node", F.coalesce("top", "component").alias("component")))


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace texts by set size, set digest, band keys and odd sketch."""
    hasher = MinHasher(BANDS * BAND_ROWS)
    salt = np.arange(1, BANDS + 1, dtype=np.uint64)
    for frame in frames:
        rows = []
        for text in frame.pop("text"):
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, None, None, 0, None))
                continue
            digest = np.array([mix(shingles).sum(), mix(~shingles).sum()], dtype=np.uint64)
            keys = salt
            for value in hasher(shingles).reshape(BANDS, BAND_ROWS).T:
                keys = mix(keys ^ value) + salt
            samples = min_samples(shingles)
            rows.append((len(shingles), digest.tobytes(), keys.view(np.int64), len(samples),
                         odd_sketch(samples).tobytes()))
        columns = ["n_shingles", "node", "bands", "n_samples", "sketch"]
        yield pd.concat([frame, pd.DataFrame(rows, columns=columns, index=frame.index)], axis=1)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, node, size) for the buckets that hold several classes."""
    members = classes.select(F.explode("bands").alias("bucket"), "node")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(members.join(sizes, "bucket"))


def _texts_of(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """(node, text): one document's text for each class that shares a bucket."""
    wanted = (classes.join(members.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("at.doc_id").alias("doc_id"), F.col("at.text_hash").alias("text_hash")))
    rows = docs.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL")
    found = rows.join(wanted, (F.xxhash64("text") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id")))
    return cut_lineage(found.groupBy("node").agg(F.first("text").alias("text")))


def _pivot_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of a class and its bucket's pivot whose sketches allow a link."""
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = (members.join(central, "node").groupBy("bucket")
              .agg(F.max(F.struct("weight", "node")).alias("pivot")))
    pairs = (members.join(pivots, "bucket").where("node != pivot.node")
             .select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct())
    side = lambda s: sketches.select(*(F.col(c).alias(s if c == "node" else f"{c}_{s}") for c in sketches.columns))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .mapInPandas(_allowed, "a binary, b binary"))


def _words(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint64).reshape(len(sketches), -1)


def _allowed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        if len(f):
            flipped = np.bitwise_count(_words(f.sketch_a) ^ _words(f.sketch_b)).sum(axis=1, dtype=np.int64)
            margin = similarity_margin(f.n_shingles_a.to_numpy(), f.n_samples_a.to_numpy(), f.n_shingles_b.to_numpy(),
                                       f.n_samples_b.to_numpy(), flipped, SIMILARITY_PERCENT / 100)
            yield f.loc[margin >= 0, ["a", "b"]]


def _pairs_between_groups(members: DataFrame, groups: DataFrame, sketches: DataFrame, closest_only: bool) -> DataFrame:
    """Pairs of classes in one bucket but different groups whose sketches allow a link.

    With ``closest_only``, a block gives one pair for each two groups.
    A bucket's largest group is never compared with itself. The rest is
    dealt into chunks of ``BLOCK_ROWS`` classes, compared chunk by chunk, so
    that a very large bucket spreads over many tasks.
    """
    rows = members.join(groups, "node").select("bucket", "node", F.col("component").alias("label"))
    parts = rows.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    split = (parts.groupBy("bucket").agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("main"))
             .where("size > main.n")
             .select("bucket", F.col("main.label").alias("main"), "size",
                     F.ceil((F.col("size") - F.col("main.n")) / BLOCK_ROWS).cast("int").alias("others"),
                     F.ceil(F.col("main.n") / BLOCK_ROWS).cast("int").alias("mains")))
    split = cut_lineage(split)
    total = split.agg(F.sum(F.col("size") * F.col("others"))).first()[0] or 0
    spot = F.xxhash64("node")
    dealt = (rows.join(split, "bucket").withColumn(
        "chunk", F.when(F.col("label") == F.col("main"), F.col("others") + F.pmod(spot, "mains"))
        .otherwise(F.pmod(spot, "others")).cast("int"))
        .withColumn("other", F.explode(F.when(F.col("chunk") < F.col("others"),
                                              F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1))
                                       .otherwise(F.sequence(F.lit(0), F.col("others") - 1))))
        .select("bucket", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"),
                "chunk", "node", "label"))
    tasks = max(1, -(-total // TASK_ROWS))
    return (dealt.join(sketches, "node")
            .withColumn("task", F.pmod(F.xxhash64("bucket", "x", "y"), F.lit(tasks)))
            .groupBy("task").applyInPandas(lambda f: _compare_blocks(f, closest_only), "a binary, b binary").distinct())


def _compare_blocks(frame: pd.DataFrame, closest_only: bool) -> pd.DataFrame:
    """Compare the two chunks of each (bucket, x, y) by odd sketch."""
    frame = frame.sort_values(["bucket", "x", "y", "chunk"], ignore_index=True)
    label = pd.factorize(frame.label)[0]
    words, nodes = _words(frame.sketch), frame.node.to_numpy()
    size, samples = frame.n_shingles.to_numpy(), frame.n_samples.to_numpy()
    x, y, chunk = (frame[c].to_numpy() for c in ("x", "y", "chunk"))
    keys = frame[["bucket", "x", "y"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    found = []
    for start, end in zip(starts, np.r_[starts[1:], len(frame)]):
        same = x[start] == y[start]
        middle = end if same else start + np.searchsorted(chunk[start:end], y[start])
        right = np.arange(start if same else middle, end)
        step = max(1, 200_000 // max(1, len(right)))
        for low in range(start, middle, step):
            left = np.arange(low, min(low + step, middle))
            i, j = np.nonzero(label[left][:, None] != label[right])
            i, j = left[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            flipped = np.bitwise_count(words[i] ^ words[j]).sum(axis=1, dtype=np.int64)
            margin = similarity_margin(size[i], samples[i], size[j], samples[j], flipped, SIMILARITY_PERCENT / 100)
            fits = margin >= 0
            found.append((i[fits], j[fits], margin[fits]))
    i, j, margin = (np.concatenate(column) for column in zip((np.empty(0, int),) * 3, *found))
    i, j = np.where(nodes[i] > nodes[j], j, i), np.where(nodes[i] > nodes[j], i, j)
    pairs = pd.DataFrame({"a": nodes[i], "b": nodes[j], "margin": margin, "low": np.minimum(label[i], label[j]),
                          "high": np.maximum(label[i], label[j])})
    if closest_only:
        pairs = pairs.sort_values(["margin", "a", "b"], ascending=False).drop_duplicates(["low", "high"])
    return pairs[["a", "b"]].drop_duplicates()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    text = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    return cut_lineage(pairs.join(text("a"), "a").join(text("b"), "b")
                       .mapInPandas(_similar, "a binary, b binary"))


def _similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, shingles = None, None
    for frame in frames:
        fits = []
        for a, b, text_a, text_b in zip(frame.a, frame.b, frame.text_a, frame.text_b):
            if b != node:  # pairs of one pivot mostly follow each other
                node, shingles = b, shingle_set(text_b)
            other = shingle_set(text_a)
            both = len(np.intersect1d(other, shingles, assume_unique=True))
            fits.append(100 * both >= SIMILARITY_PERCENT * (len(other) + len(shingles) - both))
        yield frame.loc[np.array(fits, dtype=bool), ["a", "b"]]
