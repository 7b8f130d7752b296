"""Near-duplicate documents by 64-bit SimHash fingerprints and pigeonring filtering.

Two documents are linked when their fingerprints differ in at most
``DISTANCE`` bits. A fingerprint's bits lie on a ring of ``SEGMENTS`` segments.
If two fingerprints are that close, then from some segment on every chain of
consecutive segments stays within its share of the distance: a chain of l
segments differs in at most l * DISTANCE / SEGMENTS bits. For the first few
lengths that share is below one bit, so these segments are equal and serve as
a join key. The longer chains prune what the key lets through before all 64
bits are compared.

Documents with equal fingerprints are one row throughout. A key that very many
fingerprints share isn't compared pair by pair: two fingerprints are within
two bits of each other exactly if some value is within one bit of both, so each
fingerprint is linked to the least one around every such value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.operators.components import connected_components
from sparkloom.operators.joins import lookup
from sparkloom.session import cut_lineage

SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENTS = 7
# Fingerprints under one key that are still compared pair by pair.
CROWD = 256
HASHES_AT_ONCE = 100_000


def fingerprint(text: str | None) -> int:
    """SimHash of a whole text: each bit is the majority among the hashes of its shingles, repeats included.

    Words are runs of characters other than space and 0x09-0x0D, with A-Z as
    a-z. A text of fewer words is one shingle; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    span = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(span))))
    total = len(words) - span + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s, _ in zip(shingles, range(n))), dtype=">u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint).astype("int64")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own
    included. Null and empty texts have fingerprint zero and are linked like any
    other. Rows that repeat a doc_id take part by their own texts; a group in
    which no row has a doc_id has a null component.
    """
    signed = cut_lineage(docs.select("doc_id", F.pandas_udf(_fingerprints, "long")("text").alias("node")))
    nodes = cut_lineage(signed.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")))
    linked = cut_lineage(nodes.join(connected_components(close_pairs(nodes)), "node", "left")
                         .select("node", "least_id", "n", F.coalesce("component", "node").alias("component")))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = lookup(linked, least, "component").select("node", "component_id")
    return lookup(signed, ids, "node", nodes.select("node", "n")).select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def ring_chains(segments: int = SEGMENTS, distance: int = DISTANCE) -> list[list[tuple[int, int]]]:
    """For each first segment, the (bit mask, most differing bits) of its chains of 1, 2, ... segments."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [[(sum(parts[(first + i) % segments] for i in range(length)), length * distance // segments)
             for length in range(1, segments + 1)] for first in range(segments)]


def _masked(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))


def close_pairs(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (node, distinct) within ``DISTANCE`` bits of each other.

    Under a crowded key not every such pair is a row, but a path of rows joins it.
    """
    rings = ring_chains()
    equal = [[mask for mask, most in chains if most == 0][-1] for chains in rings]
    keys = [F.struct(F.lit(first).alias("first"), _masked(F.col("node"), mask).alias("key"))
            for first, mask in enumerate(equal)]
    members = nodes.select("node", F.explode(F.array(*keys)).alias("at")).select("node", "at.first", "at.key")
    sizes = members.groupBy("first", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(members.join(sizes, ["first", "key"]))

    few = members.where(F.col("size") <= CROWD)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for first, chains in enumerate(rings):
        fits = F.col("first") == first
        for mask, most in chains:
            if most:
                fits &= F.bit_count(_masked(differ, mask)) <= most
        within |= fits
    pairs = (few.select("first", "key", F.col("node").alias("a"))
             .join(few.select("first", "key", F.col("node").alias("b")), ["first", "key"])
             .where(F.col("a") < F.col("b")).where(within).select("a", "b"))

    crowd = members.where(F.col("size") > CROWD).select("node").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    around = crowd.select("node", F.explode(F.transform(flips, lambda bit: F.col("node").bitwiseXOR(bit))).alias("middle"))
    hubs = around.groupBy("middle").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    stars = around.join(hubs, "middle").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    return pairs.union(stars).distinct()

