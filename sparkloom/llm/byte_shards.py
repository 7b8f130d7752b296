"""Texts as byte sequences in one shuffled order, stored in shards of equal length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sparkloom.llm.training_order import Permutation, slot_of, with_ordinals

# Rows of a shard that one task sorts and writes; a longer shard takes several files.
FILE_ROWS = 65_536


@F.arrow_udf(ArrayType(IntegerType()))
def utf8_bytes(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text as numbers, taken from the column's buffer at once."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return pa.ListArray.from_arrays((offsets - offsets[0]).astype(np.int32), data.astype(np.int32))


def byte_sequences(docs: DataFrame, folder: str, seed: int, shards: int = 16) -> DataFrame:
    """Store every text of ``docs`` (doc_id, text) in training order under ``folder``, and return what is stored.

    Returns doc_id, slot, shard and tokens. Null texts take no slot; an empty one
    has no tokens. Slots run from 0 without gaps through one shard after the
    other. They depend only on the rows and the seed: rows are numbered by
    doc_id and text before a keyed permutation shuffles the numbers.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").orderBy("doc_id", "text")
    numbered, total = with_ordinals(texts)
    files = max(1, -(-total // (shards * FILE_ROWS)))  # of each shard
    (numbered.withColumn("slot", slot_of(Permutation(total, seed))("_ordinal"))
     .withColumn("part", F.expr(f"int(slot * {shards * files} div {max(total, 1)})"))
     .repartitionById(shards * files, F.col("part"))
     .select("doc_id", "slot", utf8_bytes("text").alias("tokens"), F.expr(f"part div {files}").cast("int").alias("shard"))
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").option("compression", "zstd").parquet(folder))
    stored = docs.sparkSession.read.schema("doc_id long, slot long, tokens array<int>, shard int").parquet(folder)
    return stored.select("doc_id", "slot", "shard", "tokens")
