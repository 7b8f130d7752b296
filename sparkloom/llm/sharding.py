"""Shards of near-equal size from fixed virtual slots.

Records hash into a fixed number of virtual slots. A small versioned map says
which shard holds each slot, so rebalancing moves whole slots and edits only
the map. Sizes are summed per slot, and the map is made from these sums.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkloom.llm.learning import free_names

VIRTUAL_SLOTS = 8192


def virtual_slot(*keys: str, slots: int = VIRTUAL_SLOTS) -> Column:
    """The slot that a record always hashes to, from 0."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """The shard of each virtual slot, and the map's version."""

    shards: list[int]
    version: int = 0

    @classmethod
    def balanced(cls, loads: list[int], n_shards: int) -> SlotMap:
        """Give each slot, largest first, to the shard with the least so far."""
        heap = [(0, 0, shard) for shard in range(n_shards)]
        shards = [0] * len(loads)
        for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
            load, count, shard = heap[0]
            shards[slot] = shard
            heapq.heapreplace(heap, (load + loads[slot], count + 1, shard))
        return cls(shards)

    def rebalanced(self, loads: list[int], n_shards: int) -> SlotMap:
        """The next version for new loads or another number of shards, moving few slots.

        A shard keeps its slots, largest first, as long as they stay within the
        mean load; the others go to the shards with the least.
        """
        mean = sum(loads) / n_shards
        shards, totals, moving = list(self.shards), [0] * n_shards, []
        for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
            shard = shards[slot]
            if shard < n_shards and totals[shard] + loads[slot] <= mean:
                totals[shard] += loads[slot]
            else:
                moving.append(slot)
        heap = [(total, shard) for shard, total in enumerate(totals)]
        heapq.heapify(heap)
        for slot in moving:
            total, shards[slot] = heap[0]
            heapq.heapreplace(heap, (total + loads[slot], shards[slot]))
        return SlotMap(shards, self.version + 1)

    def frame(self, spark: SparkSession) -> DataFrame:
        """(version, virtual_slot, shard), one row per slot."""
        return spark.createDataFrame([(self.version, slot, shard) for slot, shard in enumerate(self.shards)],
                                     "version int, virtual_slot int, shard int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the table of maps at ``path``; a version is written once."""
        self.frame(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int) -> SlotMap:
        """Read one version back."""
        rows = spark.read.parquet(f"{path.rstrip('/')}/version={version}").orderBy("virtual_slot").collect()
        return cls([row.shard for row in rows], version)


def shard_records(docs: DataFrame, n_shards: int, maps: str | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with size, text_crc32, virtual_slot, shard and slot.

    ``size`` is the UTF-8 length of the text plus 8. ``slot`` counts a shard's
    records from 0 without gaps, in the order of virtual slots and ids. A
    null text counts as empty. Rows without an id hash by their text. Other
    columns stay; those with one of the new names are replaced. With ``maps``,
    the slot map is stored in that folder as version 0, and shards are assigned
    as it says there.
    """
    text = F.coalesce("text", F.lit(""))
    key_name, first_name, order_name = free_names(docs, "key", "first", "order")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))
    sized = (docs.withColumns({"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text.cast("binary")),
                               key_name: key}).withColumn("virtual_slot", virtual_slot(key_name)).drop(key_name, "shard", "slot"))
    counts = sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    loads, rows = [0] * VIRTUAL_SLOTS, [0] * VIRTUAL_SLOTS
    for slot, size, n in counts:
        loads[slot], rows[slot] = size, n
    slot_map = SlotMap.balanced(loads, n_shards)
    if maps:
        slot_map.save(docs.sparkSession, maps)
        slot_map = SlotMap.load(docs.sparkSession, maps, slot_map.version)
    first, filled = [], [0] * n_shards
    for slot, shard in enumerate(slot_map.shards):
        first.append(filled[shard])
        filled[shard] += rows[slot]
    places = docs.sparkSession.createDataFrame(
        list(zip(range(VIRTUAL_SLOTS), slot_map.shards, first)), f"virtual_slot int, shard int, {first_name} long")
    order = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (sized.withColumn(order_name, order).join(F.broadcast(places), "virtual_slot")
            .withColumn("slot", F.col(first_name) + F.col(order_name) - 1).drop(first_name, order_name))
