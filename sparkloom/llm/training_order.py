"""Token sequences in a fixed random training order, laid out for sequential reads.

Texts become sequences of token ids. Every sequence has an ordinal, and a keyed
Feistel permutation turns it into the sequence's place in the training order,
its slot. Sequences go to shards by slot range and take equal numbers of bytes
there, so a reader that stopped at some slot seeks to it and goes on.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.fs
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.shingles import mix
from sparkloom.session import cut_lineage, scratch_path

SEQUENCE_TOKENS = 512
# Shard files are written in so many turns; only one turn's tokens are in a shuffle at a time.
TURNS = 4
SHARD_SEQUENCES = 65_536
# How byte-pair encodings of this kind split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Ids below 65,536 take two bytes, little-endian.
TOKEN_TYPE = np.dtype("<u2")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by bytes, from lines of base64 token and id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if max(ranks.values()) >= np.iinfo(TOKEN_TYPE).max:
        raise ValueError(f"{path} has more token ids than two bytes can hold")
    return ranks


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 .. size-1 by a Feistel network.

    The network permutes the next even power of two; a value that lands at
    ``size`` or above walks on until it is back inside.
    """

    size: int
    key: int
    rounds: int = 6

    def __call__(self, ordinals: np.ndarray) -> np.ndarray:
        half = np.uint64(max(1, (max(1, self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half) - np.uint64(1)
        keys = mix(np.arange(1, self.rounds + 1, dtype=np.uint64) + np.uint64(self.key) * np.uint64(self.rounds + 1))
        out = ordinals.astype(np.uint64)
        walking = np.arange(len(out))
        while len(walking):
            left, right = out[walking] >> half, out[walking] & mask
            for key in keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
            out[walking] = left << half | right
            walking = walking[out[walking] >= self.size]
        return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, part, n_tokens, tokens): each text (doc_id, text) as sequences of up to ``length`` tokens.

    A text ends with one more token, the first unused id. So a null or empty
    text is one sequence with only that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = shared.value
        encoding = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        end = [max(ranks.values()) + 1]
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids = np.array(encoding.encode_ordinary(text or "") + end, dtype=TOKEN_TYPE)
                rows += [(doc_id, part, len(ids[at:at + length]), ids[at:at + length].tobytes())
                         for part, at in enumerate(range(0, len(ids), length))]
            yield pd.DataFrame(rows, columns=["doc_id", "part", "n_tokens", "tokens"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, part int, n_tokens int, tokens binary")


def with_ordinals(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with ``_ordinal``, their place from 0 on in the order of partitions, and how many they are."""
    # Stored with its number, a row keeps its place whatever is read again later.
    path = scratch_path(rows.sparkSession, "sequences")
    rows.withColumn("_id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    numbered = rows.sparkSession.read.parquet(path)
    partition = F.shiftright("_id", 33)
    counts = dict(numbered.groupBy(partition.alias("p")).count().collect())
    total, first = 0, []
    for p in sorted(counts):
        first.append((p, total))
        total += counts[p]
    starts = F.broadcast(numbered.sparkSession.createDataFrame(first, "_partition long, _first long"))
    return (numbered.join(starts, partition == F.col("_partition"))
            .withColumn("_ordinal", F.col("_first") + F.col("_id").bitwiseAND((1 << 33) - 1))
            .drop("_id", "_partition", "_first")), total


def slot_of(permutation: Permutation) -> Callable[[str], Column]:
    """A column function from ordinals to slots."""
    return F.pandas_udf(lambda at: pd.Series(permutation(at.to_numpy())), "long")


def in_training_order(sequences: DataFrame, key: int, length: int = SEQUENCE_TOKENS,
                      shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences with ``slot`` and ``shard``, one partition per shard, sorted by slot.

    Slots run from 0 without gaps. ``tokens`` is filled up with zero bytes to
    the length of a full sequence; ``n_tokens`` tells how many count.
    """
    numbered, total = with_ordinals(sequences)
    return (numbered.withColumn("slot", slot_of(Permutation(total, key))("_ordinal"))
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
            .drop("_ordinal")
            .repartitionById(max(1, -(-total // shard_sequences)), F.col("shard"))
            .sortWithinPartitions("slot")
            .withColumn("tokens", F.rpad("tokens", F.lit(length * TOKEN_TYPE.itemsize), F.lit(b"\0"))))


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write one file of token bytes per shard and return (shard, path, first_slot, n_sequences).

    ``folder`` is a path or URI that every executor reaches. A file appears
    under its name only when it is complete, so a task that runs again
    replaces it by the same bytes.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
        shard, first, count, out = None, None, 0, None
        for frame in frames:
            if len(frame) and out is None:
                shard, first = int(frame.shard.iloc[0]), int(frame.slot.iloc[0])
                store.create_dir(root, recursive=True)
                partial = f"{root}/.shard-{shard:06d}-{os.getpid()}-{os.urandom(4).hex()}"
                out = store.open_output_stream(partial)
            for tokens in frame.tokens:
                out.write(tokens)
            count += len(frame)
        if out is not None:
            out.close()
            store.move(partial, f"{root}/shard-{shard:06d}.bin")
            yield pd.DataFrame([(shard, f"{folder}/shard-{shard:06d}.bin", first, count)],
                               columns=["shard", "path", "first_slot", "n_sequences"])

    return cut_lineage(ordered.select("shard", "slot", "tokens").mapInPandas(
        write, "shard int, path string, first_slot long, n_sequences long"))


def read_from(folder: str, slot: int, length: int = SEQUENCE_TOKENS,
              shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Token ids of the sequences from ``slot`` on, read one after the other from the shard files."""
    store, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{os.path.abspath(folder)}")
    shard, skip = divmod(slot, shard_sequences)
    stride = length * TOKEN_TYPE.itemsize
    while store.get_file_info(path := f"{root}/shard-{shard:06d}.bin").is_file:
        with store.open_input_file(path) as file:
            file.seek(skip * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, dtype=TOKEN_TYPE)
        shard, skip = shard + 1, 0


def stored_in_order(ordered: DataFrame, folder: str, length: int = SEQUENCE_TOKENS,
                    shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write the shard files of ``ordered`` to ``folder`` and return its rows with the tokens that the files hold."""
    for turn in range(TURNS):
        write_shards(ordered.where(F.col("shard") % TURNS == turn), folder)

    def read(slots: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, stored = None, None
        for batch in slots:
            tokens = []
            for slot in batch:
                if slot != at:  # in training order only the first one
                    stored = read_from(folder, slot, length, shard_sequences)
                tokens.append(next(stored).tobytes())
                at = slot + 1
            yield pd.Series(tokens, dtype=object)

    return ordered.drop("tokens").withColumn("tokens", F.pandas_udf(read, "binary")("slot"))
