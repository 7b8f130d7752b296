"""Which fields JSON-lines files hold, with which types, so that missing and mixed-type fields show.

Every task walks its documents once and hands on counts per field, not fields, so
the shuffle does not grow with the files. Any depth of nesting is covered.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.session import cut_lineage

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_COLUMNS = "path string, type string, num_values long, num_documents long, line string"


def _no_json(word: str):
    raise ValueError(f"{word} is no JSON value")


def _parse(line: str) -> dict | None:
    """The object on a line, or None if it holds anything else."""
    try:
        value = json.loads(line, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _fields(document: dict) -> Iterator[tuple[str, str]]:
    """(path, type) of every value below the document."""
    open_nodes = [("", document)]
    while open_nodes:
        path, node = open_nodes.pop()
        if isinstance(node, dict):
            below = [(f"{path}.{name}" if path else name, value) for name, value in node.items()]
        else:
            below = [(f"{path}[]", value) for value in node]
        for place, value in below:
            yield place, _TYPES[type(value)]
            if isinstance(value, (dict, list)):
                open_nodes.append((place, value))


def _count_fields(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        values, documents, rows, whole = Counter(), Counter(), [], 0
        for line in frame.value:
            document = _parse(line)
            if document is None:
                rows.append((None, None, None, None, line))
                continue
            found = Counter(_fields(document))
            values.update(found)
            documents.update(found.keys())
            whole += 1
        rows.append((None, None, None, whole, None))
        rows += [(*field, n, documents[field], None) for field, n in values.items()]
        yield pd.DataFrame(rows, columns=["path", "type", "num_values", "num_documents", "line"]).astype(
            {"num_values": "Int64", "num_documents": "Int64"})


def profile_fields(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Profile of the files under ``path``, one JSON object per line, and (line) of the lines that hold none.

    The profile has a row per path and type that occur: num_values, num_documents
    with at least one such value, and their share of all documents. A path joins
    field names by dots; ``[]`` after an array's name stands for its elements.
    Blank lines count as nothing.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    counted = cut_lineage(lines.mapInPandas(_count_fields, _COLUMNS))
    documents = counted.where("path IS NULL").agg(F.sum("num_documents")).first()[0]
    profile = (counted.where("path IS NOT NULL").groupBy("path", "type")
               .agg(F.sum("num_values").alias("num_values"), F.sum("num_documents").alias("num_documents"))
               .withColumn("share", F.col("num_documents") / F.lit(documents)))
    return profile, counted.where("line IS NOT NULL").select("line")
