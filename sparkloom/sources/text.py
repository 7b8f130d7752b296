"""Readers for headerless CSV and delimited text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless comma-separated files read into declared columns."""
    return spark.read.schema(schema).option("header", "false").csv(path)


def scan_csv_infer(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV with inferred types, columns named by position.

    Inference costs an extra pass over the data; prefer ``scan_csv``.
    """
    return spark.read.option("header", "false").option("inferSchema", "true").csv(path).toDF(*names)


def scan_text_fields(spark: SparkSession, path: str, fields: list[tuple[str, int, str]],
                     sep: str = ",") -> DataFrame:
    """Lines split on ``sep``; each (name, position, type) picks and casts one field.

    A missing position, or an empty field of another type than string, gives null (``try_element_at`` never raises past the end).
    """
    parts = F.split(F.col("value"), rf"\Q{sep}\E", -1)
    field = lambda pos: F.try_element_at(parts, F.lit(pos + 1))
    cols = [(field(pos) if dtype == "string" else F.nullif(field(pos), F.lit("")).cast(dtype)).alias(name)
            for name, pos, dtype in fields]
    return spark.read.text(path).select(*cols)
