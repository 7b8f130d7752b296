"""Pretty-printed JSON readings: parse by field name, quarantine invalid bodies.

Each record is one JSON object spread over many lines. Records are parsed
by field name with Spark's JSON reader (``from_json``), never by line
position, so values with colons, commas or braces are safe. Numeric
columns take JSON numbers only: a quoted number, a JSON null or a missing
field parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING = T.StructType([
    T.StructField("reading", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("taken_at", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("flag", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("ele", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("battery", T.DoubleType()),
    T.StructField("note", T.StringType()),
    T.StructField("source", T.StringType()),
])

_OPTIONS = {"mode": "PERMISSIVE", "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one well-formed JSON object and nothing else.

    The parser stops after the first complete value. Inside an outer object,
    anything that follows it makes the whole text invalid.
    """
    outer = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    return body.rlike(r"^\s*\{") & F.coalesce(F.try_variant_get(outer, "$.end", "int") == 0, F.lit(False))


def parse_readings(records: DataFrame, body: str = "body", key: str = "doc_id",
                   schema: T.StructType = READING) -> tuple[DataFrame, DataFrame]:
    """Split ``records`` into (parsed rows, quarantined ``key`` + body).

    ``taken_at`` is read as ISO-8601 text and converted to a timestamp.
    """
    ok = is_json_object(F.col(body))
    marked = records.select(key, body, ok.alias("_ok"))
    good = marked.where(F.col("_ok")).select(key, F.from_json(body, schema, _OPTIONS).alias("r"))
    cols = []
    for field in schema.fields:
        c = F.col(f"r.{field.name}")
        if field.name == "taken_at":
            c = F.try_to_timestamp(c)
        cols.append(c.alias(field.name))
    parsed = good.select(key, *cols)
    quarantine = marked.where(~F.col("_ok")).select(key, body)
    return parsed, quarantine


def load_readings(reading_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed readings once per ``doc_id`` (copies are identical) and the quarantine."""
    return parse_readings(reading_docs.dropDuplicates(["doc_id"]))


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of concatenated multi-line flat JSON objects in parallel splits.

    Each object becomes one row, and one that is cut off fails the read.
    Records are split on the opening brace,
    which Spark's line reader handles at split boundaries, so large files
    are read by many tasks. Objects must be flat (no braces inside values);
    nested input should use ``spark.read.json`` with ``multiLine``.
    """
    raw = spark.read.option("lineSep", "{").text(path)
    body = F.concat(F.lit("{"), F.col("value"))
    return (raw.where(F.col("value").contains('"') | F.col("value").contains("}")).select(F.from_json(body, schema, {"mode": "FAILFAST"}).alias("r"))
            .select("r.*"))
