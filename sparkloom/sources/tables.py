"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (never inference) keeps the types stable
and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAME = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("aka", T.StringType()),
])
AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("by", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType([
        T.StructField("cust_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("salary", T.DecimalType(12, 2)),
    ]),
    "purchases": T.StructType([
        T.StructField("trans_id", T.LongType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("total", T.DecimalType(12, 2)),
        T.StructField("num_items", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "grid_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
    ]),
    "boxes": T.StructType([
        T.StructField("rect_id", T.StringType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("dx", T.IntegerType()),
        T.StructField("dy", T.IntegerType()),
    ]),
    "matrix_a": T.StructType([
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.LongType()),
    ]),
    "matrix_b": T.StructType([
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.LongType()),
    ]),
    "reading_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]),
    "people": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id_num", T.LongType()),
        T.StructField("id_oid", T.StringType()),
        T.StructField("name", NAME),
        T.StructField("title", T.StringType()),
        T.StructField("birth", T.TimestampType()),
        T.StructField("death", T.TimestampType()),
        T.StructField("contribs", T.ArrayType(T.StringType())),
        T.StructField("awards", T.ArrayType(AWARD)),
    ]),
    "categories": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("children", T.ArrayType(T.StringType())),
    ]),
}
SCHEMAS["people_new"] = SCHEMAS["people"]


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
