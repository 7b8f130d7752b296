"""Distributed generators of synthetic tables at any size.

Rows come from ``spark.range`` and values from hashes of (seed, column,
id), so the output is the same for any partitioning and generation scales
out with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.functions.synth import lowercase_word, uniform_decimal, uniform_int


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions)


def gen_customers(spark: SparkSession, seed: int, n: int = 50_000,
                  partitions: int | None = None) -> DataFrame:
    """Customers 1..n: name of 10-20 letters, age 10-70, gender, country 1-10, salary."""
    i = F.col("id")
    return _ids(spark, n, partitions).select(
        i.alias("cust_id"),
        lowercase_word(seed, "name", i, 10, 20).alias("name"),
        uniform_int(seed, "age", i, 10, 70).cast("int").alias("age"),
        F.when(uniform_int(seed, "gender", i, 0, 1) == 0, F.lit("male"))
        .otherwise(F.lit("female")).alias("gender"),
        uniform_int(seed, "country_code", i, 1, 10).cast("int").alias("country_code"),
        uniform_decimal(seed, "salary", i, 100.0, 10001.0).alias("salary"))


def gen_transactions(spark: SparkSession, seed: int, n: int = 5_000_000, customers: int = 50_000,
                     partitions: int | None = None) -> DataFrame:
    """Transactions 1..n of customers 1..customers: total 10-1000, 1-10 items, description."""
    i = F.col("id")
    return _ids(spark, n, partitions).select(
        i.alias("trans_id"),
        uniform_int(seed, "cust_id", i, 1, customers).alias("cust_id"),
        uniform_decimal(seed, "total", i, 10.0, 1000.0).alias("total"),
        uniform_int(seed, "num_items", i, 1, 10).cast("int").alias("num_items"),
        lowercase_word(seed, "description", i, 20, 50).alias("description"))


def gen_points(spark: SparkSession, seed: int, n: int, extent: int = 10_000,
               partitions: int | None = None, with_id: bool = True) -> DataFrame:
    """Points 1..n with independent uniform integer coordinates in 1..extent.

    ``with_id=False`` leaves out ``point_id`` (the plain x, y layout).
    """
    i = F.col("id")
    coords = [uniform_int(seed, "x", i, 1, extent).cast("int").alias("x"),
              uniform_int(seed, "y", i, 1, extent).cast("int").alias("y")]
    ids = [i.alias("point_id")] if with_id else []
    return _ids(spark, n, partitions).select(*ids, *coords)


def gen_rectangles(spark: SparkSession, seed: int, n: int = 5_000_000, max_dx: int = 20,
                   max_dy: int = 5, extent: int = 10_000, partitions: int | None = None) -> DataFrame:
    """Rectangles ``r1..rn`` with a uniform corner and extents 1..max_dx, 1..max_dy."""
    i = F.col("id")
    return _ids(spark, n, partitions).select(
        F.concat(F.lit("r"), i.cast("string")).alias("rect_id"),
        uniform_int(seed, "x", i, 1, extent).cast("int").alias("x"),
        uniform_int(seed, "y", i, 1, extent).cast("int").alias("y"),
        uniform_int(seed, "dx", i, 1, max_dx).cast("int").alias("dx"),
        uniform_int(seed, "dy", i, 1, max_dy).cast("int").alias("dy"))


def gen_matrix(spark: SparkSession, seed: int, rows: int = 1000, cols: int = 1000,
               partitions: int | None = None) -> DataFrame:
    """Dense rows x cols matrix as zero-based (i, j, v) triples with v in 1..10."""
    k = F.col("id")
    return spark.range(0, rows * cols, numPartitions=partitions).select(
        F.floor(k / cols).cast("bigint").alias("i"),
        F.pmod(k, F.lit(cols)).cast("bigint").alias("j"),
        uniform_int(seed, "v", k, 1, 10).alias("v"))
