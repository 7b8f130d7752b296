"""Products of mostly filled matrices, multiplied in blocks by Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators.matrix import multiply_blocks
from sparkloom.sources.tables import read_table


def matrix_multiply_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of matrix_a and matrix_b as (i, j, v) triples, block by block."""
    return multiply_blocks(read_table(spark, base_dir, "matrix_a"), read_table(spark, base_dir, "matrix_b"))
