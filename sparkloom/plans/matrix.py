"""Matrix product job over ``matrix_a`` and ``matrix_b``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators.matrix import matrix_multiply as multiply
from sparkloom.sources.sinks import sink_text_lines
from sparkloom.sources.tables import read_table

MATRIX_MULTIPLY_SQL = """
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM matrix_a a JOIN matrix_b b ON a.j = b.i GROUP BY a.i, b.j"""


def matrix_multiply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of matrix_a and matrix_b as (i, j, v) triples."""
    return multiply(read_table(spark, base_dir, "matrix_a"), read_table(spark, base_dir, "matrix_b"))


def write_matrix_multiply(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the product as ``i,j,v`` text lines."""
    df = matrix_multiply(spark, base_dir)
    sink_text_lines(df, out_dir, ["i", "j", "v"])
    return df
