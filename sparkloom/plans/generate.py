"""Generator jobs for stand-ins of the input tables, at the sizes of a full workload.

Each job reads its table only for the column types; none of the table's
rows or values reach the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import generate as G
from sparkloom.sources.sinks import sink_csv
from sparkloom.sources.tables import read_table

SEED = 42
CUSTOMERS, TRANSACTIONS = 50_000, 5_000_000
POINTS, RECTANGLES = 1_200_000, 5_000_000
MATRIX_ROWS, MATRIX_COLS = 1000, 1000


def _typed(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with the types that its columns have in ``like``."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema if f.name in df.columns])


def gen_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated customers with the columns of shoppers."""
    return _typed(G.gen_customers(spark, SEED, CUSTOMERS), read_table(spark, base_dir, "shoppers"))


def gen_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated transactions of the generated customers, with the columns of purchases but the log time."""
    return _typed(G.gen_transactions(spark, SEED, TRANSACTIONS, CUSTOMERS), read_table(spark, base_dir, "purchases"))


def gen_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated points with the columns of grid_points."""
    return _typed(G.gen_points(spark, SEED, POINTS), read_table(spark, base_dir, "grid_points"))


def gen_rectangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated rectangles with the columns of boxes."""
    return _typed(G.gen_rectangles(spark, SEED, RECTANGLES), read_table(spark, base_dir, "boxes"))


def gen_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A generated dense matrix with the columns of matrix_a."""
    return _typed(G.gen_matrix(spark, SEED, MATRIX_ROWS, MATRIX_COLS), read_table(spark, base_dir, "matrix_a"))


def write_generated(df: DataFrame, out_dir: str) -> None:
    """Write a generated table as headerless CSV."""
    sink_csv(df, out_dir)
