"""Load jobs that validate ``shoppers`` and ``purchases`` against their source ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators.quality import validate_purchases, validate_shoppers
from sparkloom.sources.sinks import sink_table
from sparkloom.sources.tables import read_table

SHOPPERS_LOAD_SQL = """
SELECT * FROM shoppers WHERE age BETWEEN 10 AND 70 AND gender IN ('male', 'female')
  AND country_code BETWEEN 1 AND 10 AND salary BETWEEN 100 AND 10001"""

PURCHASES_LOAD_SQL = """
SELECT DISTINCT * FROM purchases WHERE cust_id IS NOT NULL AND total BETWEEN 10 AND 1000
  AND num_items BETWEEN 1 AND 10"""


SHOPPERS_QUARANTINE_SQL = """
SELECT *, CASE WHEN NOT coalesce(age BETWEEN 10 AND 70, false) THEN 'age'
               WHEN NOT coalesce(gender IN ('male', 'female'), false) THEN 'gender'
               WHEN NOT coalesce(country_code BETWEEN 1 AND 10, false) THEN 'country_code'
               WHEN NOT coalesce(salary BETWEEN 100 AND 10001, false) THEN 'salary' END AS reason
FROM shoppers WHERE reason IS NOT NULL"""

PURCHASES_QUARANTINE_SQL = """
SELECT *, CASE WHEN cust_id IS NULL THEN 'cust_id'
               WHEN NOT coalesce(total BETWEEN 10 AND 1000, false) THEN 'total'
               WHEN NOT coalesce(num_items BETWEEN 1 AND 10, false) THEN 'num_items' END AS reason
FROM (SELECT DISTINCT * FROM purchases) WHERE reason IS NOT NULL"""


def shoppers_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid shopper rows, unchanged."""
    valid, _ = validate_shoppers(read_table(spark, base_dir, "shoppers"))
    return valid


def purchases_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid purchases, one per trans_id, unchanged."""
    valid, _ = validate_purchases(read_table(spark, base_dir, "purchases"))
    return valid


def shoppers_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid shopper rows with the first failing column as ``reason``."""
    _, bad = validate_shoppers(read_table(spark, base_dir, "shoppers"))
    return bad


def purchases_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid purchases, once per trans_id, with the first failing check as ``reason``."""
    _, bad = validate_purchases(read_table(spark, base_dir, "purchases"))
    return bad


def load_shoppers(spark: SparkSession, base_dir: str, table_dir: str,
                  quarantine_dir: str) -> DataFrame:
    """Store valid shoppers as a table and the rest, with reason, in quarantine."""
    valid, bad = validate_shoppers(read_table(spark, base_dir, "shoppers"))
    sink_table(valid, table_dir)
    sink_table(bad, quarantine_dir)
    return spark.read.parquet(table_dir)


def load_purchases(spark: SparkSession, base_dir: str, table_dir: str,
                   quarantine_dir: str) -> DataFrame:
    """Store valid purchases once per trans_id and the invalid ones in quarantine."""
    valid, bad = validate_purchases(read_table(spark, base_dir, "purchases"))
    sink_table(valid, table_dir)
    sink_table(bad, quarantine_dir)
    return spark.read.parquet(table_dir)
