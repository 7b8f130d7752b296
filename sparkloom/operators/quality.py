"""Validation on load: keep valid rows, quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check (in order) whose ``ok`` column is not true, else null."""
    expr = None
    for name, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def split_valid(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every check, rows with ``reason`` = the first failing check)."""
    marked = df.withColumn("reason", first_failure(checks))
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def shopper_checks() -> list[tuple[str, Column]]:
    """Source ranges of the shopper generator: age 10-70, two genders, ten
    countries, salary 100.00-10001.00; checked in this order."""
    return [
        ("age", F.col("age").between(10, 70)),
        ("gender", F.col("gender").isin("male", "female")),
        ("country_code", F.col("country_code").between(1, 10)),
        ("salary", F.col("salary").between(100, 10001)),
    ]


def purchase_checks() -> list[tuple[str, Column]]:
    """Source ranges of the transaction generator: a customer, total
    10.00-1000.00, 1-10 items; checked in this order."""
    return [
        ("cust_id", F.col("cust_id").isNotNull()),
        ("total", F.col("total").between(10, 1000)),
        ("num_items", F.col("num_items").between(1, 10)),
    ]


def validate_shoppers(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shoppers into valid rows and rows with the first failing column as ``reason``."""
    return split_valid(shoppers, shopper_checks())


def validate_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per trans_id (copies are identical), split into valid and quarantined."""
    return split_valid(purchases.dropDuplicates(["trans_id"]), purchase_checks())
