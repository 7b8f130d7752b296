import pytest
from pyspark.sql import functions as F

from sparkloom.operators.joins import broadcast_if_bounded, is_bounded


@pytest.mark.parametrize("rows,cap", [(0, 0), (0, 5), (5, 5), (6, 5), (5, 4), (1, 0),
                                      (100_000, 99_999), (100_000, 100_000)])
def test_is_bounded_at_the_edges(spark, rows, cap):
    df = spark.range(0, rows, 1, 7)
    assert is_bounded(df, cap) == (rows <= cap)


def test_is_bounded_after_a_filter_and_a_shuffle(spark):
    df = spark.range(0, 1000, 1, 5).where(F.col("id") % 2 == 0).groupBy((F.col("id") % 37).alias("g")).count()
    assert is_bounded(df, 37) and not is_bounded(df, 36)


def test_broadcast_if_bounded_keeps_rows(spark):
    small = spark.range(10)
    assert sorted(r.id for r in broadcast_if_bounded(small, 10).collect()) == list(range(10))
    assert sorted(r.id for r in broadcast_if_bounded(small, 9).collect()) == list(range(10))
