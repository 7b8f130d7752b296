"""Aggregates over parsed sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_extremes(readings: DataFrame, key: str = "flag", value: str = "ele") -> DataFrame:
    """True largest and smallest ``value`` per exact ``key`` (null its own group).

    Repeated records cannot change an extreme, so no de-duplication is
    needed and the aggregation is fully partial (map-side).
    """
    return readings.groupBy(key).agg(F.max(value).alias(f"max_{value}"),
                                     F.min(value).alias(f"min_{value}"))
