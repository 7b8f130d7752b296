"""How customers buy over time: visits, scores, and distinct buyers of any recent period.

One customer may hold a large share of all purchases, so purchases are folded to
one row per customer and stretch of time before anything is put in order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.operators.joins import broadcast_if_bounded
from sparkloom.operators.retail import MONEY_SUM, once_per_trans, sketch_size
from sparkloom.session import cut_lineage


def _total_sum() -> Column:
    return F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("total_sum")


def visits(purchases: DataFrame, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """One row per visit: purchases of a customer with at most ``gap`` from each to the next.

    Purchases in one stretch of length ``gap`` always share a visit, so they are
    summed first, and only the stretches of a customer are put in order.
    """
    length = gap // timedelta(microseconds=1)
    bought = once_per_trans(purchases, "cust_id", "total", "logged_at", where=F.col("cust_id").isNotNull())
    at = F.unix_micros("logged_at")
    stretches = (bought.groupBy("cust_id", (at - F.pmod(at, F.lit(length))).alias("stretch"))
                 .agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"),
                      F.count("*").alias("n"), F.sum("total").alias("total")))
    in_order = Window.partitionBy("cust_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = stretches.withColumn("starts", F.when(pause > length, 1).otherwise(0)) \
        .withColumn("visit", F.sum("starts").over(in_order))
    return (numbered.groupBy("cust_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                 F.sum("n").alias("num_trans"), _total_sum()).drop("visit"))


def score_bounds(rows: DataFrame, value: Column, parts: int) -> dict[int, object]:
    """The least value of each score from 1 to ``parts``, where a score follows from the share of rows with a smaller value.

    Equal values are folded, the rest is sorted in ranges, and the rows before each
    range are known from the ranges' totals. So no task sees all values.
    """
    ranged = cut_lineage(rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
                         .repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    totals = {row["range"]: row["n"] for row in ranged.groupBy("range").agg(F.sum("n").alias("n")).collect()}
    before, seen = {}, 0
    for part in sorted(totals):
        before[part], seen = seen, seen + totals[part]
    if not seen:
        return {}
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "range int, before long")
    smaller = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value")) - F.col("n")
    scored = (ranged.join(F.broadcast(offsets), "range")
              .select("value", (F.floor(smaller * parts / F.lit(seen)) + 1).cast("int").alias("score")))
    return dict(scored.groupBy("score").agg(F.min("value")).collect())


def value_scores(purchases: DataFrame, parts: int = 5) -> DataFrame:
    """Last purchase, number and sum of purchases of each customer, each scored from 1 to ``parts``.

    The score is 1 + floor(parts * s / n), with s of the n customers having a
    smaller value; equal values have equal scores.
    """
    bought = once_per_trans(purchases, "cust_id", "total", "logged_at", where=F.col("cust_id").isNotNull())
    customers = cut_lineage(bought.groupBy("cust_id").agg(
        F.max("logged_at").alias("last_at"), F.count("*").alias("num_trans"), _total_sum()))
    measures = {"recency": F.unix_micros("last_at"), "frequency": F.col("num_trans"), "money": F.col("total_sum")}
    scores = {}
    for name, value in measures.items():
        score = F.lit(1)
        for reached, least in sorted(score_bounds(customers, value, parts).items()):
            score = F.when(value >= F.lit(least), reached).otherwise(score)
        scores[name] = score.cast("int")
    return customers.withColumns(scores)


def daily_buyers(shoppers: DataFrame, purchases: DataFrame, rsd: float = 0.007) -> DataFrame:
    """(country_code, day, buyers): a sketch of the different buyers of each country and UTC day."""
    bought = purchases.where("cust_id IS NOT NULL").select(
        "cust_id", F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int")).alias("day")).distinct()
    return (bought.join(broadcast_if_bounded(shoppers.select("cust_id", "country_code")), "cust_id")
            .groupBy("country_code", "day").agg(F.hll_sketch_agg("cust_id", sketch_size(rsd)).alias("buyers")))


def rolling_buyers(daily: DataFrame, days: int = 30) -> DataFrame:
    """Estimated different buyers per country in the ``days`` days up to each day, from stored daily sketches.

    Time is cut into blocks of ``days`` days. Any period is the end of one block and
    the start of the next, so two running unions per block answer all periods, and
    the work does not grow with their length.
    """
    last = daily.agg(F.max("day")).first()[0]
    spans = daily.groupBy("country_code").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    calendar = spans.select("country_code", "a", F.explode(F.sequence(
        F.date_sub("a", days - 1), F.least(F.date_add("b", days - 1), F.lit(last).cast("date")))).alias("day"))
    known = daily.select(F.col("country_code").alias("code"), F.col("day").alias("date"), "buyers")
    filled = (calendar.join(known, F.col("country_code").eqNullSafe(F.col("code")) & (F.col("day") == F.col("date")), "left")
              .withColumn("block", F.floor(F.unix_date("day") / days)))
    block = Window.partitionBy("country_code", "block")

    def running(order: Column) -> Column:
        so_far = block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return F.when(F.count("buyers").over(so_far) > 0, F.hll_union_agg("buyers").over(so_far))

    unions = filled.select("country_code", "a", "day", running(F.col("day")).alias("head"), running(F.col("day").desc()).alias("tail"))
    tail = F.lag("tail", days - 1).over(Window.partitionBy("country_code").orderBy("day"))
    buyers = F.coalesce(F.hll_union("head", "tail"), "head", "tail")
    return (unions.withColumn("tail", tail).where("day >= a").withColumn("buyers", buyers).where("buyers IS NOT NULL")
            .select("day", "country_code", F.hll_sketch_estimate("buyers").cast("double").alias("num_buyers_est")))
