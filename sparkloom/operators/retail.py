"""Customer and purchase reporting.

Purchases may be delivered more than once; rows with the same ``trans_id``
are identical copies, so every count and sum here sees each ``trans_id``
once. Filters that look only at a purchase's own columns are applied
before the de-duplication (a copy passes exactly when its original does),
which shrinks the shuffle on ``trans_id``.

Per-customer figures are aggregated *before* joining to the shoppers
table. A single customer can hold a large share of all purchases; the
partial (map-side) aggregation folds such a key to one row per task, so
the join that follows sees one row per customer and never a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.functions.bands import age_band
from sparkloom.operators.joins import DEFAULT_BROADCAST_ROWS, is_bounded

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"


def once_per_trans(purchases: DataFrame, *cols: str, where: Column | None = None) -> DataFrame:
    """Project ``cols`` (plus ``trans_id``) and keep one row per ``trans_id``."""
    keep = ["trans_id"] + [c for c in cols if c != "trans_id"]
    df = purchases.select(*keep)
    if where is not None:
        df = df.where(where)
    return df.dropDuplicates(["trans_id"])


def customer_activity(purchases: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per non-null ``cust_id`` with its purchase figures.

    Columns: cust_id, num_trans, total_sum (0.00 when no total), n_totals
    (non-null totals), sum_total (null when none), min_total, max_total,
    min_items.
    """
    cond = F.col("cust_id").isNotNull()
    if where is not None:
        cond = cond & where
    tx = once_per_trans(purchases, "cust_id", "total", "num_items", where=cond)
    return (tx.groupBy("cust_id")
            .agg(F.count(F.lit(1)).alias("num_trans"),
                 F.sum("total").alias("sum_total"),
                 F.count("total").alias("n_totals"),
                 F.min("total").alias("min_total"),
                 F.max("total").alias("max_total"),
                 F.min("num_items").alias("min_items"))
            .withColumn("total_sum", F.coalesce(F.col("sum_total"), F.lit(0)).cast(MONEY_SUM)))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Whole rows with ``lo <= col <= hi``; nulls are dropped."""
    return df.where(F.col(col).between(lo, hi))


def customers_age_between(shoppers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Shopper rows, unchanged, whose age lies in the inclusive range."""
    return filter_between(shoppers, "age", lo, hi)


def customer_totals(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer id in either table: name, transaction count and summed total."""
    act = customer_activity(purchases).select("cust_id", "num_trans", "total_sum")
    people = shoppers.select("cust_id", "name")
    return (people.join(act, "cust_id", "full")
            .select("cust_id", "name",
                    F.coalesce("num_trans", F.lit(0)).cast("bigint").alias("num_trans"),
                    F.coalesce("total_sum", F.lit(0)).cast(MONEY_SUM).alias("total_sum")))


def customer_summary(shoppers: DataFrame, purchases: DataFrame, how: str = "full") -> DataFrame:
    """Name, salary, transaction count, summed total and smallest item count.

    ``how='full'`` keeps ids present in either table (the reduce-side join
    form); ``how='inner'`` keeps shoppers with at least one purchase.
    """
    act = customer_activity(purchases).select("cust_id", "num_trans", "total_sum", "min_items")
    people = shoppers.select("cust_id", "name", "salary")
    return (people.join(act, "cust_id", how)
            .select("cust_id", "name", "salary",
                    F.coalesce("num_trans", F.lit(0)).cast("bigint").alias("num_trans"),
                    F.coalesce("total_sum", F.lit(0)).cast(MONEY_SUM).alias("total_sum"),
                    F.col("min_items").cast("int").alias("min_items")))


def _matched(shoppers: DataFrame, purchases: DataFrame, *attrs: str,
             figures: tuple[str, ...]) -> DataFrame:
    """Per-customer figures of buying shoppers joined to shopper attributes."""
    act = customer_activity(purchases).select("cust_id", *figures)
    return act.join(shoppers.select("cust_id", *attrs), "cust_id", "inner")


def _mean(sum_col: str, count_col: str) -> Column:
    n = F.sum(count_col)
    return F.when(n > 0, F.sum(sum_col).cast("double") / n)


def country_stats(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per country: buying shoppers and the extreme purchase totals.

    Extremes and distinct customers do not change with repeated deliveries,
    so this report needs no de-duplication: purchases are folded to
    per-customer extremes by partial aggregation, then joined.
    """
    per_cust = (purchases.where(F.col("cust_id").isNotNull())
                .groupBy("cust_id")
                .agg(F.min("total").alias("min_total"), F.max("total").alias("max_total")))
    return (per_cust.join(shoppers.select("cust_id", "country_code"), "cust_id")
            .groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.min("min_total").cast(MONEY).alias("min_total"),
                 F.max("max_total").cast(MONEY).alias("max_total")))


def sketch_size(rsd: float) -> int:
    """The HLL sketch size (log2 of its buckets) whose standard error is at most ``rsd``.

    An HLL sketch with 2^k buckets has a relative standard error of about
    1.04 / sqrt(2^k); sizes are limited to 4..21.
    """
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def country_stats_approx(shoppers: DataFrame, purchases: DataFrame, rsd: float = 0.01,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Country report whose distinct-customer count is a HyperLogLog estimate.

    Each task folds its rows into one compact HLL sketch per country
    (``hll_sketch_agg``), and only those sketches are shuffled and merged,
    so the shuffle does not grow with the number of customers. A sketch
    counts exactly while it has seen few values and switches to the
    estimate beyond that; ``rsd`` is the target relative standard error
    (0.01 keeps a 5% error about six standard errors away).

    When the shoppers lookup is proven small it is broadcast and purchases
    are joined map-side; a larger lookup falls back to folding purchases
    per customer before a shuffled join. Repeated deliveries need no
    removal: copies change neither the distinct customers nor the extremes.
    """
    dim = shoppers.select("cust_id", "country_code")
    buys = purchases.where(F.col("cust_id").isNotNull()).select("cust_id", "total")
    if is_bounded(dim, broadcast_rows):
        joined = buys.join(F.broadcast(dim), "cust_id")
    else:
        per_cust = buys.groupBy("cust_id").agg(F.min("total").alias("lo"),
                                               F.max("total").alias("hi"))
        joined = (per_cust.join(dim, "cust_id")
                  .select("cust_id", "country_code",
                          F.explode(F.array("lo", "hi")).alias("total")))
    return (joined.groupBy("country_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cust_id", sketch_size(rsd)))
                 .cast("bigint").alias("num_customers_est"),
                 F.min("total").cast(MONEY).alias("min_total"),
                 F.max("total").cast(MONEY).alias("max_total")))


def age_gender_stats(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per age band and gender: smallest, largest and mean total over transactions."""
    m = _matched(shoppers, purchases, "age", "gender",
                 figures=("sum_total", "n_totals", "min_total", "max_total"))
    return (m.withColumn("age_band", age_band("age"))
            .groupBy("age_band", "gender")
            .agg(F.min("min_total").cast(MONEY).alias("min_total"),
                 F.max("max_total").cast(MONEY).alias("max_total"),
                 _mean("sum_total", "n_totals").alias("avg_total")))


def customer_segment_report(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buying customers, transactions and summed total per country, age band and gender."""
    m = _matched(shoppers, purchases, "age", "gender", "country_code",
                 figures=("num_trans", "total_sum"))
    return (m.withColumn("age_band", age_band("age"))
            .groupBy("country_code", "age_band", "gender")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.sum("num_trans").cast("bigint").alias("num_trans"),
                 F.sum("total_sum").cast(MONEY_SUM).alias("total_sum")))


def least_active_customer(shoppers: DataFrame, purchases: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` buying shoppers with the fewest transactions, ties by smaller id."""
    m = _matched(shoppers, purchases, "name", figures=("num_trans",))
    return (m.orderBy(F.col("num_trans").asc(), F.col("cust_id").asc())
            .limit(k)
            .select("cust_id", "name", F.col("num_trans").cast("bigint")))


def country_count_outside(shoppers: DataFrame, lo: int = 2000, hi: int = 5000) -> DataFrame:
    """Countries whose shopper count is below ``lo`` or above ``hi``."""
    counts = shoppers.groupBy("country_code").agg(F.count(F.lit(1)).alias("num_customers"))
    return counts.where((F.col("num_customers") < lo) | (F.col("num_customers") > hi))


def item_count_stats(purchases: DataFrame, above: float = 200) -> DataFrame:
    """Per item count: count, sum, extremes and mean of totals strictly above ``above``."""
    tx = once_per_trans(purchases, "total", "num_items", where=F.col("total") > above)
    return (tx.groupBy("num_items")
            .agg(F.count(F.lit(1)).alias("num_trans"),
                 F.sum("total").cast(MONEY_SUM).alias("total_sum"),
                 F.min("total").cast(MONEY).alias("min_total"),
                 F.max("total").cast(MONEY).alias("max_total"))
            .withColumn("avg_total", F.col("total_sum").cast("double") / F.col("num_trans")))


def _bounds(above, below) -> Column:
    cond = F.col("cust_id").isNotNull() & F.col("total").isNotNull()
    if above is not None:
        cond = cond & (F.col("total") > above)
    if below is not None:
        cond = cond & (F.col("total") < below)
    return cond


def customer_counts(purchases: DataFrame, above: float | None = 200,
                    below: float | None = None) -> DataFrame:
    """Per customer, the number of distinct transactions with total in the open range."""
    tx = once_per_trans(purchases, "cust_id", where=_bounds(above, below))
    return tx.groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_trans"))


def count_pair(purchases: DataFrame, above: float = 200, below: float = 600) -> DataFrame:
    """Per customer: purchases with total > above and with total < below, in one pass."""
    tx = once_per_trans(purchases, "cust_id", "total", where=_bounds(None, None))
    return (tx.groupBy("cust_id")
            .agg(F.count_if(F.col("total") > above).alias("above_count"),
                 F.count_if(F.col("total") < below).alias("below_count")))


def customer_count_ratio(purchases: DataFrame, above: float = 200, below: float = 600,
                         factor: int = 3) -> DataFrame:
    """Customers whose large-purchase count beats ``factor`` times their small-purchase count.

    Both counts come from one grouped pass instead of a self-join.
    """
    counts = count_pair(purchases, above, below)
    return counts.where((F.col("below_count") >= 1)
                        & (F.col("below_count") * factor < F.col("above_count")))


def customer_count_ratio_unkeyed(purchases: DataFrame, above: float = 200, below: float = 600,
                                 factor: int = 3) -> DataFrame:
    """The inequality join without customer equality, returned with multiplicities.

    For a small-purchase customer b, multiplicity = number of customers a
    with ``factor * below_count(b) < above_count(a)``. Instead of comparing
    all pairs, the large-purchase counts are reduced to a histogram
    (count value -> customers). The number of distinct count values is at
    most about sqrt(2 * purchases), so the suffix sums over it are cheap;
    each b then looks up its threshold with an equi-join.
    """
    counts = count_pair(purchases, above, below)
    hist = (counts.where(F.col("above_count") > 0)
            .groupBy(F.col("above_count").alias("value"))
            .agg(F.count(F.lit(1)).alias("customers")))
    small = counts.where(F.col("below_count") > 0).select(
        "cust_id", (F.col("below_count") * factor).alias("threshold"))
    thresholds = small.select(F.col("threshold").alias("value")).distinct()
    keys = (hist.select("value", "customers")
            .unionByName(thresholds.withColumn("customers", F.lit(0).cast("bigint"))))
    # customers with above_count strictly greater than each value
    w = Window.orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = (keys.groupBy("value").agg(F.sum("customers").alias("customers"))
              .withColumn("beating", F.coalesce(F.sum("customers").over(w), F.lit(0))))
    return (small.join(suffix.select(F.col("value").alias("threshold"), "beating"), "threshold")
            .where(F.col("beating") > 0)
            .select("cust_id", F.col("beating").cast("bigint").alias("multiplicity")))
