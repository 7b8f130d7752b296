from decimal import Decimal

import pytest

from sparkloom.operators import retail as R
from sparkloom.plans import retail as P
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    ("customers_age_between", P.customers_age_between, P.CUSTOMERS_AGE_BETWEEN_SQL),
    ("customer_totals", P.customer_totals, P.CUSTOMER_TOTALS_SQL),
    ("customer_summary", P.customer_summary, P.CUSTOMER_SUMMARY_SQL),
    ("customer_summary_inner", P.customer_summary_inner, P.CUSTOMER_SUMMARY_INNER_SQL),
    ("country_stats", P.country_stats, P.COUNTRY_STATS_SQL),
    ("age_gender_stats", P.age_gender_stats, P.AGE_GENDER_STATS_SQL),
    ("customer_segment_report", P.customer_segment_report, P.CUSTOMER_SEGMENT_REPORT_SQL),
    ("least_active_customer", P.least_active_customer, P.LEAST_ACTIVE_CUSTOMER_SQL),
    ("country_count_outside", P.country_count_outside, P.COUNTRY_COUNT_OUTSIDE_SQL),
    ("item_count_stats", P.item_count_stats, P.ITEM_COUNT_STATS_SQL),
    ("customer_counts_filtered", P.customer_counts_filtered, P.CUSTOMER_COUNTS_FILTERED_SQL),
    ("customer_counts_below", P.customer_counts_below, P.CUSTOMER_COUNTS_BELOW_SQL),
    ("customer_count_ratio", P.customer_count_ratio, P.CUSTOMER_COUNT_RATIO_SQL),
    ("customer_count_ratio_unkeyed", P.customer_count_ratio_unkeyed,
     P.CUSTOMER_COUNT_RATIO_UNKEYED_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_country_stats_approx_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {r.country_code: r for r in P.country_stats(spark, base).collect()}
    approx = {r.country_code: r for r in P.country_stats_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.num_customers_est - e.num_customers) <= 0.05 * e.num_customers
        assert (a.min_total, a.max_total) == (e.min_total, e.max_total)


def _small(spark):
    # invented rows: four customers and five purchases, one repeated delivery
    shoppers = spark.createDataFrame(
        [(1, "ann", 20, "male", 1, Decimal("100.00")), (2, "bo", 50, "female", 1, None),
         (3, "cy", 70, "male", 2, Decimal("200.00")), (4, "di", 9, "female", 2, None)],
        "cust_id bigint, name string, age int, gender string, country_code int, salary decimal(12,2)")
    purchases = spark.createDataFrame(
        [(1, 1, Decimal("200.00"), 2), (2, 1, Decimal("600.00"), 1), (3, 2, Decimal("5.00"), 3),
         (4, 4, Decimal("1500.00"), 4), (5, 9, Decimal("50.00"), 5), (5, 9, Decimal("50.00"), 5)],
        "trans_id bigint, cust_id bigint, total decimal(12,2), num_items int")
    return shoppers, purchases


def test_summary_full_and_inner(spark):
    shoppers, purchases = _small(spark)
    full = {r.cust_id: (r.num_trans, r.total_sum, r.min_items)
            for r in R.customer_summary(shoppers, purchases).collect()}
    assert full == {1: (2, Decimal("800.00"), 1), 2: (1, Decimal("5.00"), 3),
                    3: (0, Decimal("0.00"), None), 4: (1, Decimal("1500.00"), 4),
                    9: (1, Decimal("50.00"), 5)}
    inner = {r.cust_id for r in R.customer_summary(shoppers, purchases, how="inner").collect()}
    assert inner == {1, 2, 4}


def test_country_stats_small(spark):
    shoppers, purchases = _small(spark)
    rows = {r.country_code: (r.num_customers, r.min_total, r.max_total)
            for r in R.country_stats(shoppers, purchases).collect()}
    assert rows == {1: (2, Decimal("5.00"), Decimal("600.00")),
                    2: (1, Decimal("1500.00"), Decimal("1500.00"))}


def test_age_bands(spark):
    shoppers, purchases = _small(spark)
    bands = {r.age_band for r in R.age_gender_stats(shoppers, purchases).collect()}
    assert bands == {"[20,30)", "[50,60)", None}


def test_unkeyed_matches_pairwise(spark):
    shoppers, purchases = _small(spark)
    counts = R.count_pair(purchases).collect()
    expect = {}
    for b in counts:
        if b.below_count >= 1:
            m = sum(1 for a in counts if a.above_count >= 1 and 3 * b.below_count < a.above_count)
            if m:
                expect[b.cust_id] = m
    got = {r.cust_id: r.multiplicity for r in R.customer_count_ratio_unkeyed(purchases).collect()}
    assert got == expect


def test_country_stats_approx_both_paths(spark):
    base = data_dir("odd")
    from sparkloom.sources.tables import read_table
    shoppers, purchases = read_table(spark, base, "shoppers"), read_table(spark, base, "purchases")
    a = sorted(R.country_stats_approx(shoppers, purchases).collect(), key=lambda r: str(r[0]))
    b = sorted(R.country_stats_approx(shoppers, purchases, broadcast_rows=1).collect(),
               key=lambda r: str(r[0]))
    assert [(r[0], r[2], r[3]) for r in a] == [(r[0], r[2], r[3]) for r in b]


def test_country_stats_approx_estimates_large_counts(spark):
    from pyspark.sql import functions as F
    # 300,000 customers over three countries, each buying twice: past the sketch's exact mode
    shoppers = spark.range(300_000).select(F.col("id").alias("cust_id"),
                                           (F.col("id") % 3).cast("int").alias("country_code"))
    purchases = (spark.range(600_000)
                 .select((F.col("id") % 300_000).alias("cust_id"),
                         (F.col("id") % 997).cast("decimal(12,2)").alias("total")))
    got = {r.country_code: r.num_customers_est
           for r in R.country_stats_approx(shoppers, purchases).collect()}
    assert set(got) == {0, 1, 2}
    assert all(abs(n - 100_000) <= 5_000 for n in got.values())


def test_sketch_size_meets_the_error_target():
    assert R.sketch_size(0.01) == 14
    for rsd in (0.005, 0.01, 0.02, 0.05):
        assert 1.04 / (2 ** R.sketch_size(rsd)) ** 0.5 <= rsd
