"""Laws the jobs promise, checked on the table copy with odd rows."""

from pyspark.sql import functions as F

from sparkloom.operators import retail as R
from sparkloom.operators import spatial as S
from sparkloom.operators import updates as U
from sparkloom.plans import retail as P
from sparkloom.sources.tables import read_table
from tests.conftest import data_dir, spark_rows

BASE = data_dir("odd")


def _tables(spark, *names):
    return [read_table(spark, BASE, n) for n in names]


def test_counts_add_up(spark):
    shoppers, purchases = _tables(spark, "shoppers", "purchases")
    total = R.customer_totals(shoppers, purchases).agg(F.sum("num_trans")).first()[0]
    distinct = purchases.where(F.col("cust_id").isNotNull()).select("trans_id").distinct().count()
    assert total == distinct
    matched = (purchases.join(shoppers.select("cust_id"), "cust_id").select("trans_id")
               .distinct().count())
    assert R.customer_segment_report(shoppers, purchases).agg(F.sum("num_trans")).first()[0] == matched


def test_inner_summary_is_the_full_one_restricted(spark):
    shoppers, purchases = _tables(spark, "shoppers", "purchases")
    full = R.customer_summary(shoppers, purchases, "full")
    both = full.join(shoppers.select("cust_id"), "cust_id", "left_semi") \
        .join(purchases.select("cust_id").distinct(), "cust_id", "left_semi")
    assert spark_rows(both) == spark_rows(R.customer_summary(shoppers, purchases, "inner"))


def test_wider_age_range_keeps_rows(spark):
    (shoppers,) = _tables(spark, "shoppers")
    narrow = {r.cust_id for r in R.customers_age_between(shoppers, 20, 50).collect()}
    wide = {r.cust_id for r in R.customers_age_between(shoppers, 15, 60).collect()}
    assert narrow <= wide


def test_outliers_monotone_in_k_and_r(spark):
    (points,) = _tables(spark, "grid_points")
    base = {r.point_id for r in S.distance_outliers(points, 5, 3).collect()}
    more_k = {r.point_id for r in S.distance_outliers(points, 5, 4).collect()}
    less_r = {r.point_id for r in S.distance_outliers(points, 4, 3).collect()}
    assert base <= more_k and base <= less_r


def test_radius_pairs_symmetric_with_self(spark):
    (points,) = _tables(spark, "grid_points")
    pairs = {(r.point_id, r.other_id) for r in S.within_radius_pairs(points, 5).collect()}
    assert all((b, a) in pairs for a, b in pairs)
    kept = {r.point_id for r in points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).collect()}
    assert all((p, p) in pairs for p in kept)


def test_window_covering_everything_equals_whole_plane(spark):
    points, boxes = _tables(spark, "grid_points", "boxes")
    whole = S.points_in_boxes(points, boxes)
    everything = S.points_in_boxes(points, boxes, window=(-10**9, -10**9, 10**9, 10**9))
    assert spark_rows(whole) == spark_rows(everything)


def test_insert_twice_changes_nothing(spark):
    people, new = _tables(spark, "people", "people_new")
    once = U.insert(people, new)
    assert spark_rows(U.insert(once, new)) == spark_rows(once)


def test_ratio_report_subset_of_counts(spark):
    (purchases,) = _tables(spark, "purchases")
    ratio = {r.cust_id for r in P.customer_count_ratio(spark, BASE).collect()}
    above = {r.cust_id for r in R.customer_counts(purchases, above=200).collect()}
    assert ratio <= above
