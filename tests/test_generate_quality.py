import pytest
from pyspark.sql import functions as F

from sparkloom.operators import generate as G
from sparkloom.plans import quality as Q
from tests.conftest import assert_matches_sql, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", [
    ("shoppers_load", Q.shoppers_load, Q.SHOPPERS_LOAD_SQL),
    ("purchases_load", Q.purchases_load, Q.PURCHASES_LOAD_SQL)], ids=["shoppers", "purchases"])
def test_loads_match_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


def test_load_writes_table_and_quarantine(spark, tmp_path):
    base = data_dir("odd")
    valid = Q.load_shoppers(spark, base, str(tmp_path / "t"), str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    total = spark.read.parquet(f"{base}/shoppers.parquet").count()
    assert valid.count() + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "age", "gender", "country_code", "salary"}
    Q.load_purchases(spark, base, str(tmp_path / "pt"), str(tmp_path / "pq"))
    kept = spark.read.parquet(str(tmp_path / "pt")).count()
    dropped = spark.read.parquet(str(tmp_path / "pq")).count()
    distinct = spark.read.parquet(f"{base}/purchases.parquet").select("trans_id").distinct().count()
    assert kept + dropped == distinct


def test_generators_ignore_partitioning(spark):
    for make in (lambda p: G.gen_customers(spark, 7, 300, partitions=p),
                 lambda p: G.gen_transactions(spark, 7, 300, 30, partitions=p),
                 lambda p: G.gen_points(spark, 7, 300, partitions=p),
                 lambda p: G.gen_rectangles(spark, 7, 300, partitions=p),
                 lambda p: G.gen_matrix(spark, 7, 12, 9, partitions=p)):
        assert spark_rows(make(1)) == spark_rows(make(5))


def test_generator_ranges_and_seeds(spark):
    c = G.gen_customers(spark, 1, 2000)
    s = c.agg(F.min("age"), F.max("age"), F.min(F.length("name")), F.max(F.length("name")),
              F.min("salary"), F.max("salary"), F.countDistinct("gender"),
              F.min("country_code"), F.max("country_code")).first()
    assert (s[0], s[1]) == (10, 70) and (s[2], s[3]) == (10, 20)
    assert 100 <= s[4] and s[5] <= 10001 and s[6] == 2 and (s[7], s[8]) == (1, 10)
    assert c.where(~F.col("name").rlike("^[a-z]+$")).count() == 0
    assert spark_rows(G.gen_customers(spark, 2, 50)) != spark_rows(G.gen_customers(spark, 1, 50))
    t = G.gen_transactions(spark, 1, 3000, 40)
    assert t.join(c.where(F.col("cust_id") <= 40), "cust_id", "left_anti").count() == 0
    m = G.gen_matrix(spark, 3, 20, 30)
    assert m.count() == 600 and m.select("i", "j").distinct().count() == 600
    r = G.gen_rectangles(spark, 3, 1000).agg(F.max("dx"), F.max("dy"), F.min("dx")).first()
    assert (r[0], r[1], r[2]) == (20, 5, 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", [
    ("shoppers_quarantine", Q.shoppers_quarantine, Q.SHOPPERS_QUARANTINE_SQL),
    ("purchases_quarantine", Q.purchases_quarantine, Q.PURCHASES_QUARANTINE_SQL)],
    ids=["shoppers", "purchases"])
def test_quarantine_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), sql, base)


def test_points_without_ids(spark):
    plain = G.gen_points(spark, 3, 100, with_id=False)
    assert plain.columns == ["x", "y"]
    assert spark_rows(plain) == spark_rows(G.gen_points(spark, 3, 100).select("x", "y"))
