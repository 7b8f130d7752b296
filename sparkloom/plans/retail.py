"""Retail reporting jobs over ``shoppers`` and ``purchases``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import retail as R
from sparkloom.session import cut_lineage, scratch_path
from sparkloom.sources.exchange import export_csv, import_csv
from sparkloom.sources.sinks import sink_csv, sink_key_value, sink_table
from sparkloom.sources.tables import read_table

# Purchases once per trans_id: copies of a trans_id are identical rows.
_TX = "(SELECT DISTINCT trans_id, cust_id, total, num_items FROM purchases)"

_BAND = """CASE WHEN age >= 10 AND age < 20 THEN '[10,20)'
     WHEN age >= 20 AND age < 30 THEN '[20,30)'
     WHEN age >= 30 AND age < 40 THEN '[30,40)'
     WHEN age >= 40 AND age < 50 THEN '[40,50)'
     WHEN age >= 50 AND age < 60 THEN '[50,60)'
     WHEN age >= 60 AND age <= 70 THEN '[60,70]' END"""

CUSTOMERS_AGE_BETWEEN_SQL = "SELECT * FROM shoppers WHERE age BETWEEN 20 AND 50"

CUSTOMER_TOTALS_SQL = f"""
WITH act AS (SELECT cust_id, count(*) AS n, sum(total) AS s FROM {_TX}
             WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(s.cust_id, a.cust_id) AS cust_id, s.name,
       CAST(coalesce(a.n, 0) AS BIGINT) AS num_trans,
       CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS total_sum
FROM shoppers s FULL OUTER JOIN act a ON s.cust_id = a.cust_id"""

_SUMMARY = f"""
WITH act AS (SELECT cust_id, count(*) AS n, sum(total) AS s, min(num_items) AS mi FROM {_TX}
             WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT coalesce(s.cust_id, a.cust_id) AS cust_id, s.name, s.salary,
       CAST(coalesce(a.n, 0) AS BIGINT) AS num_trans,
       CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS total_sum,
       CAST(a.mi AS INTEGER) AS min_items
FROM shoppers s {{join}} act a ON s.cust_id = a.cust_id"""
CUSTOMER_SUMMARY_SQL = _SUMMARY.format(join="FULL OUTER JOIN")
CUSTOMER_SUMMARY_INNER_SQL = _SUMMARY.format(join="JOIN")

COUNTRY_STATS_SQL = f"""
SELECT s.country_code, count(DISTINCT s.cust_id) AS num_customers,
       CAST(min(t.total) AS DECIMAL(12,2)) AS min_total,
       CAST(max(t.total) AS DECIMAL(12,2)) AS max_total
FROM {_TX} t JOIN shoppers s ON s.cust_id = t.cust_id
GROUP BY s.country_code"""

AGE_GENDER_STATS_SQL = f"""
SELECT {_BAND} AS age_band, s.gender,
       CAST(min(t.total) AS DECIMAL(12,2)) AS min_total,
       CAST(max(t.total) AS DECIMAL(12,2)) AS max_total,
       CAST(sum(t.total) AS DOUBLE) / count(t.total) AS avg_total
FROM {_TX} t JOIN shoppers s ON s.cust_id = t.cust_id
GROUP BY 1, 2"""

CUSTOMER_SEGMENT_REPORT_SQL = f"""
SELECT s.country_code, {_BAND} AS age_band, s.gender,
       count(DISTINCT s.cust_id) AS num_customers, count(*) AS num_trans,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(22,2)) AS total_sum
FROM {_TX} t JOIN shoppers s ON s.cust_id = t.cust_id
GROUP BY 1, 2, 3"""

LEAST_ACTIVE_CUSTOMER_SQL = f"""
SELECT s.cust_id, s.name, count(*) AS num_trans
FROM {_TX} t JOIN shoppers s ON s.cust_id = t.cust_id
GROUP BY s.cust_id, s.name ORDER BY num_trans, s.cust_id LIMIT 1"""

COUNTRY_COUNT_OUTSIDE_SQL = """
SELECT country_code, count(*) AS num_customers FROM shoppers GROUP BY country_code
HAVING count(*) < 2000 OR count(*) > 5000"""

ITEM_COUNT_STATS_SQL = f"""
SELECT num_items, count(*) AS num_trans, CAST(sum(total) AS DECIMAL(22,2)) AS total_sum,
       CAST(min(total) AS DECIMAL(12,2)) AS min_total, CAST(max(total) AS DECIMAL(12,2)) AS max_total,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_total
FROM {_TX} WHERE total > 200 GROUP BY num_items"""

CUSTOMER_COUNTS_FILTERED_SQL = f"""
SELECT cust_id, count(*) AS num_trans FROM {_TX}
WHERE cust_id IS NOT NULL AND total > 200 GROUP BY cust_id"""

CUSTOMER_COUNTS_BELOW_SQL = f"""
SELECT cust_id, count(*) AS num_trans FROM {_TX}
WHERE cust_id IS NOT NULL AND total < 600 GROUP BY cust_id"""

_COUNTS = f"""counts AS (
  SELECT cust_id, count(*) FILTER (WHERE total > 200) AS above_count,
         count(*) FILTER (WHERE total < 600) AS below_count
  FROM {_TX} WHERE cust_id IS NOT NULL AND total IS NOT NULL GROUP BY cust_id)"""

CUSTOMER_COUNT_RATIO_SQL = f"""
WITH {_COUNTS}
SELECT cust_id, above_count, below_count FROM counts
WHERE below_count >= 1 AND below_count * 3 < above_count"""

CUSTOMER_COUNT_RATIO_UNKEYED_SQL = f"""
WITH {_COUNTS}
SELECT b.cust_id, count(*) AS multiplicity
FROM counts b JOIN counts a ON b.below_count * 3 < a.above_count
WHERE b.below_count >= 1 AND a.above_count >= 1
GROUP BY b.cust_id"""


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def customers_age_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopper rows with age 20..50, whole and unchanged."""
    (shoppers,) = _tables(spark, base_dir, "shoppers")
    return R.customers_age_between(shoppers, 20, 50)


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer id in shoppers or purchases: name, count and summed total."""
    return R.customer_totals(*_tables(spark, base_dir, "shoppers", "purchases"))


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary over the full outer join of both tables."""
    return R.customer_summary(*_tables(spark, base_dir, "shoppers", "purchases"), how="full")


def customer_summary_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary of shoppers that bought something."""
    return R.customer_summary(*_tables(spark, base_dir, "shoppers", "purchases"), how="inner")


def country_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying shoppers and extreme totals per country."""
    return R.country_stats(*_tables(spark, base_dir, "shoppers", "purchases"))


def country_stats_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country report with an estimated distinct-customer count."""
    return R.country_stats_approx(*_tables(spark, base_dir, "shoppers", "purchases"))


def age_gender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme and mean purchase totals per age band and gender."""
    return R.age_gender_stats(*_tables(spark, base_dir, "shoppers", "purchases"))


def customer_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying activity per country, age band and gender."""
    return R.customer_segment_report(*_tables(spark, base_dir, "shoppers", "purchases"))


def least_active_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The buying shopper with the fewest transactions."""
    return R.least_active_customer(*_tables(spark, base_dir, "shoppers", "purchases"), k=1)


def country_count_outside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with fewer than 2000 or more than 5000 shoppers."""
    (shoppers,) = _tables(spark, base_dir, "shoppers")
    return R.country_count_outside(shoppers, 2000, 5000)


def item_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of totals above 200 per item count."""
    (purchases,) = _tables(spark, base_dir, "purchases")
    return R.item_count_stats(purchases, above=200)


def customer_counts_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, transactions with total above 200."""
    (purchases,) = _tables(spark, base_dir, "purchases")
    return R.customer_counts(purchases, above=200, below=None)


def customer_counts_below(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, transactions with total below 600 (no lower bound)."""
    (purchases,) = _tables(spark, base_dir, "purchases")
    return R.customer_counts(purchases, above=None, below=600)


def customer_count_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with more than three large purchases per small one."""
    (purchases,) = _tables(spark, base_dir, "purchases")
    return R.customer_count_ratio(purchases, 200, 600, 3)


def customer_count_ratio_unkeyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unkeyed count-ratio join, as multiplicities."""
    (purchases,) = _tables(spark, base_dir, "purchases")
    return R.customer_count_ratio_unkeyed(purchases, 200, 600, 3)


# Jobs that also write their result, as the batch reports do.

def write_age_gender_stats(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``band,gender<TAB>min,max,mean`` lines."""
    df = age_gender_stats(spark, base_dir)
    sink_key_value(df, out_dir, ["age_band", "gender"], ["min_total", "max_total", "avg_total"])
    return df


def write_customer_totals(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``cust_id<TAB>name,count,sum`` lines, the sum to six decimals."""
    df = customer_totals(spark, base_dir)
    sink_key_value(df, out_dir, "cust_id", ["name", "num_trans", "total_sum"])
    return df


def write_customer_summary(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``cust_id<TAB>values`` lines."""
    df = customer_summary(spark, base_dir)
    sink_key_value(df, out_dir, "cust_id")
    return df


def write_country_stats(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write ``country<TAB>values`` lines."""
    df = country_stats(spark, base_dir)
    sink_key_value(df, out_dir, "country_code")
    return df


def write_customers_age_between(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the kept shopper rows as a new table."""
    df = customers_age_between(spark, base_dir)
    sink_table(df, out_dir, mode="errorifexists")
    return df


def write_item_count_stats(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write headerless CSV to a new folder, failing if it exists."""
    df = item_count_stats(spark, base_dir)
    sink_csv(df, out_dir)
    return df


PURCHASES_CSV_EXCHANGE_SQL = "SELECT * FROM purchases"


def purchases_csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """All purchases, written as headerless comma-separated files and loaded back."""
    purchases, path = read_table(spark, base_dir, "purchases"), scratch_path(spark, "purchases-csv")
    export_csv(purchases, path)
    return import_csv(spark, path, purchases.schema)


REPORT_SINCE = "2026-03-01 00:00:00+00:00"

CUSTOMER_TOTALS_REFRESH_SQL = f"""
WITH once AS (SELECT DISTINCT ON (trans_id) * FROM purchases),
marked AS (SELECT cust_id, total, logged_at < TIMESTAMPTZ '{REPORT_SINCE}' AS old FROM once WHERE cust_id IS NOT NULL)
SELECT cust_id, count(*) FILTER (WHERE old) AS old_num_trans,
       CAST(coalesce(sum(total) FILTER (WHERE old), 0) AS DECIMAL(22, 2)) AS old_total_sum,
       count(*) AS num_trans, CAST(coalesce(sum(total), 0) AS DECIMAL(22, 2)) AS total_sum
FROM marked GROUP BY cust_id"""


def _activity(purchases: DataFrame, where: Column) -> DataFrame:
    return (R.once_per_trans(purchases, "cust_id", "total", "logged_at", where=where & F.col("cust_id").isNotNull())
            .groupBy("cust_id").agg(F.count("*").alias("num_trans"),
                                    F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total_sum")))


def write_customer_report(purchases: DataFrame, out_dir: str, before: str = REPORT_SINCE) -> None:
    """Write ``cust_id<TAB>count,sum`` lines for the purchases logged before a time."""
    sink_key_value(_activity(purchases, F.col("logged_at") < F.lit(before).cast("timestamp")), out_dir, "cust_id",
                   float_places=2)


def refresh_customer_report(purchases: DataFrame, report_dir: str, out_dir: str, since: str = REPORT_SINCE) -> DataFrame:
    """Add the purchases logged from ``since`` on to a stored report, and write the new one in the same form.

    Only the later purchases are read. Returns the old and new figures of every customer.
    """
    line = F.split("value", "[\t,]")
    stored = purchases.sparkSession.read.text(report_dir).select(
        line[0].cast("bigint").alias("cust_id"), line[1].cast("bigint").alias("old_num_trans"),
        line[2].cast("decimal(22,2)").alias("old_total_sum"))
    later = _activity(purchases, F.col("logged_at") >= F.lit(since).cast("timestamp"))
    known = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind)
    old = known("old_num_trans", "bigint"), known("old_total_sum", "decimal(22,2)")
    report = cut_lineage(stored.join(later, "cust_id", "full").select(
        "cust_id", old[0].alias("old_num_trans"), old[1].alias("old_total_sum"),
        (old[0] + known("num_trans", "bigint")).alias("num_trans"),
        (old[1] + known("total_sum", "decimal(22,2)")).cast("decimal(22,2)").alias("total_sum")))
    sink_key_value(report, out_dir, "cust_id", ["num_trans", "total_sum"], float_places=2)
    return report


def customer_totals_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer totals from a stored report and only the purchases made since."""
    purchases, folder = read_table(spark, base_dir, "purchases"), scratch_path(spark, "customer-report")
    write_customer_report(purchases, f"{folder}/stored")
    return refresh_customer_report(purchases, f"{folder}/stored", f"{folder}/refreshed")
