"""The retail reporting as one run: validate, write every report, return control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkloom.operators import retail as R
from sparkloom.operators.quality import validate_purchases, validate_shoppers
from sparkloom.plans import quality, retail
from sparkloom.session import scratch_path
from sparkloom.sources.sinks import sink_table
from sparkloom.sources.tables import read_table

ABOVE = 200

_VALID = f"shoppers AS ({quality.SHOPPERS_LOAD_SQL}), purchases AS ({quality.PURCHASES_LOAD_SQL})"
_CONTROL = """SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS num_rows, count(*) AS num_trans,
       CAST(coalesce(sum(total), 0) AS DECIMAL(22, 2)) AS total_sum FROM purchases WHERE {covers}"""
_KNOWN = "cust_id IN (SELECT cust_id FROM shoppers)"

RETAIL_REPORT_RUN_SQL = f"WITH {_VALID}\n" + "\nUNION ALL\n".join(
    _CONTROL.format(name=name, sql=sql, covers=covers) for name, sql, covers in [
        ("customer_totals", retail.CUSTOMER_TOTALS_SQL, "true"),
        ("customer_summary", retail.CUSTOMER_SUMMARY_SQL, "true"),
        ("country_stats", retail.COUNTRY_STATS_SQL, _KNOWN),
        ("age_gender_stats", retail.AGE_GENDER_STATS_SQL, _KNOWN),
        ("item_count_stats", retail.ITEM_COUNT_STATS_SQL, f"total > {ABOVE}")])


def run_reports(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write refused rows and five reports below ``out_dir``; return one row of control totals a report.

    The totals say how many rows a report has, and how many valid purchases of
    which summed total it covers. Each table is validated once and reread.
    """
    for name, split in (("shoppers", validate_shoppers), ("purchases", validate_purchases)):
        valid, refused = split(read_table(spark, base_dir, name))
        sink_table(valid, f"{out_dir}/valid/{name}", mode="errorifexists")
        sink_table(refused, f"{out_dir}/refused/{name}", mode="errorifexists")
    shoppers, purchases = (spark.read.parquet(f"{out_dir}/valid/{name}") for name in ("shoppers", "purchases"))

    buyer, large = F.col("buyer").isNotNull(), F.col("total") > ABOVE
    reports = {  # name: (rows, which purchases it covers)
        "customer_totals": (R.customer_totals(shoppers, purchases), F.lit(True)),
        "customer_summary": (R.customer_summary(shoppers, purchases), F.lit(True)),
        "country_stats": (R.country_stats(shoppers, purchases), buyer),
        "age_gender_stats": (R.age_gender_stats(shoppers, purchases), buyer),
        "item_count_stats": (R.item_count_stats(purchases, above=ABOVE), large),
    }
    sizes = []
    for name, (rows, _) in reports.items():
        sink_table(rows, f"{out_dir}/{name}", mode="errorifexists")
        sizes.append(spark.read.parquet(f"{out_dir}/{name}").agg(F.count("*").alias("num_rows"))
                     .select(F.lit(name).alias("report"), "num_rows"))
    named = F.array(*[F.when(covers, name) for name, (_, covers) in reports.items()])
    known = shoppers.select("cust_id", F.col("cust_id").alias("buyer"))
    covered = (purchases.join(known, "cust_id", "left").select(F.explode(named).alias("report"), "total")
               .groupBy("report").agg(F.count("*").alias("num_trans"), F.sum("total").alias("total_sum")))
    return (reduce(DataFrame.union, sizes).join(covered, "report", "left")
            .select("report", "num_rows", F.coalesce("num_trans", F.lit(0)).cast("bigint").alias("num_trans"),
                    F.coalesce("total_sum", F.lit(0)).cast("decimal(22,2)").alias("total_sum")))


def retail_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of a whole reporting run, whose files go to the shared scratch folder."""
    return run_reports(spark, base_dir, scratch_path(spark, "retail-reports"))
