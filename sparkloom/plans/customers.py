"""Jobs on how customers buy over time, over ``purchases`` and ``shoppers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkloom.operators import customers as C
from sparkloom.session import scratch_path
from sparkloom.sources.exchange import find_schema, import_csv
from sparkloom.sources.sinks import sink_table
from sparkloom.sources.tables import read_table

CUSTOMER_VISITS_SQL = """
WITH once AS (SELECT DISTINCT ON (trans_id) * FROM purchases WHERE cust_id IS NOT NULL),
marked AS (SELECT *, CASE WHEN logged_at - lag(logged_at) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS starts
           FROM once WINDOW w AS (PARTITION BY cust_id ORDER BY logged_at, trans_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY cust_id ORDER BY logged_at, trans_id) AS visit FROM marked)
SELECT cust_id, min(logged_at) AS visit_start, max(logged_at) AS visit_end, count(*) AS num_trans,
       CAST(coalesce(sum(total), 0) AS DECIMAL(22, 2)) AS total_sum
FROM numbered GROUP BY cust_id, visit"""

# The exact numbers, which the job estimates.
ACTIVE_BUYERS_ROLLING_SQL = """
WITH bought AS (SELECT DISTINCT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS d, s.country_code, cust_id
                FROM purchases JOIN shoppers s USING (cust_id)),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM bought)
SELECT day, country_code, CAST(count(DISTINCT cust_id) AS DOUBLE) AS num_buyers_est
FROM days JOIN bought ON d BETWEEN day - 29 AND day GROUP BY ALL"""


def customer_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases of each customer grouped into visits, with pauses of more than six hours between them."""
    return C.visits(read_table(spark, base_dir, "purchases"))


def store_daily_buyers(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store one summary of the different buyers per country and day (fails if the folder exists)."""
    daily = C.daily_buyers(read_table(spark, base_dir, "shoppers"), read_table(spark, base_dir, "purchases"))
    sink_table(daily, out_dir, mode="errorifexists")
    return spark.read.parquet(out_dir)


def active_buyers_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different buyers per country in the thirty days up to each day, from stored daily summaries."""
    return C.rolling_buyers(store_daily_buyers(spark, base_dir, scratch_path(spark, "daily-buyers")))


def score_purchase_files(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought.

    ``path`` holds purchases as headerless comma-separated files; their columns are
    ``names`` in order, and the types are found from the content.
    """
    purchases = import_csv(spark, path, find_schema(spark, path, names))
    kinds = {"cust_id": "bigint", "total": "decimal(12,2)", "logged_at": "timestamp"}
    return C.value_scores(purchases.withColumns({name: purchases[name].cast(kind) for name, kind in kinds.items()}))
