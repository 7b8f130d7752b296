"""Restartable streaming jobs over arriving purchase and reading files.

Exactly-once output comes from two pieces:

* the stream's checkpoint folder holds the source offsets and the
  operator state (the set of seen ``trans_id`` values, running
  aggregates), so a restarted query resumes where it stopped;
* every micro-batch writes its rows to its own ``batch_id=N`` folder with
  overwrite, so a batch replayed after a failure replaces its earlier,
  possibly partial, output instead of adding to it.

Aggregates are emitted in update mode (only changed groups per batch)
and read back merge-on-read: the current value of a group is its row from
the latest batch. Late rows are never dropped: no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkloom.operators.joins import broadcast_if_bounded
from sparkloom.operators.readings import group_extremes
from sparkloom.sources.json_records import parse_readings
from sparkloom.sources.tables import SCHEMAS

BATCH = "batch_id"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than in executor memory.

    The de-duplication state holds every ``trans_id`` seen, which outgrows
    memory on large inputs. This is a session setting and must stay the
    same for every restart of a given checkpoint.

    Changelog checkpointing makes each micro-batch commit upload only the
    keys that batch changed; full snapshots are written in the background
    by the maintenance task. Without it every commit copies the whole
    store, which grows with every ``trans_id`` ever seen.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


def file_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id}")
    return write


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, mode: str,
           available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` writing each micro-batch to its own folder under ``out_dir``.

    ``state_partitions`` sets how many partitions the operator state is
    spread over. Spark fixes that number in the checkpoint when the query
    first starts, and every later restart keeps it, so a stream that will
    hold state for a large input should be started with enough partitions
    for each state store to stay a manageable size (``scale_conf`` gives a
    width sized from the input). Left unset, the session's shuffle width
    is used.
    """
    spark = df.sparkSession
    use_rocksdb_state(spark)
    writer = (df.writeStream.outputMode(mode).foreachBatch(_batch_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    if not state_partitions:
        return writer.start()
    # the stream runs on a copy of the session taken at start, so the
    # session's own shuffle width is restored right after
    width = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, width)


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current table of an update-mode output: each key's row from its latest batch."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def appended_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of an append-mode output, without the batch column."""
    return spark.read.parquet(out_dir).drop(BATCH)


# --- jobs ------------------------------------------------------------------------

def start_purchases_ingest(spark: SparkSession, source_dir: str, target_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append arriving purchases to ``target_dir`` once per ``trans_id``.

    The seen ``trans_id`` values live in the stream's state store, so a
    repeated delivery in any later batch is dropped, across restarts too.
    """
    stream = file_stream(spark, source_dir, "purchases", files_per_batch)
    return _start(stream.dropDuplicates(["trans_id"]), target_dir, checkpoint_dir,
                  "append", available_now, state_partitions)


def start_customer_totals(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None,
                          available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Running count and total per customer, each ``trans_id`` counted once."""
    stream = file_stream(spark, source_dir, "purchases", files_per_batch)
    totals = (stream.where(F.col("cust_id").isNotNull())
              .dropDuplicates(["trans_id"])
              .groupBy("cust_id")
              .agg(F.count(F.lit(1)).alias("num_trans"),
                   F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total_sum")))
    return _start(totals, out_dir, checkpoint_dir, "update", available_now, state_partitions)


def start_json_group_extremes(spark: SparkSession, source_dir: str, out_dir: str,
                              checkpoint_dir: str, files_per_batch: int | None = None,
                              available_now: bool = True,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Per-flag elevation extremes over arriving reading files.

    Extremes are unchanged by repeated records, so no de-duplication state
    is kept; invalid bodies are skipped.
    """
    stream = file_stream(spark, source_dir, "reading_docs", files_per_batch)
    parsed, _ = parse_readings(stream)
    return _start(group_extremes(parsed, "flag", "ele"), out_dir, checkpoint_dir,
                  "update", available_now, state_partitions)


def start_daily_sales(spark: SparkSession, source_dir: str, shoppers: DataFrame, out_dir: str,
                      checkpoint_dir: str, files_per_batch: int | None = None,
                      available_now: bool = True,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Running sales per UTC day and country of the buyer, each ``trans_id`` counted once.

    Purchases of unknown buyers, or of buyers without a country, count under a null country.
    """
    stream = file_stream(spark, source_dir, "purchases", files_per_batch).dropDuplicates(["trans_id"])
    countries = broadcast_if_bounded(shoppers.select("cust_id", "country_code"))
    day = F.to_date(F.to_utc_timestamp("logged_at", F.current_timezone()))
    sales = (stream.join(countries, "cust_id", "left").groupBy(day.alias("day"), "country_code")
             .agg(F.count(F.lit(1)).alias("num_trans"),
                  F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total_sum")))
    return _start(sales, out_dir, checkpoint_dir, "update", available_now, state_partitions)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def customer_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-customer totals written by ``start_customer_totals``."""
    return latest_rows(spark, out_dir, ["cust_id"])


def daily_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current sales per day and country written by ``start_daily_sales``."""
    return latest_rows(spark, out_dir, ["day", "country_code"])


def json_group_extremes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-flag extremes written by ``start_json_group_extremes``."""
    return latest_rows(spark, out_dir, ["flag"])


def ingested_purchases(spark: SparkSession, target_dir: str) -> DataFrame:
    """The purchases table built by ``start_purchases_ingest``."""
    cols = [f.name for f in SCHEMAS["purchases"].fields]
    return appended_rows(spark, target_dir).select(*cols)


def compact(spark: SparkSession, out_dir: str, keys: list[str], target_dir: str) -> DataFrame:
    """Write the current table of an update-mode output to ``target_dir`` as one table.

    Reading an update-mode output merges every batch folder; compacting
    now and then keeps readers fast. The batch folders are left in place.
    """
    latest_rows(spark, out_dir, keys).write.mode("errorifexists").parquet(target_dir)
    return spark.read.parquet(target_dir)
