"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # remove round-by-round checkpoint files once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MIB = 1 << 20


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 512 * MIB,
               max_partitions: int = 100_000) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    The initial shuffle width allows about ``target_partition_bytes`` per
    partition if a shuffle carried the whole input, and at least two
    waves of tasks; adaptive execution then coalesces small partitions to
    the advisory size and splits skewed ones, so one hot key does not make
    one huge task. Scan splits match the same size, and streaming state
    lives in RocksDB on local disk instead of executor memory.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, min(by_size, max_partitions))
    size = f"{target_partition_bytes // MIB}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * target_partition_bytes // MIB}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = None, app_name: str = "sparkloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here expects (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there, so it must be a folder every executor can reach.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    The shuffle files behind it are removed once it is stored, so an iterative
    job holds those of one round, not of all rounds since the last collection
    of garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new plan, which takes up the setting
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_round(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for a table that a loop joins with itself round after round.

    A checkpoint keeps the size that Spark estimated for its plan, and the estimate
    of a join is the product of its sides. Over the rounds that number would grow to
    millions of digits, and planning would take longer than the work. Rows that
    were cached have a known size, from which the next round starts.
    """
    rows = df.select("*").persist()
    try:
        return cut_lineage(rows)
    finally:
        rows.unpersist()
