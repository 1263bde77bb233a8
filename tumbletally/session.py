"""Session settings and the shared folders jobs write into.

Jobs that cut lineage or write results need a folder every executor can reach:
the one named by ``spark.checkpoint.dir``, or else one in the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.tumbletally.output.dir"


def build_session(master: str | None = None, app_name: str = "tumbletally",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume.

    Times are UTC; adaptive execution coalesces small shuffles, converts joins
    to broadcasts only when a side is measured below the threshold at run time,
    and splits skewed join partitions. Stream state lives in RocksDB with
    changelog checkpoints, so deduplication state spanning the watermark delay
    need not fit in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    That is the folder already set on the context, or the one named by
    ``spark.checkpoint.dir``, or a folder in the warehouse, which all
    executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, sinks and stream checkpoints.

    ``spark.tumbletally.output.dir`` when set, otherwise a folder beside the
    session's checkpoint data.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/") + "/tumbletally-output"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """Stable folder of one job; a rerun overwrites what it wrote there."""
    return f"{output_root(spark)}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, for state that must start fresh."""
    return f"{job_dir(spark, name)}/run-{uuid.uuid4().hex[:12]}"
