"""A SparkSession with the settings the alert jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The web UI is off for scheduled jobs. Adaptive execution re-plans joins and coalesces small shuffle partitions at
# run time; skew handling splits oversized join partitions. Streaming state
# lives in RocksDB so that device state larger than memory stays on disk.
RECOMMENDED = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Starting shuffle partitions per core of the cluster.
SHUFFLE_PARTITIONS_PER_CORE = 4


def build_session(master: str | None = None, app_name: str = "tripwire", **overrides: str) -> SparkSession:
    """Get or create a session with the recommended settings; `overrides` win.

    `spark.checkpoint.dir` must name shared storage on a cluster; jobs write
    their run folders and checkpoints under it. Unless given, shuffles start
    with four partitions per core, and adaptive execution merges them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if "spark.sql.shuffle.partitions" not in overrides:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(SHUFFLE_PARTITIONS_PER_CORE * cores))
    return spark
