"""Session settings and the shared folder that jobs write their state into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are read and shown in UTC, adaptive
# execution re-plans joins and shuffle sizes from runtime statistics, skewed
# shuffle partitions are split, and streaming window state lives in RocksDB
# (off the JVM heap) rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit only the changes of each micro-batch; snapshots are taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "accesslens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cores(spark: SparkSession) -> int:
    """Task slots of the cluster (default parallelism), or the shuffle width without a SparkContext."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Streaming checkpoints, lineage cuts
    and staged outputs must live on storage every executor can reach, so a
    missing setting is an error rather than a silent fall-back to local disk.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
        return folder.rstrip("/")
    folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not folder and context.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is what every (in-process) executor can reach.
        import tempfile

        context.setCheckpointDir(tempfile.mkdtemp(prefix="accesslens-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "(for example hdfs:// or s3a://) before running streaming or staged jobs"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
