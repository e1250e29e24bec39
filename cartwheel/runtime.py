"""Session construction and shared storage locations.

Jobs that write intermediate tables (snapshots, latest-value tables, stream
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  A private folder is made only when that setting is
absent and Spark runs in local mode, as in tests and single-machine use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE keep several writers for small rebalanced outputs (many small hourly folders).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove reliable-checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cartwheel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session configured the way the library expects (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application for streams that keep state per key: same settings, state in RocksDB.

    Streams read the setting when they start, so other jobs of ``spark`` are not affected.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it
    is unset, local mode gets a fresh private folder; a cluster must set it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="cartwheel-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python I/O."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path and os.path.isabs(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small aggregate tables that several later steps read, so the
    source tables are scanned once; the checkpoint survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
