"""Session settings the jobs rely on.

The library never invents machine-local folders: scratch space comes from the
session (``spark.checkpoint.dir``), or from a folder the caller passes in.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings a load needs regardless of the cluster: UTC calendar dates, adaptive
# execution (partition coalescing and skew-join splitting) and dynamic
# partition overwrite, which makes re-running a load batch idempotent.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Injects runtime filters on the big side of selective joins (the check of
    # new lines against the stored fact history).
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streaming state that never expires belongs on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Settings that hold only where the session has none of its own.
DEFAULT_CONF = {
    # A feed line takes about 11 bytes in Parquet but some 200 while lines are
    # sorted, so a task that reads Spark's usual 128 MB would hold gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the warehouse jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set.

    ``fallback`` must be shared storage (for example a folder inside the
    warehouse), never a machine-local temporary folder on a cluster.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for warehouses the named jobs build on the fly.

    Uses ``spark.tillstar.workDir`` when set, else the checkpoint folder, else
    the session's SQL warehouse folder.
    """
    root = spark.conf.get("spark.tillstar.workDir", None) or checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/") or os.sep
