"""Session helpers: a configured SparkSession and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job here relies on: UTC timestamps, adaptive query
# execution (runtime join selection, partition coalescing, skew splitting).
# Post-shuffle partitions are coalesced towards 128 MB, never below the
# cluster's parallelism, so large shuffles run tasks of a useful size while
# small ones still use every core.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints go when nothing refers to them any more, and streaming state stays off the heap.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_DIR_CONF = "linecast.output.dir"


def build_session(master: str | None = None, app_name: str = "linecast",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local-mode
    session without the setting gets a fresh private folder, so that
    ``DataFrame.checkpoint`` works in single-machine runs.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="linecast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's outputs.

    The base is ``linecast.output.dir`` when set, else a folder beside the
    session's checkpoint data. Each call returns a new path, so a run never
    touches another run's files.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        # Spark names the checkpoint folder's own subfolder per application;
        # outputs go to a sibling of that subfolder, on the same file system.
        parent = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
        base = f"{parent}/linecast-output"
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        path = os.path.normpath(path)
    return path
