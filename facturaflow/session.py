"""Spark session defaults and the shared folder for checkpoints and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per key: urls, requests, worklist keys) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap, and
    # changelog checkpointing uploads only the changed keys per micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Answers that repeat a key are JSON all the same; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # POSTs are not idempotent: never run two copies of one task.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "facturaflow",
                  conf: dict[str, str] | None = None, checkpoint_dir: str | None = None
                  ) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC clock, AQE).

    ``checkpoint_dir`` is the folder for checkpoints and staged tables, which driver and
    executors must share; it can also be given as ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(conf or {})}
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:  # a session that runs already takes no new setting
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    That is the setting ``spark.checkpoint.dir``, or the folder the context was given.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("this job stages data: pass checkpoint_dir to build_session or set "
                           "spark.checkpoint.dir to a folder that driver and executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
