"""Spark session settings and the shared work folder.

Every job in this package is a DataFrame plan; the session settings here are the
ones the plans rely on:

* ``spark.sql.session.timeZone=UTC`` so that wall-clock timestamps written without
  a zone never shift between machines.
* Adaptive query execution with partition coalescing and skew-join splitting, so a
  sentinel order UUID that carries a large share of the status log is split at
  run time instead of landing in one task.
* Parquet timestamps are read as ``TIMESTAMP_NTZ`` (no zone), the warehouse's type.

Jobs that must cut lineage or keep state (key assignment, staging tables, stream
checkpoints, snapshots) write under the folder named by ``spark.checkpoint.dir``.
On a cluster that folder is shared storage; it is read from the session and never
replaced by a machine-local default.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "partledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.parquet.inferTimestampNTZ.enabled"):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder that ``spark.checkpoint.dir`` names, or the one set on the context.

    Without either, a session on one machine (local mode) gets a scratch folder for its
    lifetime. On a cluster that is an error: executors do not share their local disks.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder there when the session is started")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
