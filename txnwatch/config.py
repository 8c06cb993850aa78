"""Session settings and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows of one account above which its ordering is split into time chunks (see
# operators.sequence).  A setting, so a cluster can size it to executor memory.
ROWS_PER_CHUNK_KEY = "txnwatch.sequence.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 4_000_000

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "txnwatch", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC clock, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Taken from the SparkContext checkpoint directory, else from ``spark.checkpoint.dir``,
    else, in local mode only, a new temporary folder.  On a cluster one of the two must be set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="txnwatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root for one run's output or state."""
    return f"{checkpoint_root(spark)}/txnwatch/{label}-{uuid.uuid4().hex[:12]}"
