"""Session helpers: building a session for local runs and locating shared storage.

Jobs that write tables or checkpoints put them under the folder named by the
session's ``spark.checkpoint.dir`` (a shared, cluster-visible location in
production). Only in a local session without that setting is a fresh temporary
folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "matchlake") -> SparkSession:
    """Return a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise a local
    session makes a new temporary folder and sets it as the checkpoint folder,
    so later calls share it; on a cluster, whose machines would not see that
    folder, the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir() returns a per-application child; use its parent.
        return os.path.dirname(current.rstrip("/")).replace("file:", "", 1)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="matchlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
