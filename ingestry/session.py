"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ingestry") -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time; the
    session zone is UTC so that instants print as UTC wall-clock time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` is read from the session.  Only a local session
    without that setting gets a fresh private folder, so that jobs can still
    cut lineage and write intermediate tables; on a cluster the setting must
    name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for it")
    path = tempfile.mkdtemp(prefix="ingestry-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's written tables, under the
    checkpoint root.  Nothing else writes there."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
