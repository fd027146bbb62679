"""Session helpers: a local session for tools and tests, and work folders.

Jobs that write files (CSV outputs, stored tables, stream checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
is shared by every executor.  Only a local-mode session without that
setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Work roots chosen for local sessions that name no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def local_session(app_name: str = "mediaspend", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local temporary folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
    root = _LOCAL_ROOTS.get(sc.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="mediaspend-checkpoints-")
        _LOCAL_ROOTS[sc.applicationId] = root
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "mediaspend-runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path
