"""Session helpers: where jobs keep their output and checkpoints.

Every job that writes files writes into a fresh folder below a *work root*. The work root is the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), unless ``quire.work.dir`` overrides it. Nothing here ever
falls back to a machine-local temporary folder: on a cluster every executor must see the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "quire.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a target, using the session's configured root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/quire-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path below the work root, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
