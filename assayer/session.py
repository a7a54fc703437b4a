"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach; lineage cuts, stream checkpoints and result tables live there.
    Only when a local session leaves it unset is a fresh folder created and
    registered, so that later calls agree on it; on a cluster that is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="assayer-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the shared folder for one run's files."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    """True for plain file-system paths (no ``scheme://``)."""
    return "://" not in path or path.startswith("file://")


def local_path(path: str) -> str:
    """Strip a ``file://`` scheme, for the few helpers that use the OS directly."""
    return path[len("file://"):] if path.startswith("file://") else path
