"""Where the library keeps intermediate tables.

Jobs that cut lineage or stage intermediate results write them under the
shared folder the cluster names in ``spark.checkpoint.dir``; a machine-local
temporary folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured, rather than guessing a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "intermediate tables (for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for ``label``."""
    return f"{checkpoint_root(spark)}/reelkit-{label}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint root of table ``name`` made from ``source``.

    It is the same in every run, so a run replaces what the last one wrote.
    """
    return f"{checkpoint_root(spark)}/reelkit-{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, required: bool = True) -> None:
    """Make ``DataFrame.checkpoint`` (and ML checkpoints) use the shared folder.

    With ``required=False`` a session without a configured folder is left
    as it is; the iterative ML solvers then simply do not checkpoint.
    """
    if spark.sparkContext.getCheckpointDir():
        return
    if not required and not spark.conf.get("spark.checkpoint.dir", None):
        return
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
