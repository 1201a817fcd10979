"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the checkpoint folder, cut off from what made them.

    The folder is the one in ``spark.checkpoint.dir``, which all executors
    share.  Only where that is unset, as in a local session, a new temporary
    folder takes its place.
    """
    spark = rows.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return rows.checkpoint()


def checkpointed_by(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` dealt out by ``column`` and written; joins and groups on it leave them in place."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # The plan of an adaptive query does not tell how its rows are dealt out.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(rows.repartition(parts, column))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
