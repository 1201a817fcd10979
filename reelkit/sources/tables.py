"""Tables that a job replaces as a whole, readable at any time.

A table's folder holds two copies and a small file that names the current one.
A job writes the other copy and switches the name once the write has finished:
if it stops before that, readers keep the old rows, and a reader who has begun
can finish while the next version is written.  A table takes one writer at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .sinks import _hadoop

_CURRENT = "_current"
_COPIES = ("copy-a", "copy-b")


def _current(spark: SparkSession, folder: str) -> str | None:
    """The name of the copy that readers see, or None before the first write."""
    jvm, _, path, fs = _hadoop(spark, f"{folder}/{_CURRENT}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_table(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Make ``df`` the content of the table in ``folder``.

    ``df`` may read the table itself.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    copy = _COPIES[1] if _current(spark, folder) == _COPIES[0] else _COPIES[0]
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/{copy}")
    jvm, conf, new, fs = _hadoop(spark, f"{folder}/_next-{uuid.uuid4().hex[:12]}")
    stream = fs.create(new, True)
    stream.write(copy.encode())
    stream.close()
    current = jvm.org.apache.hadoop.fs.Path(f"{folder}/{_CURRENT}")
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(current.toUri(), conf).rename(new, current, options)


def read_replaced(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows last written to ``folder`` by ``replace_table``; none before that."""
    folder = folder.rstrip("/")
    copy = _current(spark, folder)
    if copy is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{copy}")
