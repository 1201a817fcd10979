"""Writers for the job outputs.

``write_report_csv`` publishes a small sorted report as one named, headerless
CSV file; ``write_csv_parts`` writes a large result in parallel, keeping every
row; ``write_predictions_csv`` writes a headed CSV with quoting off; and
``write_table`` replaces a Parquet table.  All text is written verbatim:
doubled quotes (RFC 4180) where quoting is on, and no blank trimming.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame


def _csv_writer(df: DataFrame, header: bool):
    return (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )


def _hadoop(spark, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath, jpath.getFileSystem(conf)


def write_report_csv(df: DataFrame, out_dir: str, name: str, order_by: list[Column]) -> str:
    """Write ``df`` sorted by ``order_by`` as the single file ``out_dir/name.csv``.

    A report has few rows as a rule, but ties can make it long.  So the rows are
    sorted by ranges, in parallel, into a staging folder, and the sorted parts
    are appended to one file, a buffer at a time.  It then replaces any earlier
    ``name.csv`` in one rename, and the staging folder, which this call created,
    is removed: no part files or staging folders are left behind.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    target = f"{out_dir.rstrip('/')}/{name}.csv"
    _csv_writer(df.orderBy(*order_by), header=False).csv(staging)

    jvm, conf, jstaging, fs = _hadoop(spark, staging)
    # Part files are numbered in the order of their ranges.
    parts = sorted(
        status.getPath().getName()
        for status in fs.listStatus(jstaging)
        if status.getPath().getName().startswith("part-")
    )
    jtarget = jvm.org.apache.hadoop.fs.Path(target)
    source = jvm.org.apache.hadoop.fs.Path(f"{staging}/whole.csv")
    whole = fs.create(source, True)
    for part in parts:
        rows = fs.open(jvm.org.apache.hadoop.fs.Path(jstaging, part))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(rows, whole, conf, False)
        rows.close()
    whole.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jtarget.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(source, jtarget, overwrite)
    fs.delete(jstaging, True)
    # A local filesystem moves the part file's checksum sidecar along with it;
    # the published report is the one file.
    sidecar = jvm.org.apache.hadoop.fs.Path(jtarget.getParent(), f".{name}.csv.crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)
    return target


def write_csv_parts(df: DataFrame, out_dir: str) -> None:
    """Write every row of ``df`` as headerless CSV part files, in parallel."""
    _csv_writer(df, header=False).csv(out_dir)


def write_predictions_csv(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` as CSV part files with a header and quoting off.

    Values are written as stored: literal quote marks in ids stay, and there
    is no index column.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
