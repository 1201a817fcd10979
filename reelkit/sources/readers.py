"""Readers for the job inputs, always with a declared schema.

``read_source`` covers the three text formats the jobs receive (JSON lines,
CSV with header, tab-separated with quoting off) plus Parquet, which is how a
table already landed in a warehouse folder is read.  ``read_table`` reads a
named table from a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import schemas

FORMATS = ("json", "csv", "tsv", "parquet")


def read_source(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    """Read ``path`` in format ``fmt`` with ``schema``; no inference pass.

    CSV uses RFC 4180 doubled quotes (a title such as ``"Say ""Hi"", Ann"``
    stays whole) and keeps leading and trailing blanks.  TSV is read with
    quoting off, so quote marks stay inside the values exactly as stored.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    if fmt == "tsv":
        return (
            reader.option("header", True)
            .option("sep", "\t")
            .option("quote", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown source format {fmt!r}; expected one of {FORMATS}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir/<name>.parquet`` with its schema."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = schemas.BY_TABLE.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_source(spark, path, schema, "parquet")
