"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = [
    "film_meta",
    "film_ratings",
    "tag_names",
    "tag_links",
    "film_list",
    "rating_log",
    "review_train",
    "review_test",
]


def tables_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.001``, ``sf0.01``, ...)."""
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reelkit-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh local folder for files a test writes."""
    return tempfile.mkdtemp(prefix="reelkit-test-")


def duck(sql: str, folder: str):
    """Run ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def normalise(rows):
    """Rows as a sorted list of tuples with floats rounded, for multiset equality."""
    out = [tuple(_norm_value(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
