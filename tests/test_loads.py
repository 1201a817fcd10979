"""Typed loads: agreement with SQL, quarantine completeness and file round trips."""

from __future__ import annotations

import os
from importlib import resources

import pytest
from pyspark.sql import functions as F

from reelkit.plans import candidate_queries as cq
from reelkit.plans import load_queries as ld
from reelkit.session import table_path
from reelkit.sources import loaders, readers, schemas, sinks

from .conftest import duck, normalise, spark_rows, tables_dir


def _sql(package, name):
    return resources.files(package).joinpath(f"{name}.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,module,package",
    [
        ("load_film_ratings", ld, "reelkit.sources"),
        ("load_film_list", ld, "reelkit.sources"),
        ("load_rating_log", ld, "reelkit.sources"),
        ("load_reviews", ld, "reelkit.sources"),
        ("film_ratings_quarantine", ld, "reelkit.sources"),
        ("film_list_quarantine", ld, "reelkit.sources"),
        ("rating_log_quarantine", ld, "reelkit.sources"),
        ("reviews_quarantine", ld, "reelkit.sources"),
        ("catalog_candidates", cq, "reelkit.operators"),
        ("distinct_raters", cq, "reelkit.operators"),
    ],
)
def test_matches_sql(spark, name, module, package, scale):
    folder = tables_dir(scale)
    got = spark_rows(getattr(module, name)(spark, folder))
    assert normalise(got) == normalise(duck(_sql(package, name), folder))


@pytest.mark.parametrize(
    "loader,table",
    [
        (ld.film_ratings_load, "film_ratings"),
        (ld.film_list_load, "film_list"),
        (ld.rating_log_load, "rating_log"),
        (ld.reviews_load, None),
    ],
)
def test_every_row_lands_once(spark, loader, table):
    folder = tables_dir("odd")
    load = loader(spark, folder)
    if table is None:
        total = sum(
            readers.read_table(spark, folder, t).count() for t in ("review_train", "review_test")
        )
    else:
        total = readers.read_table(spark, folder, table).count()
    assert load.valid.count() + load.quarantine.count() == total


def test_rating_log_casts(spark):
    # Made-up rating-log text covering each kind of malformed value.
    raw = spark.createDataFrame(
        [
            (" 12 ", "7", " 3.5", "1"),
            ("u12", "7", "3.5", "2"),
            ("", "7", "3.5", "3"),
            ("5", "12a", "3.5", "4"),
            ("5", "2147483648", "3.5", "5"),
            ("5", "-3", "NaN", "6"),
            ("5", "+3", "Infinity", "7"),
            ("5", "3", "3,5", "8"),
            ("5", "3", "4.0.1", "9"),
            ("5", "3", None, "10"),
            ("5", "3", "-", "11"),
            ("5", "3", "10", "12"),
            ("5", "1e3", "1", "13"),
        ],
        schemas.RATING_LOG,
    )
    load = loaders.load_rating_log(raw)
    assert sorted(spark_rows(load.valid)) == sorted([(12, 7, 3.5, "1"), (5, 3, 10.0, "12")])
    reasons = dict((r["ts"], r["reason"]) for r in load.quarantine.collect())
    assert set(reasons) == {str(i) for i in range(2, 12)} | {"13"}
    assert load.quarantine.where(F.col("ts") == "2").first()["user_id"] == "u12"


def test_film_ratings_half_steps(spark):
    raw = spark.createDataFrame(
        [(1, 1, 0.5), (1, 2, 5.0), (1, 3, 0.0), (1, 4, 5.5), (1, 5, 3.7), (1, 6, None),
         (1, 7, float("nan")), (1, 8, -1.0), (1, 1, 0.5)],
        schemas.FILM_RATINGS,
    )
    load = loaders.load_film_ratings(raw)
    assert sorted(spark_rows(load.valid)) == [(1, 1, 0.5), (1, 1, 0.5), (1, 2, 5.0)]
    assert load.quarantine.count() == 6


def test_write_load_partitions_by_outcome(spark, scratch):
    load = ld.rating_log_load(spark, tables_dir("odd"))
    out = os.path.join(scratch, "rating_log")
    load.write(out)
    load.write(out)
    back = spark.read.parquet(out)
    assert back.where("outcome = 'valid'").count() == load.valid.count()
    assert back.where("outcome = 'quarantine'").count() == load.quarantine.count()


def test_csv_doubled_quotes_and_tsv_literal_quotes(spark, scratch):
    csv_path = os.path.join(scratch, "films.csv")
    with open(csv_path, "w") as f:
        # A made-up catalog row whose title holds doubled quotes and a comma.
        f.write('movie_id,title,genres\n1,"Say ""Hi"", Ann (1999)",Drama\n 2 , Plain ,x\n')
    rows = readers.read_source(spark, csv_path, schemas.FILM_LIST, "csv").collect()
    assert rows[0]["title"] == 'Say "Hi", Ann (1999)'
    assert rows[1]["movie_id"] == " 2 " and rows[1]["title"] == " Plain "
    tsv_path = os.path.join(scratch, "reviews.tsv")
    with open(tsv_path, "w") as f:
        # A made-up review row with literal quote marks around id and text.
        f.write('id\treview\n"1_9"\t"Quoted \\"text\\" stays"\n')
    row = readers.read_source(spark, tsv_path, schemas.REVIEW_TEST, "tsv").first()
    assert row["id"] == '"1_9"' and row["review"] == '"Quoted \\"text\\" stays"'


def test_json_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "meta.json")
    with open(path, "w") as f:
        f.write('{"item_id": 1, "title": "A", "ext_id": "007", "avg_rating": 4.5}\n')
    row = readers.read_source(spark, path, schemas.FILM_META, "json").first()
    assert row["ext_id"] == "007" and row["avg_rating"] == 4.5


def test_report_csv_single_file_replaced(spark, scratch):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(100)], "n INT, title STRING").repartition(4)
    out = os.path.join(scratch, "reports")
    for _ in range(2):
        sinks.write_report_csv(df, out, "numbers", [F.desc("n"), F.asc("title")])
    assert os.listdir(out) == ["numbers.csv"]
    lines = open(os.path.join(out, "numbers.csv")).read().splitlines()
    assert lines == [f"{i},t{i}" for i in range(99, -1, -1)]


def test_csv_parts_keep_every_row(spark, scratch):
    df = spark.createDataFrame([(i, "x") for i in range(100)], "n INT, s STRING").repartition(4)
    out = os.path.join(scratch, "parts")
    sinks.write_csv_parts(df, out)
    assert spark.read.schema("n INT, s STRING").csv(out).count() == 100


def test_report_csv_text_verbatim(spark, scratch):
    # Made-up titles with quotes, commas, blanks and accents.
    titles = ['Say "Hi", Ann (1999)', " padded ", "Café, the (2001)", "", None]
    df = spark.createDataFrame(
        [(float(i), t) for i, t in enumerate(titles)], "rating DOUBLE, title STRING"
    )
    out = os.path.join(scratch, "verbatim")
    sinks.write_report_csv(df, out, "report", [F.desc("rating")])
    text = open(os.path.join(out, "report.csv"), encoding="utf-8").read()
    assert '"Say ""Hi"", Ann (1999)"' in text
    back = (
        spark.read.schema("rating DOUBLE, title STRING")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(os.path.join(out, "report.csv"))
        .collect()
    )
    got = {r["rating"]: r["title"] for r in back}
    assert got[0.0] == 'Say "Hi", Ann (1999)'
    assert got[1.0] == " padded "
    assert got[2.0] == "Café, the (2001)"
    assert [r["rating"] for r in back] == [4.0, 3.0, 2.0, 1.0, 0.0]


def test_load_of_an_empty_table(spark, scratch):
    raw = readers.read_table(spark, tables_dir("odd"), "rating_log").limit(0)
    load = loaders.load_rating_log(raw)
    load.write(os.path.join(scratch, "load"))
    valid = loaders.published_valid(load, os.path.join(scratch, "load"))
    assert (valid.count(), valid.columns) == (0, ["user_id", "item_id", "rating", "ts"])


def test_load_replaces_the_previous_one(spark, scratch):
    """A second load of the same folder takes the place of the first."""
    # Made-up ratings; the second load finds one more row.
    rows = spark.createDataFrame([(1, 2, 3.5)], schemas.FILM_RATINGS)
    rows.write.parquet(f"{scratch}/film_ratings.parquet")
    first = ld.load_film_ratings(spark, scratch)
    assert first.count() == 1
    rows.write.mode("append").parquet(f"{scratch}/film_ratings.parquet")
    assert ld.load_film_ratings(spark, scratch).count() == 2
    # Readers of the first load can finish.
    assert first.count() == 1
    folder = table_path(spark, "film-ratings-load", scratch)
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == ["_current", "copy-a", "copy-b"]
