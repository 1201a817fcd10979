"""Film documents and genre trends against their SQL, and tables that are replaced whole."""

from __future__ import annotations

import re
from importlib import resources

import pytest

from reelkit.operators import trends
from reelkit.plans import film_queries
from reelkit.sources.readers import read_table
from reelkit.sources.tables import read_replaced, replace_table

from .conftest import duck, normalise, spark_rows, tables_dir


def _sql(name):
    return resources.files("reelkit.operators").joinpath(f"{name}.sql").read_text()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profiles_match_sql(spark, scratch, scale):
    folder = tables_dir(scale)
    got = film_queries.film_profiles(spark, folder, scratch)
    rows = duck(_sql("film_profiles"), folder)
    expected = [(*r[:5], [tuple(t.values()) for t in r[5]], *r[6:]) for r in rows]
    assert expected and normalise(spark_rows(got)) == normalise(expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_audit_matches_sql(spark, scale):
    folder = tables_dir(scale)
    got = normalise(spark_rows(film_queries.source_audit(spark, folder)))
    assert len(got) == 8 and got == normalise(duck(_sql("source_audit"), folder))


def test_profiles_of_made_up_films(spark, scratch):
    tables = {
        "film_meta": [(1, None, "D", None, None, None, None), (2, "Own", None, "", None, None, None)],
        "film_list": [("1", "b", "x|a||x"), (" 1", "B", "(no genres listed)"), ("3", None, None), ("n/a", "t", "g")],
        "tag_names": [(7, "t"), (8, "t"), (9, "s")],
        "tag_links": [(1, 7, 2), (1, 8, 3), (1, 8, 3), (1, 9, 8), (1, 6, 9), (5, 7, 1)],
        "film_ratings": [(3, 1, 4.0), (3, 1, 5.0), (3, 2, None), (5, 2, 3.0)],
    }
    for name, rows in tables.items():
        schema = read_table(spark, tables_dir("odd"), name).schema
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.item_id: r for r in film_queries.film_profiles(spark, scratch, f"{scratch}/out").collect()}
    assert got.keys() == {1, 2, 3}
    assert (got[1].title, got[1].genres) == ("B", ["(no genres listed)", "a", "x"])
    assert [tuple(t) for t in got[1].tags] == [("s", 8), ("t", 8)]
    assert (got[2].title, got[2].genres, got[2].tags, got[2].ratings, got[2].mean_rating) == ("Own", [], [], 0, None)
    assert (got[3].title, got[3].ratings, got[3].mean_rating) == (None, 2, 4.5)


def test_trends_match_sql_in_any_time_zone(spark):
    folder = tables_dir("odd")
    expected = normalise(duck(_sql("genre_trends"), folder))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert normalise(spark_rows(film_queries.genre_trends(spark, folder))) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trends_keep_the_share_of_a_task_small(spark, monkeypatch):
    monkeypatch.setattr(trends, "TASK_ROWS", 100)
    # Made-up ratings of two films by 150 users, in two months.
    rows = [(film, user, 3.0 + film, 86400 * 31 * month) for film in (0, 1) for user in range(150) for month in (0, 1)]
    ratings = spark.createDataFrame(rows, "item_id int, user_id int, rating double, ts long")
    catalog = spark.createDataFrame([(0, "Drama"), (1, "Drama|War"), (1, "War")], "item_id int, genres string")
    found = trends.genre_trends(ratings, catalog)
    plan = found._jdf.queryExecution().executedPlan().toString()
    parts = max(6, spark.sparkContext.defaultParallelism)
    assert re.search(rf"hashpartitioning\(user_id#\d+, {parts}\), REPARTITION_BY_NUM", plan)
    expected = [(m, *of) for m in ("1970-01", "1970-02") for of in (("Drama", 300, 150, 3.5), ("War", 150, 150, 4.0))]
    assert sorted(spark_rows(found)) == expected


def test_stopped_replacement_leaves_the_old_table(spark, scratch):
    schema = "i long"
    assert read_replaced(spark, scratch, schema).count() == 0
    for i in range(3):
        replace_table(spark.createDataFrame([(i,)], schema), scratch)
        assert spark_rows(read_replaced(spark, scratch, schema)) == [(i,)]
    held = read_replaced(spark, scratch, schema)
    with pytest.raises(Exception, match="stopped"):
        replace_table(spark.range(1).selectExpr("cast(raise_error('stopped') as long) as i"), scratch)
    assert spark_rows(read_replaced(spark, scratch, schema)) == [(2,)]
    # A table may be made from its own rows.
    replace_table(held.selectExpr("i + 1 as i"), scratch)
    assert spark_rows(read_replaced(spark, scratch, schema)) == [(3,)]


def test_audit_deals_rows_out_before_it_folds_them(spark):
    audit = film_queries.source_audit(spark, tables_dir("sf0.001"))
    plan = audit._jdf.queryExecution().executedPlan().toString()
    # At least once for each of the eight sources.
    assert plan.count("REPARTITION_BY_NUM") >= 8
