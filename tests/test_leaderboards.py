"""Leaderboards: exact agreement with SQL over the test tables, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelkit.operators import leaderboards as lb
from reelkit.plans import leaderboard_queries as q

from .conftest import duck, normalise, spark_rows, tables_dir

QUERIES = [
    "top_rated",
    "latest_added",
    "most_rated",
    "most_rated_by_users",
    "top_rated_per_tag",
    "rating_counts",
    "distinct_ratings",
    "added_days",
    "item_added_date",
    "tagged_items",
    "tag_max_rating",
]


# Hand-sized tables; every value is made up for the test.
ITEMS = [
    (1, "A", 5.0, "2020-03-01T10:00:00"),
    (2, "B", 5.0, "2020-03-01T23:59:59"),
    (3, "C", 4.5, "2019-12-31T00:00:00"),
    (4, "D", 3.0, None),
    (5, "E", None, "2018-01-01T00:00:00"),
]
RATINGS = [(1, 99), (2, 99), (3, 99), (4, 99), (1, 3), (1, 3), (2, 3), (1, 1), (2, 1), (1, 2), (3, 2)]
TAGS = [(10, "fun"), (11, "dark"), (12, "void"), (13, "unused")]
LINKS = [(1, 10, 1), (2, 10, 1), (3, 10, 50), (3, 11, 1), (4, 11, 9), (5, 12, 1), (99, 11, 1), (1, 77, 1)]


@pytest.fixture()
def small(spark):
    items = spark.createDataFrame(
        ITEMS, "item_id BIGINT, title STRING, avg_rating DOUBLE, date_added STRING"
    )
    ratings = spark.createDataFrame(
        [(u, i, 3.0) for u, i in RATINGS], "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )
    tags = spark.createDataFrame(TAGS, "tag_id BIGINT, tag STRING")
    links = spark.createDataFrame(LINKS, "item_id BIGINT, tag_id BIGINT, num BIGINT")
    return items, ratings, tags, links


def test_top_rated_counts_distinct_values(small):
    items = small[0]
    assert normalise(spark_rows(lb.top_rated(items, 2))) == normalise(
        [(5.0, "A"), (5.0, "B"), (4.5, "C")]
    )
    assert normalise(spark_rows(lb.top_rated(items, 10))) == normalise(
        [(5.0, "A"), (5.0, "B"), (4.5, "C"), (3.0, "D")]
    )


def test_latest_added_ignores_time_of_day(small):
    got = spark_rows(lb.latest_added(small[0], 1))
    assert normalise(got) == normalise([("2020-03-01", "A"), ("2020-03-01", "B")])


def test_most_rated_keeps_orphan_slot_and_tie_rule(small):
    items, ratings = small[0], small[1]
    assert spark_rows(lb.most_rated(ratings, items, 2)) == [(3, "C")]
    assert normalise(spark_rows(lb.most_rated(ratings, items, 3))) == normalise(
        [(3, "C"), (2, "A")]
    )


def test_most_rated_by_users_counts_each_user_once(small):
    items, ratings = small[0], small[1]
    # Item 3 has three rows from two users; item 99 has four users.
    got = dict((t, c) for c, t in spark_rows(lb.most_rated_by_users(ratings, items, 4)))
    assert got == {"C": 2, "A": 2, "B": 2}


def test_top_rated_per_tag_keeps_ties(small):
    items, _, tags, links = small
    got = spark_rows(lb.top_rated_per_tag(links, tags, items))
    assert normalise(got) == normalise(
        [("dark", 4.5, "C"), ("fun", 5.0, "A"), ("fun", 5.0, "B")]
    )


def test_date_without_t_stays_whole(spark):
    items = spark.createDataFrame(
        [Row(item_id=1, date_added="2021-05-01 10:00:00"), Row(item_id=2, date_added=None)],
        "item_id BIGINT, date_added STRING",
    )
    got = dict(spark_rows(lb.item_added_date(items)))
    assert got == {1: "2021-05-01 10:00:00", 2: None}


def test_distinct_ratings_rank_across_partitions(spark):
    values = spark.createDataFrame(
        [(float(v) / 7,) for v in range(500)] * 2 + [(None,)], "avg_rating DOUBLE"
    ).repartition(5)
    got = sorted(spark_rows(lb.distinct_ratings(values)), key=lambda r: r[1])
    assert [r[1] for r in got] == list(range(1, 501))
    assert [r[0] for r in got] == sorted((float(v) / 7 for v in range(500)), reverse=True)


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(200_000).select((F.col("id") / 7).alias("avg_rating"))
        ranked = lb.distinct_ratings(values)
        wrong = ranked.where(F.col("rank") != 200_000 - F.round(F.col("rating") * 7))
        assert (ranked.count(), wrong.count()) == (200_000, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_raters_within_error(spark, scale):
    folder = tables_dir(scale)
    exact = dict(duck("SELECT item_id, count(DISTINCT user_id) FROM film_ratings GROUP BY 1", folder))
    approx = dict(spark_rows(q.approx_raters_per_item(spark, folder)))
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
