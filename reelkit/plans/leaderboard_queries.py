"""Leaderboard queries over a folder of tables (one ``<name>.parquet`` each).

Each function takes a session and the folder, reads only the tables it needs
with their declared schemas, and returns the lazy result; nothing runs until
the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import leaderboards as lb
from ..sources.readers import read_table


def _items(spark, tables_dir):
    return read_table(spark, tables_dir, "film_meta")


def _ratings(spark, tables_dir):
    return read_table(spark, tables_dir, "film_ratings")


def _links(spark, tables_dir):
    return read_table(spark, tables_dir, "tag_links")


def _tags(spark, tables_dir):
    return read_table(spark, tables_dir, "tag_names")


def top_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Films holding one of the k highest distinct stored ratings: ``rating, title``."""
    return lb.top_rated(_items(spark, tables_dir), k)


def latest_added(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Films added on one of the k latest catalog days: ``date, title``."""
    return lb.latest_added(_items(spark, tables_dir), k)


def most_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k films with the most rating rows: ``count, title``."""
    return lb.most_rated(_ratings(spark, tables_dir), _items(spark, tables_dir), k)


def most_rated_by_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k films rated by the most distinct users: ``count, title``."""
    return lb.most_rated_by_users(_ratings(spark, tables_dir), _items(spark, tables_dir), k)


def top_rated_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag text, the films tied at its best stored rating: ``tag, rating, title``."""
    return lb.top_rated_per_tag(
        _links(spark, tables_dir), _tags(spark, tables_dir), _items(spark, tables_dir)
    )


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per film: ``item_id, count``."""
    return lb.rating_counts(_ratings(spark, tables_dir))


def approx_raters_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per film: ``item_id, raters``."""
    return lb.approx_raters_per_item(_ratings(spark, tables_dir))


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored ratings with their dense rank: ``rating, rank``."""
    return lb.distinct_ratings(_items(spark, tables_dir))


def added_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog days with their film counts: ``date, films``."""
    return lb.added_days(_items(spark, tables_dir))


def item_added_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's catalog day: ``item_id, date``."""
    return lb.item_added_date(_items(spark, tables_dir))


def tagged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved tag links: ``item_id, tag_id, tag, num, rating, title``."""
    return lb.tagged_items(
        _links(spark, tables_dir), _tags(spark, tables_dir), _items(spark, tables_dir)
    )


def tag_max_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best stored rating per tag text: ``tag, max_rating``."""
    return lb.tag_max_rating(
        _links(spark, tables_dir), _tags(spark, tables_dir), _items(spark, tables_dir)
    )
