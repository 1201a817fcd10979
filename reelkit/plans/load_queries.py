"""Typed loads of the raw sources in a folder of tables.

``load_*`` publish the load (valid and quarantined rows, one Parquet table
partitioned by outcome, under the session's checkpoint folder, replacing the
previous load of the same tables) and return the published valid rows.  The
``*_quarantine`` functions return the rows a load sets aside, with reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import seconds_or_null
from ..session import table_path
from ..sources import loaders
from ..sources.readers import read_table


def film_ratings_load(spark: SparkSession, tables_dir: str) -> loaders.Load:
    return loaders.load_film_ratings(read_table(spark, tables_dir, "film_ratings"))


def film_list_load(spark: SparkSession, tables_dir: str) -> loaders.Load:
    return loaders.load_film_list(read_table(spark, tables_dir, "film_list"))


def rating_log_load(spark: SparkSession, tables_dir: str) -> loaders.Load:
    return loaders.load_rating_log(read_table(spark, tables_dir, "rating_log"))


def timed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating-log rows whose ``ts`` is in Unix seconds, as a number."""
    ratings = rating_log_load(spark, tables_dir).valid
    return ratings.withColumn("ts", seconds_or_null("ts")).where("ts is not null")


def reviews_load(spark: SparkSession, tables_dir: str) -> loaders.Load:
    return loaders.load_reviews(
        read_table(spark, tables_dir, "review_train"), read_table(spark, tables_dir, "review_test")
    )


def load_film_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published half-star ratings: ``item_id, user_id, rating``."""
    return film_ratings_load(spark, tables_dir).replace(table_path(spark, "film-ratings-load", tables_dir))


def load_film_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published catalog rows with integer ids: ``item_id, title, genres``."""
    return film_list_load(spark, tables_dir).replace(table_path(spark, "film-list-load", tables_dir))


def load_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published typed rating-log rows: ``user_id, item_id, rating, ts``."""
    return rating_log_load(spark, tables_dir).replace(table_path(spark, "rating-log-load", tables_dir))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published reviews of both sets: ``source, id, sentiment, review``."""
    return reviews_load(spark, tables_dir).replace(table_path(spark, "reviews-load", tables_dir))


def film_ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star ratings set aside by the load, with their values and the reason."""
    return film_ratings_load(spark, tables_dir).quarantine


def film_list_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose id is not a 32-bit integer, as stored, with the reason."""
    return film_list_load(spark, tables_dir).quarantine


def rating_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating-log rows that failed a cast, as stored, with the reason."""
    return rating_log_load(spark, tables_dir).quarantine


def reviews_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews whose label is not 0 or 1, as stored, with the reason."""
    return reviews_load(spark, tables_dir).quarantine
