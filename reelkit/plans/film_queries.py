"""Film documents, genre trends and the audit of the sources over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, profiles, trends
from ..session import table_path
from ..sources import schemas
from ..sources.readers import read_table
from ..sources.tables import read_replaced, replace_table
from .load_queries import film_list_load, film_ratings_load, timed_ratings


def film_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One search document a film, written to ``out_dir`` in place of the last ones.

    ``out_dir`` defaults to a folder under the session's checkpoint folder.
    """
    documents = profiles.film_profiles(
        read_table(spark, tables_dir, "film_meta"),
        film_list_load(spark, tables_dir).valid,
        read_table(spark, tables_dir, "tag_names"),
        read_table(spark, tables_dir, "tag_links"),
        film_ratings_load(spark, tables_dir).valid,
    )
    out_dir = out_dir or table_path(spark, "film-profiles", tables_dir)
    replace_table(documents, out_dir)
    return read_replaced(spark, out_dir, documents.schema)


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of every genre in every month: ``month, genre, ratings, raters, mean_rating``."""
    return trends.genre_trends(timed_ratings(spark, tables_dir), film_list_load(spark, tables_dir).valid)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, invalid, unknown and contradictory rows of every source."""
    return audit.source_audit({name: read_table(spark, tables_dir, name) for name in schemas.BY_TABLE})
