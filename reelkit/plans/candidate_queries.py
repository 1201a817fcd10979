"""Users and catalog films that recommendation draws from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import factorization as fz
from .load_queries import film_list_load, rating_log_load


def catalog_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid catalog ids: ``item_id``."""
    return fz.catalog_candidates(film_list_load(spark, tables_dir).valid)


def distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a valid rating: ``user_id``."""
    return fz.distinct_raters(rating_log_load(spark, tables_dir).valid)
