"""Tag-vector similarity queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tag_similarity as ts
from ..sources.readers import read_table


def _vectors(spark, tables_dir):
    return ts.item_tag_vectors(read_table(spark, tables_dir, "tag_links"))


def item_tag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-use weights per film: ``item_id, tag_id, weight``."""
    return _vectors(spark, tables_dir)


def item_vector_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each film's tag-use vector: ``item_id, norm``."""
    return ts.item_vector_norms(_vectors(spark, tables_dir))


def similar_items_by_tags(spark: SparkSession, tables_dir: str, min_score=0.6) -> DataFrame:
    """Exact tag-vector cosine pairs above ``min_score``: ``item_id, similar_id, score``."""
    return ts.similar_items_by_tags(_vectors(spark, tables_dir), min_score)


def approx_similar_items_by_tags(
    spark: SparkSession, tables_dir: str, min_score=0.6, index_bound=None
) -> DataFrame:
    """Tag-vector pairs from an index that may be cut short; every score exact."""
    return ts.approx_similar_items_by_tags(_vectors(spark, tables_dir), min_score, index_bound)


def similar_item_lists(spark: SparkSession, tables_dir: str, min_score=0.6) -> DataFrame:
    """Nested form of the pairs: ``item_id, neighbours``."""
    return ts.neighbour_lists(similar_items_by_tags(spark, tables_dir, min_score))


def similar_items_json(spark: SparkSession, tables_dir: str, min_score=0.6) -> DataFrame:
    """Export form of the pairs: ``item_id, mid_score``."""
    return ts.similarity_export(similar_items_by_tags(spark, tables_dir, min_score))
