"""Catalog leaderboards: top rated, latest added, most rated and best per tag.

Inputs use the declared schemas of ``reelkit.sources.schemas``: ``items`` is
the item metadata (``item_id, title, date_added, avg_rating, ...``),
``ratings`` the star ratings (``item_id, user_id, rating``), ``tags`` the tag
dictionary (``tag_id, tag``) and ``links`` the item-tag bridge
(``item_id, tag_id, num``).

Plan notes
----------
* Every "top k" is taken over a small aggregate (distinct values or one count
  per item) with ``orderBy(...).limit(k)``, which Spark plans as a per-partition
  top-k followed by a merge of k rows per partition; no global sort.
* The chosen k values or k items are joined back with an explicit broadcast:
  their size is bounded by k.
* Counts use hash aggregation with map-side partial aggregation, so a film
  holding a large share of all ratings adds one partial row per task, not a
  hot shuffle partition.
* Best-per-tag finds each tag's maximum with a partial aggregation and joins
  it back on (tag, rating); no window collects a whole tag into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import catalog_day
from ..functions.ranking import dense_rank_desc


def top_rated(items: DataFrame, k: int = 10) -> DataFrame:
    """Every item whose stored average rating is one of the k highest values.

    The limit applies to distinct values, so ties make the result longer than
    k rows.  Null ratings never appear; there is no minimum vote count.
    Columns: ``rating, title``.
    """
    top = (
        items.select(F.col("avg_rating").alias("rating"))
        .where(F.col("rating").isNotNull())
        .distinct()
        .orderBy(F.desc("rating"))
        .limit(k)
    )
    return (
        items.select(F.col("avg_rating").alias("rating"), "title")
        .join(F.broadcast(top), "rating", "left_semi")
    )


def item_added_date(items: DataFrame) -> DataFrame:
    """Each item's catalog day: the added-date text before its first ``T``.

    Columns: ``item_id, date`` (null when the added date is null).
    """
    return items.select("item_id", catalog_day("date_added").alias("date"))


def added_days(items: DataFrame) -> DataFrame:
    """Distinct catalog days with the number of items added on each.

    Columns: ``date, films``.
    """
    return (
        item_added_date(items)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("films"))
    )


def latest_added(items: DataFrame, k: int = 10) -> DataFrame:
    """Every item added on one of the k latest distinct catalog days.

    Days compare as text in binary order and are never parsed; the time of
    day is ignored, so all items of a chosen day appear.  Columns:
    ``date, title``.
    """
    dated = items.select(catalog_day("date_added").alias("date"), "title")
    top = (
        dated.select("date")
        .where(F.col("date").isNotNull())
        .distinct()
        .orderBy(F.desc("date"))
        .limit(k)
    )
    return dated.join(F.broadcast(top), "date", "left_semi")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per item, repeats and invalid ratings included.

    Columns: ``item_id, count``.
    """
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Number of distinct users who rated each item.  Columns: ``item_id, count``."""
    return ratings.groupBy("item_id").agg(F.countDistinct("user_id").alias("count"))


def top_counts_with_titles(counts: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest ``count`` rows (ties to the lower item_id), titled.

    The k items are chosen before the title lookup, so an item missing from
    the metadata keeps its place and yields no row.  Columns: ``count, title``.
    """
    top = counts.orderBy(F.desc("count"), F.asc("item_id")).limit(k)
    return items.select("item_id", "title").join(F.broadcast(top), "item_id").select(
        "count", "title"
    )


def most_rated(ratings: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the most rating rows, with their titles.

    Every row counts: repeats, re-ratings and null or out-of-range ratings.
    Columns: ``count, title``.
    """
    return top_counts_with_titles(rating_counts(ratings), items, k)


def most_rated_by_users(ratings: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k items rated by the most distinct users, with their titles.

    Columns: ``count, title``.
    """
    return top_counts_with_titles(rater_counts(ratings), items, k)


def approx_raters_per_item(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct users per item.

    Uses the Apache DataSketches HLL sketch (``hll_sketch_agg``): small
    cardinalities are kept as lists of hashed coupons and counted nearly
    exactly, large ones in 2^``lg_config_k`` registers (relative standard
    error about 0.8 % at 14).  Sketches merge map-side, so a film with a
    tenth of all ratings costs one sketch per task.  Columns: ``item_id,
    raters``.
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
        .cast("bigint")
        .alias("raters")
    )


def distinct_ratings(items: DataFrame) -> DataFrame:
    """Distinct stored average ratings with their dense rank, 1 for the highest.

    Columns: ``rating, rank``.
    """
    return dense_rank_desc(items.select(F.col("avg_rating").alias("rating")), "rating")


def tagged_items(links: DataFrame, tags: DataFrame, items: DataFrame) -> DataFrame:
    """Tag links resolved to tag text, title and stored rating.

    Links to unknown tags or items drop out; repeated links stay repeated.
    Columns: ``item_id, tag_id, tag, num, rating, title``.
    """
    return (
        links.join(tags, "tag_id")
        .join(items.select("item_id", F.col("avg_rating").alias("rating"), "title"), "item_id")
        .select("item_id", "tag_id", "tag", "num", "rating", "title")
    )


def tag_max_rating(links: DataFrame, tags: DataFrame, items: DataFrame) -> DataFrame:
    """Highest stored rating among the items linked to each tag text.

    Tag ids with the same text merge.  Columns: ``tag, max_rating``.
    """
    return (
        tagged_items(links, tags, items)
        .groupBy("tag")
        .agg(F.max("rating").alias("max_rating"))
    )


def top_rated_per_tag(links: DataFrame, tags: DataFrame, items: DataFrame) -> DataFrame:
    """For each tag text, the linked items tied at its highest stored rating.

    Groups are by tag text exactly as stored.  Ties all stay, repeated links
    give repeated rows, ``num`` is ignored and a tag whose ratings are all
    null vanishes.  Columns: ``tag, rating, title``.
    """
    rows = tagged_items(links, tags, items).select("tag", "rating", "title")
    best = rows.groupBy("tag").agg(F.max("rating").alias("rating"))
    return rows.join(best, ["tag", "rating"]).select("tag", "rating", "title")
