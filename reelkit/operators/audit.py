"""Counts of what is wrong with the sources, one row a source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import int32_or_null
from ..sources import loaders

# What each column counts; a check that a source has no use for is null.
CHECKS = ("repeated", "invalid", "unknown_film", "unknown_tag", "conflicts")

_KEYS = {
    "film_ratings": ["item_id", "user_id"],
    "tag_links": ["item_id", "tag_id"],
    "review_train": ["id"],
    "review_test": ["id"],
}
_LOADERS = {
    "film_ratings": loaders.load_film_ratings,
    "film_list": loaders.load_film_list,
    "rating_log": loaders.load_rating_log,
}
_FILM = {
    "film_ratings": F.col,
    "tag_links": F.col,
    "film_list": lambda _: int32_or_null("movie_id"),
    "rating_log": lambda _: int32_or_null("movie_id"),
}


def _unknown(rows: DataFrame, column: Column, known: DataFrame, key: str) -> DataFrame:
    """One row: how many of ``rows`` have an id that ``known`` lacks; null ids don't count.

    Ids are counted before they are looked up, so a very common one is one row.
    """
    ids = rows.groupBy(column.alias("id")).agg(F.count(F.lit(1)).alias("n")).where("id is not null")
    missing = ids.join(known.select(F.col(key).alias("id")).distinct(), "id", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def _invalid(name: str, tables: dict[str, DataFrame]) -> DataFrame | None:
    if name == "review_train":
        # The loader takes both sets; the unlabelled one has nothing to check.
        load = loaders.load_reviews(tables[name], tables["review_test"].limit(0))
    elif name in _LOADERS:
        load = _LOADERS[name](tables[name])
    else:
        return None
    return load.quarantine.agg(F.count(F.lit(1)).alias("n"))


def source_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``rows`` and the counts of ``CHECKS`` for each of ``tables``, by name.

    * ``repeated``: rows beyond the first of those equal in all columns.
    * ``invalid``: rows that the source's typed load sets aside.
    * ``unknown_film``, ``unknown_tag``: rows whose film is not in ``film_meta``,
      or whose tag is not in ``tag_names``.
    * ``conflicts``: keys with several different rows.

    Nulls are equal to each other.  Equal rows are folded first, so one more copy
    of a row changes ``rows`` and ``repeated`` alone.
    """
    found = []

    def add(name: str, check: str, counted: DataFrame | None) -> None:
        if counted is not None:
            labels = F.lit(name).alias("source"), F.lit(check).alias("check")
            found.append(counted.select(*labels, F.col("n").cast("bigint")))

    for name, rows in tables.items():
        # Few rows are equal, so folding them where they are read would only fill memory
        # with a whole file's rows.  Dealt out by key, they are shuffled once for all counts.
        # An explicit number of partitions is kept by adaptive execution.
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.repartition(parts, *_KEYS.get(name, rows.columns))
        folded = dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        copies = folded.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("different")
        )
        add(name, "rows", copies.select(F.col("rows").alias("n")))
        add(name, "repeated", copies.select((F.col("rows") - F.col("different")).alias("n")))
        add(name, "invalid", _invalid(name, tables))
        if name in _FILM:
            add(name, "unknown_film", _unknown(rows, _FILM[name]("item_id"), tables["film_meta"], "item_id"))
        if name == "tag_links":
            add(name, "unknown_tag", _unknown(rows, F.col("tag_id"), tables["tag_names"], "tag_id"))
        if name in _KEYS:
            of_key = folded.groupBy(*_KEYS[name]).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            add(name, "conflicts", of_key.agg(F.count(F.lit(1)).alias("n")))
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    return counts.groupBy("source").pivot("check", ["rows", *CHECKS]).agg(F.first("n"))
