"""Connected components of a link table, by distributed union-find.

Every round joins each node's larger neighbours, then its smaller ones, to the
smallest node it knows (the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  The links shrink to one
star around each component's smallest node within a few rounds.  A node's
neighbours are never gathered: the smallest comes from an aggregation and is
joined back, so a node with very many links is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """Every ``a`` > ``b`` link redirected to the smallest ``b`` that ``a`` is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b")))
        .where("a > b")
        .distinct()
    )


def _large_stars(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    # ``a`` is the larger end; a node without smaller neighbours is its own smallest.
    moved = links.withColumnsRenamed({"a": "larger", "b": "a"}).join(least, "a", "left")
    return moved.select(
        F.col("larger").alias("a"), F.coalesce("least", "a").alias("b")
    ).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all linked nodes.

    Self-links and links with a null end are ignored; repeated links and either
    direction are fine.  Without links the result is empty.
    """
    current = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .where("a > b")
        .distinct()
    )
    seen = None
    while True:
        mark = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        current = checkpointed(_stars(_large_stars(current)))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
