"""Item-to-item similarity over sparse tag-use vectors.

Each item is a sparse vector over tag ids whose weights are the total number
of times each tag was attached to it.  ``similar_items_by_tags`` returns every
ordered pair of distinct items whose cosine is strictly above a threshold,
exactly, without scoring all pairs.

Candidate generation uses prefix filtering (Bayardo, Ma and Srikant, "Scaling
Up All Pairs Similarity Search", WWW 2007).  Tags are put in one global order,
rarest first.  With unit-length vectors, an item's *prefix* is the leading run
of its tags up to the point where the remaining (suffix) weights have
Euclidean length at most ``t``.  If two items share no prefix tag, every tag
they share lies in the suffix of the one whose prefix ends first, so their
cosine is at most that suffix length, i.e. at most ``t``.  Hence every pair
above ``t`` shares a prefix tag, and joining prefixes on tag id yields a
complete candidate set.  Frequent tags sort last and mostly fall in suffixes,
which keeps hot tags out of the candidate join.

The items of a prefix tag meet in tasks that hold at most two blocks of them.
Every row brings what the item's vector holds from that tag on and the tags
before it, so a task can score its pairs exactly: a pair counts at the first tag
that both items have, and only there.  No candidate pair is ever stored or
shuffled, only pairs above the threshold leave a task.  They are emitted in both
directions, so the result is exactly symmetric.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Python workers need not have this package installed: functions sent to them carry their own code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative slack on the prefix bound so rounding can only add candidates.
_PREFIX_SLACK = 1e-9
# Items of a tag that one task compares with each other, or with as many more.
TAG_BLOCK = 2048
# Items of a block that are compared with the other block at a time.
ROWS_PER_STEP = 256


def item_tag_vectors(links: DataFrame) -> DataFrame:
    """Total times each tag was attached to each item: ``item_id, tag_id, weight``."""
    return links.groupBy("item_id", "tag_id").agg(F.sum("num").cast("bigint").alias("weight"))


def item_vector_norms(vectors: DataFrame) -> DataFrame:
    """Euclidean length of each item's tag vector: ``item_id, norm``."""
    w = F.col("weight").cast("double")
    return vectors.groupBy("item_id").agg(F.sqrt(F.sum(w * w)).alias("norm"))


def _unit_entries(vectors: DataFrame) -> DataFrame:
    """Non-zero entries with their unit weight and the item's norm.

    The entries feed both candidate generation and scoring, so they are
    checkpointed once to the shared checkpoint folder: later stages read
    them back instead of re-aggregating the links, and a lost executor does
    not send the job back to the raw links.
    """
    nz = vectors.where(F.col("weight") != 0)
    norms = item_vector_norms(nz).where(F.col("norm") > 0)
    entries = nz.join(norms, "item_id").select(
        "item_id",
        "tag_id",
        F.col("weight").cast("double").alias("weight"),
        (F.col("weight").cast("double") / F.col("norm")).alias("unit"),
        "norm",
    )
    ensure_checkpoint_dir(entries.sparkSession)
    return entries.checkpoint(eager=True)


def _prefix_entries(entries: DataFrame, bound: float) -> DataFrame:
    """Entries in each item's prefix for cosine bound ``bound`` (rarest tags first).

    ``earlier`` holds the item's tags before the entry's, ``tags`` and ``weights``
    its vector from the entry on.
    """
    freq = entries.groupBy("tag_id").agg(F.count(F.lit(1)).alias("freq"))
    item = Window.partitionBy("item_id").orderBy("freq", "tag_id")
    suffix = item.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = bound * bound * (1.0 - _PREFIX_SLACK)
    length = F.size("all_tags")
    return (
        entries.join(freq, "tag_id")
        .withColumn("rest", F.sum(F.col("unit") * F.col("unit")).over(suffix))
        .withColumn("at", F.row_number().over(item))
        .withColumn("all_tags", F.collect_list("tag_id").over(whole))
        .withColumn("all_weights", F.collect_list("weight").over(whole))
        .where(F.col("rest") > limit)
        .select(
            "item_id", "tag_id", "freq", "rest", "norm",
            F.slice("all_tags", F.lit(1), F.col("at") - 1).alias("earlier"),
            F.slice("all_tags", F.col("at"), length).alias("tags"),
            F.slice("all_weights", F.col("at"), length).alias("weights"),
        )
    )


def _candidates(prefix: DataFrame, bound: float) -> DataFrame:
    """Items to compare with each other: those of one ``tag_id, low, high``.

    The items of a common tag are cut into blocks, and every pair of blocks is a
    key of its own, so its pairs are spread over many tasks.  A tag of a single
    item brings nothing together.
    """
    spark = prefix.sparkSession
    # The pairs grow far beyond the rows they come from, and adaptive execution
    # sizes partitions by the bytes it has seen: left to it, a small table would
    # put all pairs into one task.  An explicit partition count is kept.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("freq") / TAG_BLOCK).cast("int")
    return (
        prefix.where(F.col("freq") > 1)
        .withColumn("own", F.pmod(F.xxhash64("item_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("freq", "other")
        .repartition(parts, "tag_id", "low", "high")
    )


def _entries_of(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of every element of ``lists``, and the elements."""
    sizes = [chunk.value_lengths().to_numpy(zero_copy_only=False) for chunk in lists.chunks]
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in lists.chunks]
    sizes = np.concatenate(sizes)
    return np.repeat(np.arange(len(sizes)), sizes), np.concatenate(values)


def _products(left, right, rows: slice, n_right: int) -> np.ndarray | None:
    """Dot products of some rows of ``left`` with all of ``right``; None if no tag is in both.

    Both are sparse: the row, the tag and the weight of each entry, by row.
    """
    first, last = np.searchsorted(left[0], (rows.start, rows.stop))
    row, tag, weight = (part[first:last] for part in left)
    shared = np.intersect1d(tag, right[1])
    if not len(shared):
        return None

    def dense(row, tag, weight, height):
        at = np.minimum(np.searchsorted(shared, tag), len(shared) - 1)
        known = shared[at] == tag
        matrix = np.zeros((height, len(shared)))
        matrix[row[known], at[known]] = weight[known]
        return matrix

    return dense(row - rows.start, tag, weight, rows.stop - rows.start) @ dense(*right, n_right).T


def _score(candidates: DataFrame, bound: float, min_score: float) -> DataFrame:
    """Exact cosine of the candidates' pairs, kept above ``min_score``, both directions."""
    limit = bound * bound * (1.0 - _PREFIX_SLACK)

    def side(items: pa.Table):
        row, tag = _entries_of(items["tags"])
        before, earlier = _entries_of(items["earlier"])
        vectors = row, tag, _entries_of(items["weights"])[1]
        numbers = (items[name].to_numpy() for name in ("item_id", "norm", "rest"))
        return vectors, (before, earlier, np.ones(len(before))), *numbers

    def similar(items: pa.Table) -> pa.Table:
        own, low, high = items["own"].to_numpy(), items["low"][0].as_py(), items["high"][0].as_py()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if low == high or (own == low).any() and (own == high).any():
            x = y = side(items.filter(pa.array(own == low)))
            if low != high:
                y = side(items.filter(pa.array(own == high)))
            (vec_x, before_x, id_x, norm_x, rest_x), (vec_y, before_y, id_y, norm_y, rest_y) = x, y
            for start in range(0, len(id_x), ROWS_PER_STEP):
                step = slice(start, min(start + ROWS_PER_STEP, len(id_x)))
                # Rounding can push the cosine of parallel vectors an ulp above 1.
                score = _products(vec_x, vec_y, step, len(id_y))
                score = np.minimum(score / (norm_x[step, None] * norm_y), 1.0)
                keep = score > min_score
                met = _products(before_x, before_y, step, len(id_y))
                if met is not None:
                    keep &= met == 0
                a, b = np.nonzero(keep)
                # From the first shared tag on, the cosine is at most the product of
                # the lengths of what is left of both vectors.
                once = rest_x[start + a] * rest_y[b] > limit
                if low == high:
                    once &= start + a < b
                a, b = a[once], b[once]
                found.append((id_x[start + a], id_y[b], score[a, b]))
        return pa.table(dict(zip(("a", "b", "score"), map(np.concatenate, zip(*found)))))

    both = F.explode(
        F.array(
            F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_id")),
            F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_id")),
        )
    )
    scored = candidates.groupBy("tag_id", "low", "high").applyInArrow(similar, "a bigint, b bigint, score double")
    return scored.select(both.alias("p"), "score").select(
        F.col("p.item_id").alias("item_id"), F.col("p.similar_id").alias("similar_id"), "score"
    )


def similar_items_by_tags(vectors: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Every ordered pair of distinct items with tag-vector cosine above ``min_score``.

    ``vectors`` is ``item_id, tag_id, weight`` (see ``item_tag_vectors``).
    Items with a zero vector take no part; a pair exactly at the threshold is
    dropped.  Columns: ``item_id, similar_id, score``.
    """
    if min_score < 0:
        raise ValueError("prefix filtering needs a non-negative threshold")
    entries = _unit_entries(vectors)
    return _score(_candidates(_prefix_entries(entries, min_score), min_score), min_score, min_score)


def approx_similar_items_by_tags(
    vectors: DataFrame, min_score: float = 0.6, index_bound: float | None = None
) -> DataFrame:
    """Similar pairs from an index that may be cut shorter than the threshold needs.

    By default the index follows ``min_score`` and no pair is missed.  With a
    higher ``index_bound`` fewer tags are indexed and fewer candidates scored,
    at a loss that depends on the data.  Every pair above
    ``index_bound`` is still found; a pair between the two bounds is found
    when the items share a tag in both shortened prefixes.  Every returned
    pair is scored exactly and is a true pair above ``min_score``.
    Columns: ``item_id, similar_id, score``.
    """
    entries = _unit_entries(vectors)
    bound = max(min_score, index_bound or min_score)
    return _score(_candidates(_prefix_entries(entries, bound), bound), bound, min_score)


def neighbour_lists(pairs: DataFrame) -> DataFrame:
    """Nested form of similarity pairs: ``item_id, neighbours ARRAY<STRUCT<similar_id, score>>``."""
    return pairs.groupBy("item_id").agg(
        F.collect_list(F.struct("similar_id", "score")).alias("neighbours")
    )


def similarity_export(pairs: DataFrame) -> DataFrame:
    """Export form of similarity pairs: ``item_id`` and JSON ``{"mid": ..., "score": ...}``."""
    return pairs.select(
        "item_id",
        F.to_json(
            F.struct(F.col("similar_id").alias("mid"), F.col("score").alias("score"))
        ).alias("mid_score"),
    )
