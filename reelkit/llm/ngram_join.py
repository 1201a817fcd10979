"""Groups of texts whose sets of word n-grams have a high Jaccard similarity.

Overlaps are the entries of a matrix product: the incidence matrix of texts by
n-grams times its transpose.  The product is computed in blocks, over texts that
can be similar at all:

1. Texts with equal n-gram sets are one row of the matrix.
2. MinHash bands put rows into candidate groups.  Rows outside a common group
   have no similarity to speak of; with the default bands, a pair at the
   threshold is missed with a chance of 6 in 10**9.
3. Each group is cut into blocks of bounded size, and every pair of blocks is
   multiplied in one task, a slab of n-gram columns at a time.  Pairs whose
   accumulated overlap stays below the bound that follows from their sizes are
   discarded.  A task reports a spanning forest of its links, not the pairs.
4. Union-find over the forests gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import checkpointed
from .text_udf import with_text_columns
from .word_windows import BASE, window_hashes, words

BANDS, BAND_ROWS = 40, 6
#: N-gram columns multiplied at a time.
SLAB = 2048
#: Limits of one block: rows of the matrix, and entries in them.
BLOCK_ROWS = 2048
BLOCK_ENTRIES = 1 << 20

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
BAND_SCALE = np.cumprod(np.full(BAND_ROWS, BASE, np.uint64))


def ngrams(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word n-grams, A-Z in lower case.

    A text of fewer words has one n-gram, the whole of it; one without words
    has none.
    """
    tokens = [w.lower() for w in words(text)]
    return np.unique(window_hashes(tokens, min(width, len(tokens))))


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key for each band of MinHash values of a set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024, None] * FACTORS + TERMS
        np.minimum(least, part.min(axis=0), out=least)
    bands = (least.reshape(BANDS, BAND_ROWS) * BAND_SCALE).sum(axis=1, dtype=np.uint64)
    return (bands * np.uint64(BASE) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(width: int):
    def of(text: str | None) -> tuple:
        grams = ngrams(text, width)
        if not len(grams):
            return 0, None, None
        return len(grams), xxhash.xxh3_128_digest(grams.tobytes()), band_keys(grams)

    return of


def linked_rows(sets: list[np.ndarray], percent: float) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets``, as pairs of positions.

    Two sets link when their intersection is at least ``percent`` % of their
    union.  Overlaps are the product of the incidence matrix and its transpose.
    """
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    column_of = np.concatenate(sets)
    row_of = np.repeat(np.arange(n), sizes)
    order = np.argsort(column_of, kind="stable")
    _, column, often = np.unique(column_of[order], return_inverse=True, return_counts=True)
    # N-grams of one row alone add nothing to any overlap.
    shared = often[column] > 1
    row, column = row_of[order][shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    overlap = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SLAB):
        a, b = np.searchsorted(column, [first, first + SLAB])
        slab = np.zeros((n, SLAB), np.float32)
        slab[row[a:b], column[a:b] - first] = 1
        overlap += slab @ slab.T
    forest, waiting = [], np.ones(n, bool)
    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = [root]
        while reached:
            at = reached.pop()
            # |A & B| >= p |A | B| is the same as (100 + p) |A & B| >= p (|A| + |B|).
            linked = (100 + percent) * overlap[at].astype(np.int64) >= percent * (sizes[at] + sizes)
            for other in np.flatnonzero(linked & waiting):
                waiting[other] = False
                forest.append((root, int(other)))
                reached.append(int(other))
    return forest


def _link_blocks(percent: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = [], []
        for batch in batches:
            keys += batch.column("set_key").to_pylist()
            sets += [np.asarray(s.values).view(np.uint64) for s in batch.column("grams")]
        forest = linked_rows(sets, percent)
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[pair[i]] for pair in forest], pa.binary()) for i in (0, 1)], ["a", "b"]
        )

    return of


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``component`` of sets that share a band with another."""
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min("set_key").alias("least"), F.max("set_key").alias("most"))
        .where("least < most")
        .select("band", "least")
    )
    links = banded.join(shared, "band").where("set_key > least").select("set_key", "least")
    groups = connected_components(links, "set_key", "least")
    return groups.withColumnRenamed("node", "set_key")


def group_by_ngrams(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 4,
    percent: int = 85,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts are linked when the intersection of their n-gram sets is at least
    ``percent`` % of the union; ``component_id`` is the smallest id that links
    reach from a row, its own included.  Texts without words, null or empty,
    are linked with nothing and keep their own id.  Rows with equal texts are
    linked, also when they repeat an id; null ids are passed over when the
    smallest is sought.  Other columns of ``docs`` are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = with_text_columns(
        rows, "text", lambda: _sketch(width), "n_shingles long, set_key binary, bands array<long>"
    )
    members = checkpointed(sketched.drop("text"))
    sets = members.where("set_key is not null").groupBy("set_key")
    sets = sets.agg(
        F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands"),
    )
    groups = checkpointed(_candidate_groups(sets).join(sets.drop("bands"), "set_key"))

    # One text for each set of a candidate group; ids may repeat, so its set is checked again.
    def gram_list():
        def of(value: str | None) -> tuple:
            grams = ngrams(value, width)
            return xxhash.xxh3_128_digest(grams.tobytes()), grams.view(np.int64)

        return of

    wanted = groups.select(F.col("least_id").alias("doc_id"), "set_key", "component")
    found = rows.join(wanted.withColumnRenamed("set_key", "wanted"), "doc_id")
    found = with_text_columns(found, "text", gram_list, "set_key binary, grams array<long>")
    found = found.where("set_key = wanted").dropDuplicates(["set_key"])

    cuts = groups.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / (BLOCK_ROWS / 2), F.sum("n") / (BLOCK_ENTRIES / 2))
        ).alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    paired = (
        found.join(cuts, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "set_key",
            "grams",
        )
    )
    forest = paired.groupBy("component", "low", "high").applyInArrow(
        _link_blocks(percent), "a binary, b binary"
    )
    linked = connected_components(forest, "a", "b").withColumnRenamed("node", "set_key")
    named = linked.join(sets.select("set_key", "least_id"), "set_key", "left")
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = linked.join(smallest, "component").select("set_key", "component_id")
    return (
        members.join(sets.select("set_key", "least_id"), "set_key", "left")
        .join(by_set, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "least_id", "doc_id").alias("component_id"))
    )
