"""Near-duplicate lines, found by MinHash and removed but for one of each group.

A line is the set of its character shingles.  Its signature holds the smallest
shingle hash under each of several permutations; a few of these make a band.
Lines are sorted by band, and all lines of a band are compared exactly with each
other: pair by pair where they are few, else block by block as a matrix product.
Union-find joins the pairs that pass to groups, and only the earliest line of a
group stays.

Shingles are hashed with NumPy, many lines at a time; Spark does all sorting,
grouping and joining.  The sort deals out ranges of bands and keys, so a band that
very many lines share is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .ngram_join import linked_rows
from .storage import checkpointed
from .word_windows import BASE

#: Characters of a shingle (a power of two), bands of a line, and minima that make a band.
SHINGLE, BANDS, BAND_ROWS = 8, 8, 3
#: Characters hashed at a time, unless a single line has more.
CHUNK = 1 << 18
#: Lines of a band that are compared pair by pair; bands of more are cut into blocks.
FEW = 8
#: Limits of two blocks together: lines, and characters in them.
BLOCK_LINES, BLOCK_CHARS = 1024, 1 << 20
#: Stands between lines; a noncharacter, which texts do not hold.
GAP = "\U0010ffff" * SHINGLE

_random = np.random.default_rng(8)
FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
BAND_SCALE = np.cumprod(np.full(BAND_ROWS, BASE, np.uint64))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows over ``lines``, and where each line's shingles start and end.

    A line shorter than a shingle is one shingle.  Windows between an end and
    the next start reach over the end of a line and count for nothing.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(sizes + len(GAP)) - sizes - len(GAP)
    text = GAP.join([*lines, "\0"])
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    width = 1
    while width < SHINGLE:
        scale = np.uint64(pow(BASE, width, 1 << 64))
        hashes = hashes[:-width] * scale + hashes[width:]
        width *= 2
    return hashes, starts, starts + np.maximum(sizes - SHINGLE + 1, 1)


def band_keys(lines: list[str]) -> np.ndarray:
    """One row for each line, with a key for each band; similar lines share some of them."""
    hashes, starts, ends = shingle_hashes(lines)
    short = ((hashes * np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32)
    edges = np.stack([starts, ends], axis=1).ravel()
    least = np.empty((len(lines), len(FACTORS)), np.uint64)
    for i, (factor, term) in enumerate(zip(FACTORS, TERMS, strict=True)):
        least[:, i] = np.minimum.reduceat(short * factor + term, edges)[::2]
    bands = (least.reshape(-1, BANDS, BAND_ROWS) * BAND_SCALE).sum(axis=2, dtype=np.uint64)
    return (bands * np.uint64(BASE) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _chunks(rows: Iterable[tuple[str, ...]]) -> Iterator[list[str]]:
    """The lines of ``rows`` in order, cut between rows into lists of bounded length."""
    chunk, size = [], 0
    for lines in rows:
        more = sum(map(len, lines)) + len(GAP) * len(lines)
        if chunk and size + more > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk += lines
        size += more
    if chunk:
        yield chunk


def _bands(line: Column) -> Column:
    def of(lines: pa.Array) -> pa.Array:
        keys = [band_keys(chunk).ravel() for chunk in _chunks(zip(lines.to_pylist()))]
        flat = np.concatenate([np.empty(0, np.int64), *keys])
        return pa.ListArray.from_arrays(
            pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), pa.array(flat)
        )

    return F.arrow_udf(of, "array<long>")(line)


def _band_mates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of keys that share a band, from rows of ``band`` and ``key`` in that order.

    The keys of a band of more than ``FEW`` are given with the band and without a
    partner.  So are those of a task's first and last band, which may go on in
    another task.
    """

    def rows(key, other, band) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in (key, other, band)]
        return pa.RecordBatch.from_arrays(columns, ["key", "other", "band"])

    def alone(bands: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return rows(keys, np.full(len(keys), None), bands)

    # The latest band given without partners, and the rows of one that may go on.
    crowd = None
    held = np.empty((2, 0), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        more = np.stack([batch.column(name).to_numpy() for name in ("band", "key")])
        both = np.concatenate([held, more], axis=1)
        both = both[:, np.concatenate([[True], (both[:, 1:] != both[:, :-1]).any(axis=0)])]
        bands, keys = both
        crowd = bands[0] if crowd is None else crowd
        sizes = np.diff(np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1], [True]])))
        crowded = (np.repeat(sizes, sizes) > FEW) | (bands == crowd)
        yield alone(bands[crowded], keys[crowded])
        last = bands == bands[-1]
        held = both[:, last & ~crowded]
        if crowded[-1]:
            crowd = bands[-1]
        bands, keys = both[:, ~last & ~crowded]
        for step in range(1, FEW):
            same = bands[step:] == bands[:-step]
            yield rows(keys[step:][same], keys[:-step][same], np.full(same.sum(), None))
    yield alone(*held)


def _candidates(banded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that share a ``band``: pairs ``key`` > ``other``, and ``band`` and ``key`` of crowds."""
    found = checkpointed(
        banded.repartitionByRange("band", "key")
        .sortWithinPartitions("band", "key")
        .mapInArrow(_band_mates, "key long, other long, band long")
    )
    pairs = found.where("band is null").select("key", "other").distinct()
    crowds = found.where("band is not null").select("band", "key").distinct()
    shared = crowds.groupBy("band").count().where("count > 1").select("band")
    return pairs, crowds.join(shared, "band")


def similar(lines: list[str], similarity: float) -> np.ndarray:
    """Whether the shingle sets of each two lines in a row have at least this Jaccard similarity."""
    hashes, starts, ends = shingle_hashes(lines)
    sizes = ends - starts
    # Positions of all shingles, line after line.
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), sizes)
    # From the top: 16 bits for the pair, 47 of the shingle's hash, one for the side.
    pair, side = line >> np.uint64(1), line & np.uint64(1)
    mixed = (hashes[at] * np.uint64(BASE)) >> np.uint64(17)
    shingles = np.sort((pair << np.uint64(48)) | (mixed << np.uint64(1)) | side)
    shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
    shared = shingles[1:][shingles[1:] >> np.uint64(1) == shingles[:-1] >> np.uint64(1)]
    total, both = (
        np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=len(lines) // 2)
        for x in (shingles, shared)
    )
    return both >= similarity * (total - both)


def _similar(a: str, b: str, similarity: float) -> Column:
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        verdicts = [similar(chunk, similarity) for chunk in _chunks(pairs)]
        return pa.array(np.concatenate([np.empty(0, bool), *verdicts]))

    return F.arrow_udf(of, "boolean")(a, b)


def _link_lines(similarity: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = [], []
        for batch in batches:
            keys += batch.column("key").to_pylist()
            for chunk in _chunks(zip(batch.column("line").to_pylist())):
                hashes, starts, ends = shingle_hashes(chunk)
                sets += [np.unique(hashes[a:b]) for a, b in zip(starts, ends, strict=True)]
        forest = linked_rows(sets, 100 * similarity)
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[pair[i]] for pair in forest], pa.int64()) for i in (0, 1)], ["key", "other"]
        )

    return of


def _crowd_links(crowds: DataFrame, content: DataFrame, similarity: float) -> DataFrame:
    """Links ``key``, ``other`` that join all similar lines of each band in ``crowds``.

    Every pair of blocks of a band is compared in one task.
    """
    members = crowds.join(content, "key")
    cuts = members.groupBy("band").agg(
        F.ceil(
            F.greatest(
                F.count(F.lit(1)) / (BLOCK_LINES / 2), F.sum(F.length("line")) / (BLOCK_CHARS / 2)
            )
        ).alias("blocks")
    )
    paired = (
        members.join(cuts, "band")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band", F.least("block", "mate").alias("low"), F.greatest("block", "mate").alias("high"), "key", "line"
        )
    )
    return paired.groupBy("band", "low", "high").applyInArrow(
        _link_lines(similarity), "key long, other long"
    )


def find_duplicate_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_lines`` and ``removed`` for the rows of ``docs``.

    ``removed`` lists the numbers, from 0, of the lines that repeat an earlier
    one: equal to it, or joined to it by pairs of lines whose shingle sets have
    at least this Jaccard similarity.  Lines are ordered by id (null first),
    text hash and number.  Blank lines are never removed; null texts have no
    lines.  Rows that repeat both id and text are one document, with one result.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.split(F.col(text), "\n").alias("lines"),
    )
    lines = rows.select("doc_id", "text_hash", F.posexplode("lines").alias("number", "line")).where(
        "line rlike '[^ \\\\t\\\\r\\\\f\\\\x0B]'"
    )
    place = F.struct("doc_id", "text_hash", "number")
    keyed = lines.select(F.xxhash64("line").alias("key"), place.alias("place"), "line")
    banded = keyed.select("key", F.explode(_bands(F.col("line"))).alias("band"))
    pairs, crowds = map(checkpointed, _candidates(banded))
    involved = pairs.select("key").union(pairs.select("other")).union(crowds.select("key")).distinct()
    content = checkpointed(
        keyed.select("key", "line").join(involved, "key").groupBy("key").agg(F.first("line").alias("line"))
    )
    compared = pairs.join(content, "key").join(
        content.select(F.col("key").alias("other"), F.col("line").alias("other_line")), "other"
    )
    links = (
        compared.where(_similar("line", "other_line", similarity))
        .select("key", "other")
        .unionByName(_crowd_links(crowds, content, similarity))
    )
    groups = connected_components(links, "key", "other").withColumnRenamed("node", "key")

    folded = keyed.groupBy("key").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"))
    grouped = folded.join(groups, "key", "left")
    kept = grouped.where("component is not null").groupBy("component").agg(F.min("place").alias("kept"))
    repeated = (
        grouped.join(kept, "component", "left")
        .where("copies > 1 or component is not null")
        .select("key", F.coalesce("kept", "place").alias("kept"))
    )
    removed = (
        keyed.select("key", "place")
        .join(repeated, "key")
        .where(~F.col("place").eqNullSafe(F.col("kept")))
        .groupBy(F.col("place.doc_id").alias("_id"), F.col("place.text_hash").alias("_hash"))
        .agg(F.array_sort(F.collect_set("place.number")).alias("removed"))
    )
    every = rows.select("doc_id", "text_hash", F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"))
    return every.distinct().join(
        removed,
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")),
        "left",
    ).select(
        "doc_id",
        "text_hash",
        "n_lines",
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def without_lines(
    docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with the lines that ``find_duplicate_lines`` lists taken out of ``text``."""
    marked = found.where(F.size("removed") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed")
    )
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    numbered = F.transform(
        F.split(F.col(text), "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("number"))
    )
    stay = F.filter(numbered, lambda x: ~F.array_contains(F.col("_removed"), x["number"]))
    rest = F.array_join(F.transform(stay, lambda x: x["line"]), "\n")
    return (
        docs.join(marked, same, "left")
        .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(rest))
        .drop("_id", "_hash", "_removed")
    )
