"""Documents scored by how much more they resemble a target than the corpus.

Two models of word pairs are counted: one over texts of the wanted kind, one over
all texts.  Both use one vocabulary, the words of all texts, and the same
smoothing, and the background counts are scaled to the size of the target's, so
neither model is sharper for having seen more.  A text's score is the mean
difference of the two models' losses per word (Moore and Lewis, "Intelligent
Selection of Language Model Training Data", 2010); the lower it is, the more the
text resembles the target.

Many word pairs are rare, so a text would be recognised by its own.  Texts are
therefore dealt into two halves by their hash, and each is scored by models
counted over the other half.

The models grow with the corpus.  They are never gathered: texts are packed into
blocks of some 1.5 million words, and each block lists its distinct words and word
pairs once, with their counts.  The list is sorted by hash and cut into the same
ranges in every block, so a range travels as one compressed row.  One shuffle by range
adds the counts up, a second returns to every block the sums of the other half for its
own entries.

Which texts are wanted may stand in another table.  Only hashes of texts meet it: the
first copy of a text in the blocks counts for all its wanted ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed, checkpointed_by
from .word_windows import BASE

#: Scripts written without spaces: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff"
#: A character of such a script, or a run of others without white space.
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: Stands before and after every text, so each word is followed as often as it occurs.
BORDER = np.zeros(1, np.uint64)
#: Words of a block, unless a single text has more.
BLOCK_WORDS = 3 << 19
#: Entries of all blocks together whose counts one task adds up, about.
RANGE_ENTRIES = 1 << 21
#: A block holds texts of one half.  ``vocabulary`` has the hashes of its ``n_distinct``
#: words in order; ``places`` says which of them each word of its texts is.
BLOCK = """half int, text_hashes array<long>, sizes array<long>, n_all long,
    n_distinct long, vocabulary binary, places binary"""
#: Bits dropped from the hashes of entries, which travel most.
SHORTER = np.uint64(8)
#: The entries of a block in one range of hashes, and how often each occurs in all and in
#: target texts.
ENTRIES = "range long, block long, half int, size long, entries binary, counts binary"
#: The same entries' counts in the other half.  ``n_words`` adds up to the words of all texts.
ANSWERS = "range long, block long, size long, counts binary, n_words long"


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, in order."""
    found = WORD.findall(text or "")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def _packed(values: np.ndarray) -> bytes:
    """The rows of ``values`` compressed: the first byte of each, then the second, and so on."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(columns.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, size: int, kind: type, width: int = 1) -> np.ndarray:
    """``size`` rows of ``width`` numbers from ``_packed``."""
    n_bytes = np.dtype(kind).itemsize * width
    columns = np.frombuffer(pa.decompress(packed.as_buffer(), n_bytes * size, "zstd"), np.uint8)
    return np.ascontiguousarray(columns.reshape(n_bytes, size).T).view(kind)


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(packed: pa.Scalar, size: int) -> np.ndarray:
    return np.cumsum(_unpacked(packed, size, np.uint64).ravel(), dtype=np.uint64)


def _block(half: int, texts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    hashes, words = zip(*texts)
    sizes = np.fromiter(map(len, words), np.int64) + 1
    vocabulary, places = np.unique(
        np.concatenate([part for text in words for part in (text, BORDER)]), return_inverse=True
    )
    columns = {
        "half": pa.array([half], pa.int32()),
        "text_hashes": pa.array([hashes], pa.list_(pa.int64())),
        "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "n_all": pa.array([sizes.sum()]),
        "n_distinct": pa.array([len(vocabulary)]),
        "vocabulary": pa.array([_packed_hashes(vocabulary)]),
        "places": pa.array([_packed(places.astype(np.uint32))]),
    }
    return pa.RecordBatch.from_pydict(columns)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the texts that have words."""
    held, sizes = ([], []), [0, 0]
    for batch in batches:
        for text, text_hash in zip(*batch.columns):
            words = word_hashes(text.as_py())
            if not len(words):
                continue
            half = text_hash.as_py() % 2
            held[half].append((text_hash.as_py(), words))
            sizes[half] += len(words)
            if sizes[half] >= BLOCK_WORDS:
                yield _block(half, held[half])
                held[half].clear()
                sizes[half] = 0
    for half, texts in enumerate(held):
        if texts:
            yield _block(half, texts)


class Entries:
    """The distinct words and word pairs of the block in row ``i`` of ``blocks``.

    Entries are numbered, words first.  ``word``, ``before`` and ``pair`` hold, for
    every word of the texts, the number of its own entry, that of the word before it
    and that of the two together.  ``order`` sorts the entries by ``keys``, their
    hashes; those of words are odd, those of pairs even.
    """

    def __init__(self, blocks: pa.RecordBatch | pa.Table, i: int):
        def values(name: str) -> np.ndarray:
            return blocks.column(name)[i].values.to_numpy(zero_copy_only=False)

        self.text_hashes, self.sizes = values("text_hashes"), values("sizes")
        n_distinct = blocks.column("n_distinct")[i].as_py()
        vocabulary = _unpacked_hashes(blocks.column("vocabulary")[i], n_distinct)
        places = _unpacked(blocks.column("places")[i], self.sizes.sum(), np.uint32)
        self.word = places.ravel().astype(np.int32)
        # The border that ends a text stands before the next one; it is the smallest hash.
        self.before = np.concatenate([np.zeros(1, np.int32), self.word[:-1]])
        scale, odd = np.uint64(BASE), np.uint64(1)
        both = (vocabulary[self.before] * scale + vocabulary[self.word]) * scale
        pairs, at = np.unique((both >> SHORTER) & ~odd, return_inverse=True)
        self.pair = (at + n_distinct).astype(np.int32)
        self.keys = np.concatenate([(vocabulary >> SHORTER) | odd, pairs])
        self.order = np.argsort(self.keys, kind="stable")

    def counts(self, times: np.ndarray) -> np.ndarray:
        """How often each entry occurs if every text stands there so many ``times``."""
        times = np.repeat(times, self.sizes)
        some = times > 0
        words, pairs = (np.bincount(x[some], times[some], len(self.keys)) for x in (self.word, self.pair))
        return (words + pairs).astype(np.int64)


def _entry_lister(n_ranges: int) -> Callable:
    """A function that lists the entries of blocks, in ``n_ranges`` ranges of hashes."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array([(r << 64 - int(SHORTER)) // n_ranges for r in range(n_ranges)], np.uint64)
        for batch in batches:
            for i in range(len(batch)):
                of = Entries(batch, i)
                keys = of.keys[of.order]
                once, wanted = np.ones(len(of.sizes), np.int64), np.zeros(len(of.sizes), np.int64)
                for text in batch.column("wanted")[i].as_py() or ():
                    wanted[text["number"]] = text["copies"]
                counts = np.stack([of.counts(once), of.counts(wanted)], axis=1)[of.order]
                cuts = [*np.searchsorted(keys, starts), len(keys)]
                block, half = (batch.column(name)[i].as_py() for name in ("block", "half"))
                rows = [
                    (r, block, half, b - a, _packed_hashes(keys[a:b]), _packed(counts[a:b]))
                    for r, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if a < b
                ]
                names = ["range", "block", "half", "size", "entries", "counts"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return entries


def _count_other_half(rows: pa.Table) -> pa.Table:
    """For the entries of a range, block by block, their counts in the blocks of the other half."""
    sizes = rows["size"].to_numpy()
    half = np.repeat(rows["half"].to_numpy(), sizes)
    keys = np.concatenate(list(map(_unpacked_hashes, rows["entries"], sizes)))
    counts = np.concatenate([_unpacked(c, n, np.int64, 2) for c, n in zip(rows["counts"], sizes)])
    distinct, at = np.unique(keys, return_inverse=True)
    other = np.empty_like(counts)
    for i in (0, 1):
        sums = [np.bincount(at[half == h], counts[half == h, i], len(distinct)) for h in (0, 1)]
        other[:, i] = np.where(half == 0, sums[1][at], sums[0][at])
    n_words = np.zeros(len(sizes), np.int64)
    n_words[0] = np.count_nonzero(distinct & np.uint64(1))
    parts = np.split(other, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "range": rows["range"],
            "block": rows["block"],
            "size": rows["size"],
            "counts": pa.array(list(map(_packed, parts)), pa.binary()),
            "n_words": n_words,
        }
    )


def _scorer(totals: dict[int, tuple[int, int]], vocabulary: int, strength: float) -> Callable:
    """A function that scores the texts of a block by the other half's counts of its entries."""

    def score(answers: pa.Table, blocks: pa.Table) -> pa.Table:
        of = Entries(blocks, 0)
        n_all, n_target = totals.get(1 - blocks.column("half")[0].as_py(), (0, 0))
        answers = answers.sort_by("range")
        counts = np.empty((len(of.keys), 2))
        counts[of.order] = np.concatenate(
            [_unpacked(c, n.as_py(), np.int64, 2) for c, n in zip(answers["counts"], answers["size"])]
        )

        def log_chances(seen: np.ndarray) -> np.ndarray:
            alone = (seen[of.word] + strength / vocabulary) / (n_target + strength)
            return np.log2((seen[of.pair] + strength * alone) / (seen[of.before] + strength))

        corpus = log_chances(counts[:, 0] * (n_target / n_all if n_all else 0.0))
        differences = corpus - log_chances(counts[:, 1])
        starts = np.cumsum(of.sizes) - of.sizes
        return pa.table(
            {
                "text_hash": of.text_hashes,
                "n_tokens": of.sizes - 1,
                "loss_difference": np.add.reduceat(differences, starts) / of.sizes,
            }
        )

    return score


def _wanted_texts(blocks: DataFrame, labels: DataFrame, is_target: str) -> DataFrame:
    """``block`` and ``number`` of the first copy of each wanted text, its ``size`` and wanted ``copies``."""
    texts = blocks.select("block", F.posexplode(F.arrays_zip("text_hashes", "sizes")).alias("number", "text"))
    first = texts.groupBy(F.col("text.text_hashes").alias("text_hash")).agg(
        F.min(F.struct("block", "number", F.col("text.sizes").alias("size"))).alias("first")
    )
    wanted = labels.where(F.col(is_target)).groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    return first.join(wanted, "text_hash").select("first.*", "copies")


def text_scores(
    docs: DataFrame, labels: DataFrame, is_target: str, text: str = "text", strength: float = 50.0
) -> DataFrame:
    """``text_hash``, ``n_tokens`` and ``loss_difference`` of every distinct text with words.

    ``labels`` has the ``text_hash`` of every row of ``docs`` that is wanted, and
    ``is_target``, which is true there.  A pair is smoothed by its second word, and
    that by equal chances, as if these had been seen ``strength`` times.  The hash is
    ``xxhash64``.
    """
    rows = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    # Numbered before they are written, so a block keeps its number when a task runs again.
    # They are written where their numbers belong, and need not travel again to be scored.
    blocks = checkpointed_by(
        rows.mapInArrow(_pack_texts, BLOCK).withColumn("block", F.monotonically_increasing_id()), "block"
    )
    wanted = checkpointed(_wanted_texts(blocks, labels, is_target))
    in_target = wanted.join(blocks.select("block", "half"), "block").groupBy("half")
    n_target = dict(in_target.agg(F.sum(F.col("size") * F.col("copies"))).collect())
    n_all = dict(blocks.groupBy("half").agg(F.sum("n_all")).collect())
    totals = {half: (n, n_target.get(half, 0)) for half, n in n_all.items()}
    # Each word brings itself and a pair, at most.
    n_ranges = 1 + 2 * sum(n_all.values()) // RANGE_ENTRIES
    by_block = wanted.groupBy("block").agg(F.collect_list(F.struct("number", "copies")).alias("wanted"))
    answers = checkpointed(
        blocks.join(by_block.hint("merge"), "block", "left")
        .mapInArrow(_entry_lister(n_ranges), ENTRIES)
        # Ranges are equal in size, and few rows hold much: an explicit number keeps them apart.
        .repartition(n_ranges, "range")
        .groupBy("range")
        .applyInArrow(_count_other_half, ANSWERS)
    )
    vocabulary = answers.agg(F.sum("n_words")).first()[0]
    scored = (
        answers.groupBy("block")
        .cogroup(blocks.groupBy("block"))
        .applyInArrow(
            _scorer(totals, vocabulary, strength),
            "text_hash long, n_tokens long, loss_difference double",
        )
    )
    # Equal texts are counted each and have one score.
    return scored.groupBy("text_hash").agg(
        F.max("n_tokens").alias("n_tokens"), F.min("loss_difference").alias("loss_difference")
    )


def with_scores(docs: DataFrame, scores: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``n_tokens`` and ``loss_difference`` that ``text_scores`` gives its texts.

    Texts without words, null or blank, have no tokens and a null score.  Columns
    named like a result are replaced.
    """
    # Written first, so that the join can split the rows of a very common text.
    found = checkpointed(scores.toDF("_scored_hash", "_n_tokens", "_loss_difference"))
    return (
        docs.drop("n_tokens", "loss_difference")
        .withColumn("_text_hash", F.xxhash64(text))
        .join(found, F.col("_text_hash") == F.col("_scored_hash"), "left")
        .withColumn("n_tokens", F.coalesce("_n_tokens", F.lit(0).cast("long")))
        .withColumn("loss_difference", F.col("_loss_difference"))
        .drop("_text_hash", *found.columns)
    )


def score_by_target(
    docs: DataFrame, is_target: str, text: str = "text", strength: float = 50.0
) -> DataFrame:
    """``docs`` with ``n_tokens``, its number of words, and ``loss_difference``, in bits per word.

    All rows are counted; those where ``is_target`` is true also make the target
    model.  Negative scores mean that a text is closer to the target than to the
    corpus; without target text every score is 0.  The end of a text counts as a
    word in the mean.  Texts without words, null or blank, have a null score.
    Columns named like a result are replaced.
    """
    labels = docs.select(F.xxhash64(text).alias("text_hash"), F.col(is_target).alias("is_target"))
    return with_scores(docs, text_scores(docs, labels, "is_target", text, strength), text)
