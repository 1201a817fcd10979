"""Phrases whose words keep company more often than their parts alone suggest.

Every word of a text starts a suffix, cut after ``MAX_WORDS`` words or at the
end of its piece.  Tasks fold their own equal suffixes, then send them to the
task that their leading words choose.  There a multikey quicksort splits the
suffixes three ways (below, equal to and above a pivot) at the first word, and
the equal part again at the next one: the size of an equal part is the count of
the phrase that its suffixes share.  Parts below the wanted count are abandoned
at once, which is safe as no other task holds suffixes of the same phrase.

Some words lead a large share of all suffixes.  A sample of the texts shows
which leading words would overfill a task; their suffixes are routed by one
word more, and the phrase itself is counted from one total for each sending
task.  The sample only spreads the work: any sample gives the same counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

MAX_WORDS = 4
#: Bytes of text whose suffixes are folded at a time.
RUN_BYTES = 8_000_000
#: Suffixes that a receiving task should hold at a time.
BUCKET = 1_000_000
#: Leading words are split further at this share of all suffixes at the latest: this bounds their number.
LEAST_SHARE = 1 / 65536
SAMPLED = 0.05
NO_LANGUAGE = "und"

#: A full stop stands for any character that ends a piece; words cannot hold one.
_END = b"."
_MARKS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz ........."
)
_WORD = re.compile(rb"[^ ]+")
_RUNS = "lang string, route int, bucket long, suffixes string, counts array<int>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """Languages with the words and piece ends of their texts, and how many of these are theirs.

    The few words after them belong to the next run, and complete the last suffixes.
    """

    def cut(lang: str, texts: list[str]) -> Iterator[tuple[str, list[bytes], int]]:
        data = "\n".join(texts).encode().translate(_MARKS).replace(_END, b" . ")
        start = 0
        while start < len(data):
            end = data.find(b" ", start + RUN_BYTES)
            end = len(data) if end < 0 else end
            own = data[start:end].split(b" ")
            own = [word for word in own if word]
            following = [match[0] for match in islice(_WORD.finditer(data, end), MAX_WORDS - 1)]
            yield lang, own + following, len(own)
            start = end

    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts[lang].append(text)
            size += len(text)
            if size >= RUN_BYTES:
                for item in texts.items():
                    yield from cut(*item)
                texts, size = defaultdict(list), 0
    for item in texts.items():
        yield from cut(*item)


def _suffixes(words: list[bytes], n_own: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The vocabulary, the distinct suffixes as rows of word numbers, and their counts.

    Number 0 stands after the end of a piece.
    """
    encoded = pa.array([_END, *words, *[_END] * MAX_WORDS], pa.binary()).dictionary_encode()
    numbers = encoded.indices.to_numpy()[1:]
    starts = np.flatnonzero(numbers[:n_own])
    rows = np.zeros((len(starts), MAX_WORDS), np.int32)
    going = np.ones(len(starts), bool)
    for i in range(MAX_WORDS):
        rows[:, i] = numbers[starts + i] * going
        going &= rows[:, i] > 0
    packed = rows.astype(np.int64)
    first, second = packed[:, 0] << 32 | packed[:, 1], packed[:, 2] << 32 | packed[:, 3]
    order = np.lexsort((second, first))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    at = np.flatnonzero(new)
    vocabulary = pa.concat_arrays([pa.nulls(1, pa.binary()), encoded.dictionary[1:]])
    return vocabulary, rows[order[at]], np.diff(np.append(at, len(order)))


def _phrases(vocabulary: pa.Array, rows: np.ndarray) -> pa.Array:
    """The words of every row, joined by blanks."""
    words = [vocabulary.take(pa.array(column)) for column in rows.T]
    joined = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary()), null_handling="skip")
    return joined.cast(pa.string())


def count_prefixes(
    rows: np.ndarray, weights: np.ndarray, counted_from: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Prefixes of ``rows`` that weigh ``least`` or more, by multikey quicksort.

    Yields the number of a row with each prefix, the prefix's length and its
    count.  A row counts for prefixes from ``counted_from`` words on.  All parts
    of one round are split together.
    """
    pointers, starts = np.arange(len(rows)), np.zeros(min(1, len(rows)), np.int64)
    depths = np.zeros(len(starts), np.int64)
    while len(pointers):
        sizes = np.diff(np.append(starts, len(pointers)))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = rows[pointers, depths[part]]
        side = np.sign(word - word[starts + sizes // 2][part]) + 1
        # Deal every part's pointers into its three sides, keeping their order.
        into = part * 3 + side
        counts = np.bincount(into, minlength=3 * len(starts))
        begins = np.concatenate([[0], np.cumsum(counts)])
        target = np.empty(len(pointers), np.int64)
        for s in range(3):
            members = np.flatnonzero(side == s)
            before = np.concatenate([[0], np.cumsum(counts[s::3])[:-1]])
            own = part[members]
            target[members] = begins[own * 3 + s] + np.arange(len(members)) - before[own]
        dealt = np.empty_like(pointers)
        dealt[target] = pointers
        weight = np.bincount(into, weights[pointers], 3 * len(starts))
        depth = np.repeat(depths, 3)
        depth[1::3] += 1
        equal = np.zeros(len(counts), bool)
        equal[1::3] = True
        keep = (weight >= least) & (counts > 0)
        # Suffixes that end here share no further word.
        keep[1::3] &= word[starts + sizes // 2] > 0
        found = np.flatnonzero(keep & equal)
        if len(found):
            counting = counted_from[pointers] <= depth[into]
            exact = np.bincount(into[counting], weights[pointers[counting]], len(counts))
            for length in np.unique(depth[found]):
                of = found[(depth[found] == length) & (exact[found] >= least)]
                yield dealt[begins[of]], int(length), exact[of].astype(np.int64)
        keep &= depth < rows.shape[1]
        pointers = dealt[np.repeat(keep, counts)]
        depths = depth[keep]
        starts = np.concatenate([[0], np.cumsum(counts[keep])[:-1]]) if keep.any() else starts[:0]


def _crowded(docs: DataFrame) -> tuple[int, dict[str, list[tuple[str, ...]]]]:
    """How many buckets a language's suffixes need, and leading words that would overfill one."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, n_own in _runs(batches):
            vocabulary, rows, counts = _suffixes(words, n_own)
            found = [("", int(counts.sum()))]
            least = max(2, int(counts.sum() * LEAST_SHARE))
            for at, length, n in count_prefixes(rows[:, :-1], counts, np.zeros(len(rows), int), least):
                found += zip(_phrases(vocabulary, rows[at, :length]).to_pylist(), n.tolist())
            phrases, n = zip(*found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "phrase": phrases, "n": n})

    counted = (
        docs.sample(SAMPLED, seed=1)
        .mapInArrow(leading, "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg((F.sum("n") / SAMPLED).alias("n"))
    )
    total = counted.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
    bound = max(BUCKET / 4, total * LEAST_SHARE)
    crowded = defaultdict(list)
    for row in counted.where((F.col("phrase") != "") & (F.col("n") >= bound)).collect():
        crowded[row.lang].append(tuple(row.phrase.split(" ")))
    return int(total // BUCKET) + 1, dict(crowded)


def _routes(
    vocabulary: pa.Array, rows: np.ndarray, crowded: list[tuple[str, ...]]
) -> tuple[np.ndarray, list[tuple[list[int], np.ndarray]]]:
    """How many leading words route each row, and the rows of every crowded phrase."""
    routes, members = np.ones(len(rows), np.int32), []
    for phrase in crowded:
        numbers = [pc.index(vocabulary, pa.scalar(word.encode(), pa.binary())).as_py() for word in phrase]
        if min(numbers) > 0:
            # Rows are sorted by their word numbers, so those of a phrase are neighbours.
            low, high = 0, len(rows)
            for column, number in enumerate(numbers):
                part = rows[low:high, column]
                low, high = low + np.searchsorted(part, number), low + np.searchsorted(part, number, "right")
            routes[low:high] = np.maximum(routes[low:high], len(phrase) + 1)
            members.append((numbers, np.arange(low, high)))
    return np.minimum(routes, MAX_WORDS), members


def count_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``n_words``, ``phrase`` and its count ``n``, for phrases found ``least`` times or more.

    ``n_words`` of 0 gives the number of all words of the language.  Texts are
    lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line ends;
    phrases never reach over a cut.  Null texts have no words, a null language
    is ``und``.
    """
    docs = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    docs = docs.where("text is not null")
    n_buckets, crowded = _crowded(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, n_own in _runs(batches):
            vocabulary, rows, counts = _suffixes(words, n_own)
            routes, members = _routes(vocabulary, rows, crowded.get(lang, []))
            totals = [(numbers, counts[at].sum()) for numbers, at in members if len(at)]
            extra = np.zeros((len(totals), MAX_WORDS), np.int32)
            for row, (numbers, _) in zip(extra, totals):
                row[: len(numbers)] = numbers
            all_rows = np.concatenate([rows, extra])
            all_counts = np.concatenate([counts, [n for _, n in totals]]).astype(np.int32)
            all_routes = np.concatenate([routes, [len(numbers) for numbers, _ in totals]]).astype(np.int32)
            hashes = np.array([xxhash.xxh3_64_intdigest(w or b"") for w in vocabulary.to_pylist()], np.uint64)
            key = np.zeros(len(all_rows), np.uint64)
            for i in range(MAX_WORDS):
                key = np.where(i < all_routes, (key ^ hashes[all_rows[:, i]]) * np.uint64(0x9E3779B97F4A7C15), key)
            bucket = (key >> np.uint64(32)) % np.uint64(n_buckets)
            order = np.lexsort((bucket, all_routes))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(all_routes[order]) != 0)
            at = np.flatnonzero(new)
            offsets = pa.array(np.append(at, len(order)).astype(np.int32))
            phrases = pa.ListArray.from_arrays(offsets, _phrases(vocabulary, all_rows[order]))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * (len(at) + 1)),
                    "route": pa.array(np.append(all_routes[order[at]], 0).astype(np.int32)),
                    "bucket": pa.array(np.append(bucket[order[at]], 0).astype(np.int64)),
                    "suffixes": pa.concat_arrays([pc.binary_join(phrases, "\n"), pa.array([""])]),
                    "counts": pa.concat_arrays(
                        [
                            pa.ListArray.from_arrays(offsets, pa.array(all_counts[order])),
                            pa.array([[int(counts.sum())]], pa.list_(pa.int32())),
                        ]
                    ),
                }
            )

    def receive(table: pa.Table) -> pa.Table:
        found = {"lang": [], "n_words": [], "phrase": [], "n": []}

        def add(phrases: pa.Array, length: int, counts: np.ndarray) -> None:
            found["lang"].append(pa.repeat(table["lang"][0], len(phrases)))
            found["n_words"].append(pa.array(np.full(len(phrases), length, np.int32)))
            found["phrase"].append(phrases)
            found["n"].append(pa.array(counts))

        whole = pc.equal(table["route"], 0)
        if pc.any(whole).as_py():
            add(pa.array([""]), 0, np.array([pc.sum(pc.list_flatten(table.filter(whole)["counts"])).as_py()]))
        table = table.filter(pc.invert(whole)).combine_chunks()
        if table.num_rows:
            weights = pc.list_flatten(table["counts"]).to_numpy()
            routes = np.repeat(table["route"].to_numpy(), pc.list_value_length(table["counts"]).to_numpy())
            lines = pc.list_flatten(pc.split_pattern(table["suffixes"].cast(pa.binary()), b"\n"))
            split = pa.chunked_array(pc.split_pattern(lines, b" ")).combine_chunks()
            lengths = pc.list_value_length(split).to_numpy()
            encoded = pc.list_flatten(split).dictionary_encode()
            vocabulary = pa.concat_arrays([pa.nulls(1, pa.binary()), encoded.dictionary])
            rows = np.zeros((len(lengths), MAX_WORDS), np.int32)
            rows[np.arange(MAX_WORDS) < lengths[:, None]] = encoded.indices.to_numpy() + 1
            for at, length, counts in count_prefixes(rows, weights, routes, least):
                add(_phrases(vocabulary, rows[at, :length]), length, counts)
        return pa.table({name: pa.chunked_array(parts, type=_FOUND[name]) for name, parts in found.items()})

    return (
        docs.mapInArrow(send, _RUNS)
        .groupBy("lang", "bucket")
        .applyInArrow(receive, "lang string, n_words int, phrase string, n long")
    )


_FOUND = {"lang": pa.string(), "n_words": pa.int32(), "phrase": pa.string(), "n": pa.int64()}


def _parts(words: str, n_words: str) -> str:
    """SQL for all phrases of two words or more inside a longer one."""
    inside = f"transform(sequence(1, {n_words} - size + 1), i -> array_join(slice({words}, i, size), ' '))"
    return f"flatten(transform(sequence(2, {n_words} - 1), size -> {inside}))"


def find_collocations(
    docs: DataFrame,
    least: int = 30,
    first: int = 2000,
    absorbed: int = 80,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``first`` best phrases of two to four words in every language.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, speak most against it; ``score`` is the rounded-down value of
    2,000,000 a / (l + r), at most 1,000,000.  A phrase goes if one longer
    phrase around it makes up ``absorbed`` percent of its occurrences.  ``n`` is
    the number of words of the language, ``rank`` starts at 1.  An empty table,
    or one without frequent phrases, has no rows.
    """
    path = f"{scratch_path(docs.sparkSession, 'phrases')}/counts"
    count_phrases(docs, least, text, lang).write.parquet(path)
    counted = docs.sparkSession.read.schema("lang string, n_words int, phrase string, n long").parquet(path)
    phrases = counted.where("n_words > 1").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return counted.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = (
        phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - n_words)"))
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = (
        phrases.where("n_words > 2")
        .select("lang", "a", F.explode(F.expr(_parts("split(phrase, ' ')", "n_words"))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {absorbed}"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= first)
        .join(counted.where("n_words = 0").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
