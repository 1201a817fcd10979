"""Benchmark decontamination of training text.

The normalised word n-grams of benchmark items form a table that every task
receives: their hashes in order, and for each the place where it stands in the
items' text.  The windows of a text are looked up by hash, and a hit is verified
against the words themselves.  The table takes about five bytes for each byte of
the benchmark; a large benchmark is read in parts of bounded size, and the texts
are scanned for one part after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed
from .text_udf import with_text_columns
from .word_windows import window_hashes

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
FIELDS = "n_words long, hit_ranges array<struct<start long, end long>>, hit_items array<string>"


def normalised_words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z in lower case; ASCII punctuation and blanks part them."""
    return (text or "").encode().translate(WORD_BYTES).split()


class NgramTable:
    """Benchmark n-grams by length, with the items that hold each of them."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int):
        self.items: list[str | None] = []
        text = bytearray()
        # Hashes, places in the text and item numbers of the windows of each length.
        found: dict[int, tuple[bytearray, ...]] = defaultdict(lambda: (bytearray(), bytearray(), bytearray()))
        for number, (item, item_text) in enumerate(items):
            self.items.append(item)
            words = normalised_words(item_text)
            if not words:
                continue
            length = min(width, len(words))
            sizes = np.fromiter(map(len, words), np.int64) + 1
            places = (len(text) + np.cumsum(sizes) - sizes)[: len(words) - length + 1]
            columns = window_hashes(words, length), places, np.full(len(places), number)
            for held, more in zip(found[length], columns, strict=True):
                held += more.tobytes()
            text += b" ".join(words) + b" "
        self.text = bytes(text)
        self.windows = {}
        for length, (hashes, places, numbers) in found.items():
            order = np.argsort(np.frombuffer(hashes, np.uint64))
            self.windows[length] = tuple(
                np.frombuffer(column, kind)[order]
                for column, kind in ((hashes, np.uint64), (places, np.int64), (numbers, np.int64))
            )

    def _hits(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """First word, end and item of every window of ``words`` that an item holds too."""
        for length, (hashes, places, numbers) in self.windows.items():
            if len(words) < length:
                continue
            looked_up = window_hashes(words, length)
            first = np.searchsorted(hashes, looked_up)
            known = hashes[np.minimum(first, len(hashes) - 1)] == looked_up
            for start in np.flatnonzero(known).tolist():
                window = b" ".join(words[start : start + length]) + b" "
                at = first[start]
                while at < len(hashes) and hashes[at] == looked_up[start]:
                    if self.text.startswith(window, places[at]):
                        yield start, start + length, numbers[at]
                    at += 1

    def scan(self, row: dict) -> tuple:
        """Word count, joined word ranges inside hits, and the ids of the items hit.

        ``row`` holds a text, with the ranges and ids found in it before.
        """
        words = normalised_words(row["text"])
        hits = {(r["start"], r["end"]) for r in row["ranges"] or ()}
        names = set(row["items"] or ())
        for start, end, item in self._hits(words):
            hits.add((start, end))
            names.add(self.items[item])
        ranges: list[tuple[int, int]] = []
        for start, end in sorted(hits):
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
            else:
                ranges.append((start, end))
        return len(words), ranges, sorted(names - {None})


def _parts(items: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """``items`` in lists of up to ``max_bytes`` of text, or of one longer item; at least one list."""
    part, size = [], 0
    for item, text in items:
        more = len((text or "").encode())
        if part and size + more > max_bytes:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += more
    yield part


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    part_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with the places where they repeat ``benchmark`` items.

    Adds ``n_words``, ``hit_ranges`` (ranges of word positions inside any
    occurrence of an item's window, joined, end exclusive) and ``hit_items``
    (distinct ids of items with such windows, as sorted strings).  A window is
    ``width`` words, or a whole item of fewer.  Null and empty texts have no
    words, on either side; hits of an item without an id count as hits, but
    name no item.  Columns named like a result are replaced.

    A benchmark of over ``part_bytes`` of text goes to the tasks in parts of that
    size.  The rows found with one part are written before the next is sent.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id).cast("string"), item_text).toLocalIterator()
    ranges, names = F.lit(None).cast("array<struct<start long, end long>>"), F.lit(None).cast("array<string>")
    found, table = docs, None
    for part in _parts(items, part_bytes):
        if table:
            found = checkpointed(found)
            table.unpersist()
            ranges, names = F.col("hit_ranges"), F.col("hit_items")
        table = context.broadcast(NgramTable(part, width))
        row = F.struct(F.col(text).alias("text"), ranges.alias("ranges"), names.alias("items"))
        found = with_text_columns(found, row, lambda table=table: table.value.scan, FIELDS)
    return found
