"""Removal of long passages that occur more than once.

Comparing every window of ``width`` words with every other would move one row
per word.  Instead, shorter windows are hashed only at the positions of a
difference cover: for any two positions there is a shift, smaller than the
period, that brings both onto the cover.  Two equal passages therefore share an
equally hashed anchor inside them, wherever they start.  Only around anchors
that occur twice are the full windows hashed and counted, which extends the
anchors to the exact passages.

Equal texts are folded first: copies are removed whole, and one of them stands
for all when other texts are compared.  Folded texts get consecutive numbers,
which keeps the many anchor and window rows short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sharding import number_rows
from .storage import checkpointed
from .text_udf import with_text_columns
from .word_windows import window_hashes, words

#: A place in the corpus is one integer: a text's number, then this many bits for the word.
PLACE_BITS = 28
#: All 64 bits are used, so a place may be a negative number.
MAX_TEXTS = 1 << (64 - PLACE_BITS)
PERIOD = 21
#: Every difference modulo the period occurs between two of these.
COVER = (0, 1, 4, 14, 16)


def _anchors(width: int):
    """A function that hashes a text's windows at the cover positions, in order."""
    length = width - PERIOD + 1

    def of(doc: dict) -> tuple:
        hashes = window_hashes(words(doc["text"]), length)
        at = np.arange(len(hashes))
        # Anchors only propose places to look at, so 48 bits do.
        return ((hashes[np.isin(at % PERIOD, COVER)] >> np.uint64(16)).view(np.int64),)

    return of


def _windows_around(width: int):
    """A function that hashes the full windows holding any of the given anchors."""

    def of(doc: dict) -> tuple:
        hashes = window_hashes(words(doc["text"]), width)
        near = np.zeros(len(hashes) + 1, np.int64)
        numbers = np.asarray(doc["anchors"], np.int64)
        at = numbers // len(COVER) * PERIOD + np.take(COVER, numbers % len(COVER))
        np.add.at(near, np.clip(at - PERIOD + 1, 0, len(hashes)), 1)
        np.add.at(near, np.clip(at + 1, 0, len(hashes)), -1)
        starts = np.flatnonzero(np.cumsum(near)[:-1])
        return starts, hashes[starts].view(np.int64)

    return of


def _without(width: int):
    """A function that drops the words covered by windows at the given starts."""

    def of(doc: dict) -> tuple:
        tokens = words(doc["text"])
        if doc["copied"] and len(tokens) >= width:
            return len(tokens), len(tokens), ""
        if not doc["starts"]:
            return len(tokens), 0, b" ".join(tokens).decode()
        starts = np.asarray(doc["starts"], np.int64)
        change = np.zeros(len(tokens) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        text = b" ".join([tokens[i] for i in kept]).decode()
        return len(tokens), len(tokens) - len(kept), text

    return of


def _place(number: str) -> Column:
    return (F.shiftleft("row_number", PLACE_BITS) + F.col(number)).alias("place")


def _within_places(numbers: DataFrame) -> DataFrame:
    """``numbers`` without ``row_count``; more texts than places can tell apart are an error."""
    too_many = F.raise_error(F.lit(f"more than {MAX_TEXTS} different texts")).cast("long")
    number = F.when(F.col("row_count") <= MAX_TEXTS, F.col("row_number")).otherwise(too_many)
    return numbers.withColumn("row_number", number).drop("row_count")


def _repeated(rows: DataFrame, key: str, found: str) -> DataFrame:
    """For each text number, the ``found`` places at which a ``key`` occurs more than once."""
    often = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    return (
        rows.join(often, key)
        .groupBy(F.shiftrightunsigned("place", PLACE_BITS).alias("row_number"))
        .agg(F.collect_list(F.col("place").bitwiseAND(2**PLACE_BITS - 1)).alias(found))
    )


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 35
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row of ``docs``.

    Every word covered by ``width`` consecutive words that also start anywhere
    else, in the same text or another, is removed; all occurrences go.  The
    rest is joined by single spaces.  Words are runs of characters other than
    ASCII white space; null and empty texts have none.  Repeated rows count as
    occurrences of each other.  Ids may be null or repeated and are only passed
    on; other columns are left out.

    ``width`` must exceed the cover's period of 21 words.
    """
    if width <= PERIOD:
        raise ValueError(f"width must be over {PERIOD} words")
    key = ["_hash", "_hash2"]
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("_hash"),
        # A hash goes on from that of the column before it, so the text must not come first in both.
        F.xxhash64(F.lit(2), text).alias("_hash2"),
    )
    folded = rows.groupBy(*key).agg(
        F.first("text").alias("text"), (F.count(F.lit(1)) > 1).alias("copied")
    )
    numbers = checkpointed(_within_places(number_rows(rows.select(*key).distinct())))

    def texts(found: DataFrame, *columns: str) -> DataFrame:
        """Folded texts with what was found for their numbers, in one struct ``doc``.

        Every use takes the same columns of ``folded``, so they are shuffled once.
        """
        return folded.join(found, key, "left").select(
            *key, *found.drop(*key, *columns).columns, F.struct("text", "copied", *columns).alias("doc")
        )

    anchors = with_text_columns(texts(numbers), "doc", lambda: _anchors(width), "anchors array<long>")
    anchors = anchors.select("row_number", F.posexplode("anchors").alias("number", "anchor"))
    shared = _repeated(anchors.select("anchor", _place("number")), "anchor", "anchors")
    shared = numbers.join(shared, "row_number")

    around = with_text_columns(
        texts(shared, "anchors").where("doc.anchors is not null"),
        "doc",
        lambda: _windows_around(width),
        "starts array<long>, windows array<long>",
    ).select("row_number", F.explode(F.arrays_zip("starts", "windows")).alias("w"))
    windows = around.select("row_number", "w.*").select("windows", _place("starts"))
    repeated = numbers.join(_repeated(windows, "windows", "starts"), "row_number")

    # Python follows the last join, as its output counts as dealt out anew.
    cut = rows.select("doc_id", *key).join(texts(repeated, "starts"), key)
    return with_text_columns(
        cut, "doc", lambda: _without(width), "n_words long, n_removed long, kept_text string"
    ).select("doc_id", "n_words", "n_removed", "kept_text")
