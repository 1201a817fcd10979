"""Byte-level BPE encoding and decoding.

A long text is cut into overlapping chunks, which are split into pre-tokens in
parallel.  A chunk may begin inside a pre-token, so its first ones can be wrong.
But a pre-token depends only on what follows its start: where two neighbours both
begin one at the same place, they agree from there on.  The text is parted at
these places, the pieces are encoded on their own and their ids joined in order.
A run without such a place, however long, stays in one piece.  Texts of one chunk
are encoded where they lie; only longer ones travel between tasks.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value per text.
"""

from __future__ import annotations

import base64

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_udf import with_text_columns

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKEN = regex.compile(PATTERN)
#: The pattern looks no further than this past the start of a pre-token, or past its end.
LOOK_AHEAD = 3


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a ``.tiktoken`` file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer of ``ranks``, without special tokens."""
    return tiktoken.Encoding(
        "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def overlapping_chunks(text: str, size: int, overlap: int) -> list[tuple[int, str]]:
    """Start and text of chunks that begin every ``size`` characters and reach into the next."""
    return [(start, text[start : start + size + overlap]) for start in range(0, len(text), size)]


def meeting_point(chunk: str, size: int) -> int | None:
    """The first place where ``chunk`` and the next one, ``size`` characters on, both start a pre-token.

    None if there is none in the text they share.  ``size`` is over ``LOOK_AHEAD``.
    """
    # What ends near the chunk's end could go on in the whole text, and white space is
    # split by what follows it, so a piece may not end with it.
    last = len(chunk) - LOOK_AHEAD
    following = {m.start() for m in PRE_TOKEN.finditer(chunk, size)}
    own = (m.start() for m in PRE_TOKEN.finditer(chunk))
    shared = (at for at in own if size <= at <= last and at in following)
    return next((at for at in shared if not chunk[at - 1].isspace()), None)


def pieces_between(text: str, cuts: list[int]) -> list[tuple[int, str]]:
    """Start and text of the parts of ``text`` between ``cuts``, which are in order."""
    edges = [0, *cuts, len(text)]
    return [(a, text[a:b]) for a, b in zip(edges, edges[1:])]


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 1 << 8,
) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    ``ranks_path`` is read once, by the session's own process.  Null and empty
    texts have no ids (an empty value).  Equal long texts are encoded once.  A
    column already named ``token_ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoder():
        of = encoding(ranks.value)

        def ids(value: str | None) -> tuple[bytes]:
            return (of.encode_to_numpy(value or "", disallowed_special=()).astype("<u4").tobytes(),)

        return ids

    docs = docs.drop("token_ids")
    length = F.coalesce(F.length(text), F.lit(0))
    short = with_text_columns(docs.where(length <= chunk_chars), text, encoder, "token_ids binary")
    digest = F.sha2(text, 256).alias("digest")
    long = docs.where(length > chunk_chars)
    texts = long.select(digest, F.col(text).alias("text")).dropDuplicates(["digest"])

    part = "array<struct<start int, text string>>"
    chunks = with_text_columns(
        texts, "text", lambda: lambda t: (overlapping_chunks(t, chunk_chars, overlap_chars),), f"parts {part}"
    ).select("digest", F.inline("parts"))
    met = with_text_columns(
        chunks.repartition("digest", "start"),
        "text",
        lambda: lambda chunk: (meeting_point(chunk, chunk_chars),),
        "met int",
    )
    # Null where a chunk meets no other; such places are left out.
    cuts = met.groupBy("digest").agg(F.sort_array(F.collect_set(F.col("start") + F.col("met"))).alias("cuts"))
    pieces = with_text_columns(
        texts.join(cuts, "digest").select("digest", F.struct("text", "cuts").alias("whole")),
        "whole",
        lambda: lambda whole: (pieces_between(whole["text"], whole["cuts"]),),
        f"parts {part}",
    ).select("digest", F.inline("parts"))
    encoded = with_text_columns(pieces.repartition("digest", "start"), "text", encoder, "ids binary")
    in_order = F.array_sort(F.collect_list(F.struct("start", F.hex("ids").alias("ids"))))
    joined = encoded.groupBy("digest").agg(
        F.unhex(F.array_join(F.transform(in_order, lambda p: p["ids"]), "")).alias("token_ids")
    )
    rows = long.select(digest, F.struct("*").alias("row")).join(joined, "digest")
    return short.unionByName(rows.select("row.*", "token_ids"))


def decode(rows: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """``rows`` with ``decoded``, the joined bytes of the tokens of ``token_ids``.

    A null value decodes to no bytes.  A column already named ``decoded`` is
    replaced.
    """
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoder():
        of = encoding(ranks.value)
        return lambda ids: (of.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()),)

    return with_text_columns(rows, token_ids, decoder, "decoded binary")
