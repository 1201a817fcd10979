"""Secrets in text: known formats, and strings too random to be words.

Known formats are found by patterns.  Besides them, every long unbroken string
is a candidate: a window slides over it, the window's Shannon entropy is kept
up to date from the character that enters and the one that leaves, and windows
above the limit of the string's character class are joined to spans.  Strings
that match the allow-list are not reported by entropy.  A string with several
slashes can be a path or base64: it is taken whole if most of it is random,
else each of its parts is judged alone.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from .text_udf import with_text_columns

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random_hex", "random_text")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are no secrets: UUIDs, alphabets, repeated placeholders.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(0123456789|abcdefghij|ABCDEFGHIJ|EXAMPLE|[Ee]xample|[Pp]laceholder).*",
)
#: Strings with as many slashes may be paths.
PATH_SLASHES = 3
#: Share of such a string that random windows cover if it is no path.
MOSTLY = 0.75
FIELDS = "secret_spans array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy limit, in bits a character, for strings made of one character class."""

    kind: str
    pattern: str
    min_bits: float


#: Tried in this order; strings of letters alone, or of digits alone, are in no class.
#: Letters of one case with digits may have no other characters, so that hyphenated
#: titles with a number are not taken for secrets.
CLASSES = (
    CharacterClass("random_hex", r"(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)", 3.0),
    CharacterClass("random_text", r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+", 3.8),
    CharacterClass("random_text", r"(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*", 3.6),
    CharacterClass("random_text", r"(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*", 3.5),
)


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans of assignments, access keys and hexadecimal strings."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def random_parts(value: str, window: int, min_bits: float) -> list[tuple[int, int]]:
    """Joined windows of ``value`` whose entropy is at least ``min_bits``."""
    # With counts c in a window of w characters, entropy is log2(w) - sum(c log2 c) / w.
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    limit = (math.log2(window) - min_bits) * window + 1e-9
    counts: dict[str, int] = defaultdict(int)
    total, parts = 0.0, []
    for end, char in enumerate(value, 1):
        if end > window:
            gone = value[end - window - 1]
            total -= weight[counts[gone]] - weight[counts[gone] - 1]
            counts[gone] -= 1
        counts[char] += 1
        total += weight[counts[char]] - weight[counts[char] - 1]
        if end >= window and total <= limit:
            if parts and parts[-1][1] >= end - window:
                parts[-1] = (parts[-1][0], end)
            else:
                parts.append((end - window, end))
    return parts


def scanner(window: int, classes: tuple[CharacterClass, ...], allowed: tuple[str, ...]):
    """A function that lists a text's secrets by start, then kind."""
    allow = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    patterns = [(c, re.compile(c.pattern)) for c in classes]

    def random_spans(value: str, at: int) -> Iterator[tuple[str, int, int]]:
        if len(value) < window or allow.fullmatch(value):
            return
        of = next((c for c, pattern in patterns if pattern.fullmatch(value)), None)
        spans = random_parts(value, window, of.min_bits) if of else []
        covered = sum(end - start for start, end in spans)
        if value.count("/") >= PATH_SLASHES and covered < MOSTLY * len(value):
            for part in re.finditer(r"[^/]+", value):
                yield from random_spans(part[0], at + part.start())
            return
        if of is None:
            # A prefix such as "key-" does not hide what follows it.
            for part in re.finditer(r"[A-Za-z0-9]+", value):
                if part[0] != value:
                    yield from random_spans(part[0], at + part.start())
        for start, end in spans:
            yield of.kind, at + start, at + end

    def scan(text: str | None) -> tuple[list[tuple[str, int, int]]]:
        text = text or ""
        found = known_formats(text)
        # Of all known spans up to a start, the one that reaches furthest covers most.
        known = sorted((start, end) for _, start, end in found)
        starts = [start for start, _ in known]
        reach = [0, *accumulate((end for _, end in known), max)]
        for m in CANDIDATE.finditer(text):
            for kind, start, end in random_spans(m[0], m.start()):
                if reach[bisect_right(starts, start)] < end:
                    found.append((kind, start, end))
        return (sorted(found, key=lambda x: (x[1], KINDS.index(x[0]))),)

    return scan


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    window: int = 20,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """``docs`` with ``secret_spans``: kind, start and end of every secret.

    Positions are code points, the end exclusive; spans are ordered by start,
    then by kind as in ``KINDS``.  Spans found by entropy are left out where a
    known format covers them.  The allow-list holds patterns of whole strings,
    or of whole parts of a path, and affects entropy alone.  Null and empty texts have no spans.  A column
    already named ``secret_spans`` is replaced.
    """
    return with_text_columns(docs, text, lambda: scanner(window, classes, allowed), FIELDS)
