"""Column expressions shared by the loaders, leaderboards and scorers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id: optional sign, then decimal digits (checked after trimming).
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Unix seconds: one to ten digits.
SECONDS_PATTERN = r"^[0-9]{1,10}\z"

# The ten valid star ratings, half steps from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c) -> Column:
    """The 32-bit integer written in text ``c``, or null when it is not one.

    Blanks around the digits are allowed; anything else (``12a``, ``1e3``,
    ``0x1F``, empty text, a value beyond the 32-bit range) gives null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def decimal_or_null(c) -> Column:
    """The double written in text ``c`` as a plain decimal, or null.

    ``NaN``, ``Infinity``, words, exponents and comma decimals give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def seconds_or_null(c) -> Column:
    """The Unix seconds written in text ``c`` as one to ten digits, or null.

    Blanks around the digits are allowed.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SECONDS_PATTERN), t.try_cast("bigint"))


def is_half_star(c) -> Column:
    """True when ``c`` is one of the ten half-step star ratings, else false."""
    return F.coalesce(_col(c).isin(HALF_STARS), F.lit(False))


def catalog_day(c) -> Column:
    """The part of a date-added text before its first ``T``, or the whole text.

    The value is not parsed: ``2021-05-01 10:00:00`` has no ``T`` and stays
    whole, and null stays null.
    """
    return F.substring_index(_col(c), "T", 1)


def dot(a, b) -> Column:
    """Dot product of two equal-length numeric arrays, as a double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def norm(a) -> Column:
    """Euclidean length of a numeric array, as a double."""
    return F.sqrt(dot(a, a))


def cosine(a, b) -> Column:
    """Cosine of two arrays; null (never NaN or an error) for a zero vector."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)
