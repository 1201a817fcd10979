"""Hashes of word sequences, used to compare texts without moving them."""

from __future__ import annotations

import numpy as np
import xxhash

#: An odd number has an inverse modulo 2**64, so any window's sum can be brought to one scale.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; none for a null text."""
    return (text or "").encode().split()


def window_hashes(tokens: list[bytes], width: int) -> np.ndarray:
    """64-bit hash of every ``width`` consecutive tokens, in order."""
    n = len(tokens)
    if n < width or not width:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, n)
    scale = np.cumprod(np.full(n, BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * scale)])
    back = np.cumprod(np.full(n - width + 1, INVERSE, np.uint64))
    return (sums[width:] - sums[:-width]) * back
