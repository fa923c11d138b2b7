"""Words of a text and their hashes, as every text operator here counts them.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
what ``bytes.split()`` gives. Texts therefore reach Python as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, functions as F
from xxhash import xxh3_64_intdigest

# The same definition as a regular expression, for counting words inside Spark.
WORD = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive codes; empty if there are fewer."""
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    h = codes[:size].copy()
    for i in range(1, n):
        h *= _STEP
        h += codes[i : i + size]
    return mix(h)


def shingle_set(words: list[bytes], n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word shingles.

    A text with fewer than ``n`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(n, len(words))))
