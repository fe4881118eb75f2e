"""Hashes of all words of many texts at once.

A word is a run of ASCII letters, digits and bytes beyond ASCII; case is
ignored for A-Z.  With the prefix sums of ``byte * PRIME ** position``, the
hash of any run of bytes is one difference times an inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at once; a longer text is cut between words.
CHUNK = 1 << 20
PRIME = 0x9E3779B97F4A7C15
#: The lower-case byte of every byte of a word, 0 for what separates words.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint64)


@lru_cache(1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """PRIME to the power of each position of a chunk, and its inverse, modulo 2 ** 64."""
    bases = (PRIME, pow(PRIME, -1, 1 << 64))
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(CHUNK, b, np.uint64)]) for b in bases)
    return up, down


@dataclass(frozen=True)
class Words:
    """The words of a chunk: their texts' rows, and where they start and stop."""

    rows: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    sums: np.ndarray

    def hashes(self, letters: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(row, hash) of each word, or of the first ``letters`` bytes of the words that have them."""
        rows, start, stop = self.rows, self.start, self.stop
        if letters:
            long = stop - start >= letters
            rows, start = rows[long], start[long]
            stop = start + letters
        run = (self.sums[stop] - self.sums[start]) * powers()[1][start] + np.uint64(letters)
        run ^= run >> np.uint64(31)
        return rows, run * np.uint64(0xBF58476D1CE4E5B9)


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of a string array, chunk by chunk in order; null counts as the empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = int(offsets[np.searchsorted(offsets, at + CHUNK, "right") - 1])
        if to <= at:
            gaps = np.flatnonzero(LETTERS[data[at : at + CHUNK]] == 0)
            to = at + (int(gaps[-1]) + 1 if len(gaps) else min(CHUNK, end - at))
        letters = LETTERS[data[at:to]]
        inside = np.r_[False, letters != 0, False]
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        borders = offsets[(offsets > at) & (offsets < to)] - at
        first[borders] = letters[borders] != 0
        last[borders - 1] = letters[borders - 1] != 0
        start = np.flatnonzero(first)
        sums = np.r_[np.uint64(0), np.cumsum(letters * powers()[0][: to - at])]
        yield Words(np.searchsorted(offsets, start + at, "right") - 1, start, np.flatnonzero(last) + 1, sums)
        at = to
