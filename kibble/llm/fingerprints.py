"""SimHash fingerprints of texts: 64 bits that differ in few places for texts with most shingles in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kibble.llm.tokens import slices

#: Bit b of each byte value, to count the bits of many hashes by their bytes' frequencies.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
BYTE_PLACE = np.arange(8, dtype=np.uint16) << 8


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of ``hashes``."""
    return from_counts(bit_counts(hashes), len(hashes))


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the unsigned 64-bit ``hashes`` have each bit set, lowest first."""
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) | BYTE_PLACE
    return (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE).ravel()


def from_counts(counts: np.ndarray, total: int) -> int:
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def text_fingerprint(text: bytes, width: int) -> int:
    """Fingerprint of the ``width``-word shingles of a text, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case; shingles are hashed by XXH64 with seed 42.  A text of fewer words
    is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    counts, total, rest = np.zeros(64, np.int64), 0, []
    for part in slices(text.lower()):
        words = rest + part.split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        if len(hashes):
            counts, total = counts + bit_counts(hashes), total + len(hashes)
        rest = words[max(0, len(words) - width + 1) :]
    if not total and rest:
        return xxh64_intdigest(b" ".join(rest), 42)
    return from_counts(counts, total)


def simhash(text: Column, width: int) -> Column:
    """The fingerprint as a bigint of the same 64 bits; null counts as the empty text."""

    @F.arrow_udf(LongType())
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [text_fingerprint(t.as_py() or b"", width) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(text.cast("binary"))
