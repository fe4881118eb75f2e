"""Groups of near-duplicate documents: SimHash fingerprints that differ in at most two bits.

Fingerprints meet at anchors, the words of a covering code.  Two halves of
23 bits are each covered by the binary Golay code: every 23-bit value lies
within 3 bits of exactly one code word.  A fingerprint lives at the anchor
of its two nearest code words and also visits every anchor within the
covering radius plus the allowed distance.  A fingerprint two bits away
from another therefore visits the other's home, so comparing residents
with visitors at each anchor finds every link.  There are 2 ** 24 anchors,
each with few fingerprints, and equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.components import components
from kibble.llm.fingerprints import simhash
from kibble.llm.tables import spread_join, stored, text_hash

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code of 23-bit words.
GENERATOR = 0b110001110101
LENGTH, RADIUS = 23, 3
#: Fingerprints visit anchors up to this many bits beyond the covering radius.
MAX_DISTANCE = 2


def remainder(word: int) -> int:
    for bit in range(LENGTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


@lru_cache(1)
def errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns that lead from a word to near code words: (patterns, first pattern of remainder and excess, remainders by half words).

    Patterns are sorted by the word's remainder, then by how many bits they
    have beyond the covering radius.
    """
    single = [remainder(1 << i) for i in range(LENGTH)]
    found = []
    for n in range(RADIUS + MAX_DISTANCE + 1):
        for bits in combinations(range(LENGTH), n):
            rest = 0
            for b in bits:
                rest ^= single[b]
            found.append((rest * (MAX_DISTANCE + 1) + max(0, n - RADIUS), sum(1 << b for b in bits)))
    keys, patterns = np.array(sorted(found)).T
    first = np.searchsorted(keys, np.arange(2048 * (MAX_DISTANCE + 1) + 1))
    halves = np.zeros((2, 4096), np.int64)
    for i, r in enumerate(single):
        halves[i // 12] ^= np.where(np.arange(4096) >> i % 12 & 1, r, 0)
    return patterns, first, halves


def near_words(values: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """How many code words lie ``excess`` bits beyond the radius from each 23-bit value (within it, for 0), and where they start."""
    _, first, halves = errors()
    key = (halves[0][values & 4095] ^ halves[1][values >> 12]) * (MAX_DISTANCE + 1) + excess
    return first[key + 1] - first[key], first[key]


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of fingerprint, anchor) for each anchor within the radius plus ``distance``."""
    patterns = errors()[0]
    bits = fingerprints.view(np.uint64)
    low = (bits & np.uint64((1 << LENGTH) - 1)).astype(np.int64)
    high = (bits >> np.uint64(LENGTH) & np.uint64((1 << LENGTH) - 1)).astype(np.int64)
    found = []
    for i in range(distance + 1):
        for j in range(distance + 1 - i):
            (n, a), (m, b) = near_words(low, i), near_words(high, j)
            which = np.repeat(np.arange(len(bits)), n * m)
            k = np.arange(len(which)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            x = low[which] ^ patterns[a[which] + k // m[which]]
            y = high[which] ^ patterns[b[which] + k % m[which]]
            found.append((which, x << LENGTH | y))
    return np.concatenate([w for w, _ in found]), np.concatenate([a for _, a in found])


def at_anchors(fingerprints: DataFrame, distance: int, name: str) -> DataFrame:
    """(anchor, ``name``): column ``fingerprint`` at each anchor within the radius plus ``distance``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = b.column(0).to_numpy()
            for i in range(0, len(values), 2000):
                which, anchor = anchors(values[i : i + 2000], distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[i : i + 2000][which])], names=["anchor", name])

    return fingerprints.select("fingerprint").mapInArrow(place, f"anchor long, {name} long")


def near_links(fingerprints: DataFrame, max_bits: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct values in column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_DISTANCE:
        raise ValueError(f"max_bits must be from 0 to {MAX_DISTANCE}")
    residents, visitors = at_anchors(fingerprints, 0, "a"), at_anchors(fingerprints, max_bits, "b")
    near = (residents["anchor"] == visitors["anchor"]) & (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # A fingerprint visits some 60 anchors, far more than Spark expects when it looks for a table to broadcast.
    return residents.join(visitors.hint("merge"), near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, root) of each document.

    ``component_id`` is the smallest id among the documents that are linked
    to this one directly or through others.  Fingerprints are those of
    ``fingerprints.text_fingerprint``; null texts count as empty, and empty
    texts are linked to each other.  Rows without an id take part; their
    component is null if no row of it has an id.  ``root`` is a fingerprint
    that names the group.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_hash(F.col(text)).alias("text_hash"), simhash(F.col(text), width).alias("fingerprint"))
    rows = stored(rows, "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "classes")
    roots = components(near_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(classes.join(roots, "fingerprint"), "linked")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = spread_join(linked.select("fingerprint", "root"), firsts, ["root"]).select("fingerprint", "root", "component_id")
    copies = classes.where("n > 1").join(roots, "fingerprint", "left_anti").select("fingerprint", F.col("fingerprint").alias("root"), "first")
    joined = spread_join(rows, groups.union(copies), ["fingerprint"], "left")
    alone = F.col("root").isNull()
    return joined.select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("fingerprint")).otherwise(F.col("root")).alias("root"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group, its columns as they were.

    A document that is stored more than once stays once.  Documents without
    an id give way to those with one.
    """
    groups = near_duplicate_groups(docs, doc_id, text, width, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = groups.groupBy("root").agg(first).select("first.doc_id", "first.text_hash").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), text_hash(F.col(text)).alias("hash"))
    joined = rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    once = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.lit(1)))
    return joined.withColumn("nth", once).where("nth = 1").select("row.*")
