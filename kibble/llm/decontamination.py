"""Finds benchmark items that were copied into documents.

Each document is compared with an item in windows as long as the item.  A
window can only be similar to an item if they share a shingle, so windows
are laid where a shared shingle would put the item's start; a document
shorter than the item is one window.  A window's
SimHash is looked up in blocks of bits: if two fingerprints differ in at
most RADIUS bits, some block of theirs differs in one bit at most, so the
lookup returns every item within the radius.  The weighted similarity of
the shingles, repeats included, then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from kibble.llm.fingerprints import majority
from kibble.llm.words import words_of

#: First bits of the blocks of a fingerprint.
BLOCKS = (0, 8, 15, 22, 29, 36, 43, 50, 57, 64)
#: Fingerprints up to this far apart have a block that differs in one bit at most.
RADIUS = 2 * (len(BLOCKS) - 1) - 1
#: Bytes of benchmark text that tasks hold at once; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out ^ words[i : i + n]) * np.uint64(0x100000001B3)
        out ^= out >> np.uint64(29)
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, weighted by how often each occurs."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / (a | b).total()


def texts_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, rows, word hashes) of runs of whole texts."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for words in words_of(texts):
        rows, hashes = words.hashes()
        if parts and len(rows) and parts[-1][0][-1] != rows[0]:
            yield tuple(map(np.concatenate, zip(*parts)))
            parts = []
        if len(rows):
            parts.append((rows, hashes))
    if parts:
        yield tuple(map(np.concatenate, zip(*parts)))


class ItemIndex:
    """Benchmark items by their shingles and by the blocks of their fingerprints."""

    def __init__(self, texts: pa.Array, width: int, min_similarity: float):
        self.min_similarity = min_similarity
        self.items: dict[int, tuple[int, np.ndarray]] = {}
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        places = defaultdict(lambda: defaultdict(set))
        for rows, hashes in texts_words(texts):
            for row in np.unique(rows).tolist():
                words = hashes[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")]
                size, grams = len(words), shingles(words, min(width, len(words)))
                self.items[row] = size, grams
                fingerprint = majority(grams)
                for b, value in enumerate(self.values(fingerprint)):
                    for near in (value, *(value ^ 1 << i for i in range(BLOCKS[b + 1] - BLOCKS[b]))):
                        self.blocks[size, b, near].append(row)
                for at, gram in enumerate(grams.tolist()):
                    places[min(width, size)][gram].add((at, size))
        #: By shingle width: sorted shingles, and where items of which size have them.
        self.places = {w: (np.array(sorted(p), np.uint64), [sorted(p[g]) for g in sorted(p)]) for w, p in places.items()}

    @staticmethod
    def values(fingerprint: int) -> list[int]:
        return [fingerprint >> a & (1 << b - a) - 1 for a, b in zip(BLOCKS, BLOCKS[1:])]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, similarity, first word) of each item found in each text, at its best place."""
        for rows, hashes in texts_words(texts):
            first = np.searchsorted(rows, rows)
            last = np.searchsorted(rows, rows, "right")
            windows = set()
            for width, (known, places) in self.places.items():
                grams = shingles(hashes, width)
                at = np.searchsorted(known, grams)
                at[at == len(known)] = 0
                for i in np.flatnonzero(known[at] == grams).tolist():
                    for offset, size in places[at[i]]:
                        start = max(min(i - offset, int(last[i]) - size), int(first[i]))
                        shingled = min(size, int(last[i]) - start) - width + 1
                        if i + width <= last[i] and shingled / (size - width + 1) >= self.min_similarity:
                            windows.add((int(rows[i]), width, size, start))
            for row, found in groupby(sorted(windows), lambda w: w[0]):
                best: dict[int, tuple[float, int]] = {}
                for _, width, size, start in found:
                    grams = shingles(hashes[start : min(start + size, int(last[start]))], width)
                    values = self.values(majority(grams))
                    near = {i for b, v in enumerate(values) for i in self.blocks.get((size, b, v), ())}
                    for item in near:
                        alike = similarity(grams, self.items[item][1])
                        if alike >= self.min_similarity:
                            best[item] = max(best.get(item, (0.0, 0)), (alike, int(first[start]) - start))
                yield from ((row, item, alike, -at) for item, (alike, at) in sorted(best.items()))


def item_indexes(items: DataFrame, item_id: str, text: str, width: int, min_similarity: float) -> Iterator[tuple[ItemIndex, pa.Array]]:
    """The benchmark in parts of about PASS_BYTES, each as an index and the ids of its items."""
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids, texts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in part.columns)
        yield ItemIndex(texts, width, min_similarity), ids


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): each item found in each document, at its most similar place.

    Items of fewer than ``width`` words count as one shingle; items and
    texts that are null or have no words match nothing.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long"
    found = None
    for index, ids in item_indexes(items, item_id, item_text, width, min_similarity):

        def search(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows, hits, alike, at = zip(*m) if (m := list(index.matches(b.column(1)))) else ((),) * 4
                columns = [b.column(0).take(pa.array(rows, pa.int64())), ids.take(pa.array(hits, pa.int64())), pa.array(alike, pa.float64()), pa.array(at, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "similarity", "first_word"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def is_clean(text: Column, index: ItemIndex) -> Column:
    """Whether no item of the index is found in ``text``."""

    @F.arrow_udf(BooleanType())
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.ones(len(texts), bool)
            found[[row for row, *_ in index.matches(texts)]] = False
            yield pa.array(found)

    return clean(text)


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with their columns as they were."""
    for index, _ in item_indexes(items, item_id, item_text, width, min_similarity):
        docs = docs.where(is_clean(F.col(text), index))
    return docs
