"""Exact ranked search of documents for the words of many queries.

A document's score is a sum of one impact for each query word that it
holds, so a query needs only the documents that can still reach its k-th
best score.  Words are taken in order of weight.  While the bound of the
lightest words together stays below that score, documents that hold only
those words are skipped, and the lists of those words are looked up only
for documents that other words made promising (MaxScore).

The largest impacts of two words seldom meet in one document.  So each
pair of neighbours in a query's order has an intersection list, made
beforehand, that tells the largest joint impact of the documents that
hold both.  The bound of several words is the least sum over all ways to
cover them by single words and such pairs.

Only the lists of words that queries use are kept, next to their
documents: no word's list is gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.tables import stored
from kibble.llm.words import words_of

#: The words that ``words_of`` finds: ASCII letters, digits and all beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of query text that tasks hold at once; more queries take more passes.
PASS_BYTES = 4 << 20


@dataclass(frozen=True)
class Queries:
    """Queries by number: their ids, the sorted hashes of all their words, and each one's words as places there."""

    ids: pa.Array
    vocabulary: np.ndarray
    words: list[np.ndarray]


def query_passes(queries: DataFrame, query_id: str, text: str) -> Iterator[Queries]:
    """The queries in parts of about PASS_BYTES; rows of one id make one query."""
    queries = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow()
        ids, texts = part.column("id").combine_chunks().dictionary_encode("encode"), part.column("text").combine_chunks()
        found = [(rows, hashes) for words in words_of(texts) for rows, hashes in [words.hashes()]]
        rows, hashes = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
        vocabulary, places = np.unique(hashes, return_inverse=True)
        query, places = np.divmod(np.unique(ids.indices.to_numpy()[rows] * len(vocabulary) + places), max(len(vocabulary), 1))
        yield Queries(ids.dictionary, vocabulary, np.split(places, np.searchsorted(query, np.arange(1, len(ids.dictionary))))[: len(ids.dictionary)])


def word_lists(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_words, words, times) of each document that has words: which of the vocabulary it holds, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = [np.zeros(0, np.int64)]
            for words in words_of(b.column(1)):
                rows, hashes = words.hashes()
                at = np.searchsorted(vocabulary, hashes)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(rows), bool)
                keys.append(rows[known] * len(vocabulary) + at[known])
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            rows, places = np.divmod(keys, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(rows, np.arange(len(b) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in ((places, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), *lists], names=["doc_id", "n_words", "words", "times"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    return rows.where("n_words > 0").mapInArrow(count, "doc_id long, n_words long, words array<int>, times array<long>")


@dataclass(frozen=True)
class Impacts:
    """What a word adds to a document's score, in whole numbers; long documents need a word more often."""

    weights: np.ndarray
    documents: int
    all_words: int

    @classmethod
    def of(cls, lists: DataFrame, vocabulary: np.ndarray) -> Impacts:
        documents, all_words = lists.agg(F.count("*"), F.sum("n_words")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for word, n in lists.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            holding[word] = n
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        return cls(np.array(weights, np.int64), documents, all_words or 0)

    def lists(self, batch: pa.RecordBatch) -> WordIndex:
        n_words, words, times = batch.column("n_words").to_numpy(), batch.column("words"), batch.column("times")
        doc = np.repeat(np.arange(len(batch)), words.value_lengths().to_numpy())
        words, times = words.flatten().to_numpy(), times.flatten().to_numpy()
        length = 10 + 90 * n_words[doc] * self.documents // max(self.all_words, 1)
        order = np.argsort(words, kind="stable")
        impact = self.weights[words] * (1_000_000_000 * times // (1000 * times + 8 * length))
        return WordIndex(np.searchsorted(words[order], np.arange(len(self.weights) + 1)), doc[order], impact[order], len(batch))


@dataclass(frozen=True)
class WordIndex:
    """For each word, the documents of a batch that hold it, in order, and their impacts."""

    first: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    size: int

    def __getitem__(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        of = slice(self.first[word], self.first[word + 1])
        return self.docs[of], self.impacts[of]


def largest_impacts(lists: DataFrame, impacts: Impacts, pairs: np.ndarray) -> np.ndarray:
    """The largest joint impact of each pair of words over the documents that hold both; a word paired with itself counts once."""

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(pairs), np.int64)
        for b in batches:
            index = impacts.lists(b)
            other = np.zeros(index.size, np.int64)
            for i, (x, y) in enumerate(pairs.tolist()):
                docs, impact = index[y]
                if x != y and len(docs):
                    others, joint = index[x]
                    other[others] = joint
                    impact = (impact + other[docs])[other[docs] > 0]
                    other[others] = 0
                most[i] = max(most[i], impact.max(initial=0))
        some = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(most[some])], names=["pair", "most"])

    most = np.zeros(len(pairs), np.int64)
    for pair, value in lists.mapInArrow(largest, "pair long, most long").groupBy("pair").agg(F.max("most")).collect():
        most[pair] = value
    return most


@dataclass(frozen=True)
class Plan:
    """A query's words from light to heavy, and a bound for what the first i of them can add up to."""

    words: np.ndarray
    bounds: np.ndarray


def plan_queries(lists: DataFrame, impacts: Impacts, queries: Queries) -> list[Plan]:
    ordered = [words[np.argsort(impacts.weights[words], kind="stable")] for words in queries.words]
    alone = np.arange(len(queries.vocabulary)).repeat(2).reshape(-1, 2)
    neighbours = np.unique(np.concatenate([np.zeros((0, 2), int), *(np.column_stack([w[:-1], w[1:]]) for w in ordered)]), axis=0)
    pairs = np.concatenate([alone, neighbours])
    most = dict(zip(map(tuple, pairs.tolist()), largest_impacts(lists, impacts, pairs).tolist()))
    plans = []
    for words in ordered:
        bounds = [0]
        for i, word in enumerate(words.tolist()):
            bound = bounds[i] + most[word, word]
            if i:
                before = int(words[i - 1])
                bound = min(bound, bounds[i - 1] + max(most[before, word], most[before, before], most[word, word]))
            bounds.append(bound)
        plans.append(Plan(words, np.array(bounds)))
    return plans


def reaching(plan: Plan, index: WordIndex, scores: np.ndarray, least: int) -> np.ndarray:
    """The documents that score ``least`` or more; ``scores``, all zero at first, then holds their scores."""
    needed = int(np.searchsorted(plan.bounds, least)) - 1
    for word in plan.words[needed:].tolist():
        docs, impacts = index[word]
        scores[docs] += impacts
    found = np.flatnonzero(scores)
    for i in range(needed - 1, -1, -1):
        found = found[scores[found] + plan.bounds[i + 1] >= least]
        docs, impacts = index[int(plan.words[i])]
        if not len(found) or not len(docs):
            continue
        at = np.searchsorted(docs, found)
        at[at == len(docs)] = 0
        holds = docs[at] == found
        scores[found[holds]] += impacts[at[holds]]
    return found[scores[found] >= least]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents that score highest for each query, or all that score above 0.

    Equal scores go by smaller id.  Each row of ``docs`` is a document of its
    own, repeated or not.  Null and empty texts have no words and don't count
    as documents; a document without an id counts but is never returned.
    Query rows of one id make one query, and a word counts once in a query.
    """
    kind = queries.schema[query_id].dataType.simpleString()
    found = None
    for part in query_passes(queries, query_id, query_text):
        lists = stored(word_lists(docs, part.vocabulary, doc_id, text), "word_lists")
        impacts = Impacts.of(lists, part.vocabulary)
        plans = plan_queries(lists, impacts, part)

        def best(batches: Iterator[pa.RecordBatch], part=part, impacts=impacts, plans=plans) -> Iterator[pa.RecordBatch]:
            top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(plans)
            for b in batches:
                ids, index = b.column("doc_id").to_numpy(), impacts.lists(b)
                for q, plan in enumerate(plans):
                    scores = np.zeros(index.size, np.int64)
                    known, high = top[q]
                    docs = reaching(plan, index, scores, int(high[-1]) if len(high) == k else 1)
                    if len(docs):
                        known, high = np.concatenate([known, ids[docs]]), np.concatenate([high, scores[docs]])
                        first = np.lexsort([known, -high])[:k]
                        top[q] = known[first], high[first]
            rows = np.repeat(np.arange(len(plans)), [len(known) for known, _ in top])
            ids, scores = (pa.array(np.concatenate([np.zeros(0, np.int64), *values])) for values in zip(*top)) if top else (pa.array([], pa.int64()),) * 2
            yield pa.RecordBatch.from_arrays([part.ids.take(pa.array(rows)), ids, scores], names=["query_id", "doc_id", "score"])

        hits = lists.where("doc_id is not null").mapInArrow(best, f"query_id {kind}, doc_id long, score long")
        found = hits if found is None else found.union(hits)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
