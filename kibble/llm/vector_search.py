"""Exact search for the largest inner products, bucket by bucket of similar length.

A task holds a block of queries and reads candidates from the longest to
the shortest, a bucket at a time.  What a query must reach to change its
current best list, divided by its own length and the bucket's greatest,
is the cosine that a candidate needs.  Above 1, no shorter vector can help
and the query is done.  If the cosine is high, a candidate's value in the
query's largest coordinate must lie in a narrow range, which leaves few to
verify; else a lower bound on the candidate's length decides.  Bounds are
doubles with a margin; the products of what remains are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that a task holds.  It compares them with SPLIT candidates; with both
#: numbers alike, the fewest copies of vectors are shuffled for a task's work.
QUERY_BLOCK = 16_384
SPLIT = 16_384
#: Queries that are compared with a bucket at once.
STEP = 1024
LONG = np.iinfo(np.int64)
#: Candidates of a bucket.
BUCKET = 2048
#: From this cosine on, candidates are pruned by a coordinate rather than by length.
COORDINATE_COSINE = 0.8


def longs(products: np.ndarray) -> np.ndarray:
    """Products as longs; those beyond a long's range become its nearest end."""
    return (products.clip(LONG.min, LONG.max) if products.dtype == object else products).astype(np.int64)


class Best:
    """The ``k`` largest products so far of each query of a block; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floats = vectors.astype(float)
        self.lengths = np.sqrt((self.floats**2).sum(1))
        self.focus = np.abs(self.floats).argmax(1) if vectors.shape[1] else np.zeros(len(ids), int)
        self.most = np.abs(self.floats).max(initial=0)
        self.least = np.full(len(ids), LONG.min)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with a bucket of candidates of similar length."""
        floats = vectors.astype(float)
        lengths = np.sqrt((floats**2).sum(1))
        bound = self.most * np.abs(floats).max(initial=0) * max(vectors.shape[1], 1)
        if bound < 2**53:  # doubles hold every sum exactly
            own, others = self.floats, floats
        elif bound < 2**62:
            own, others = self.vectors, vectors
        else:
            own, others = self.vectors.astype(object), vectors.astype(object)
        reach = self.lengths * lengths.max()
        cosine = np.divide(self.least, reach, out=np.where(self.least > 0, np.inf, -np.inf), where=reach > 0)
        near = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + 1e-9))
        for q in near:
            value = self.floats[q, self.focus[q]] / self.lengths[q]
            t = min(cosine[q], 1.0)
            spread = np.sqrt((1 - min(value**2, 1)) * (1 - t**2)) + 1e-6
            part = floats[:, self.focus[q]] / np.maximum(lengths, 1e-300)
            # a shorter candidate needs a higher cosine, so the bucket's bound is safe for all
            kept = np.flatnonzero(part >= value * t - spread if value > 0 else part <= value * t + spread)
            self.update(q, ids[kept], longs(others[kept] @ own[q]))
        wide = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(wide):
            needed = np.divide(self.least[wide], self.lengths[wide], out=np.full(len(wide), -np.inf), where=self.lengths[wide] > 0)
            long = lengths >= needed.min() * (1 - 1e-9) if needed.min() > 0 else np.ones(len(ids), bool)
            for q, scores in zip(wide, longs(own[wide] @ others[long].T)):
                self.update(q, ids[long], scores)

    def update(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = (scores >= self.least[q]) & (ids != self.ids[q])
        if not kept.any():
            return
        scores, ids = np.r_[self.found[q][0], scores[kept]], np.r_[self.found[q][1], ids[kept]]
        order = np.lexsort((ids, ~scores))[: self.k]  # ~ turns the order of all longs around
        self.found[q] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[q] = scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        queries = np.repeat(self.ids, [len(i) for _, i in self.found])
        scores = np.concatenate([s for s, _ in self.found])
        return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(np.concatenate([i for _, i in self.found])), pa.array(scores)], names=["query_id", "vec_id", "score"])


def search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows (group, is_candidate, vec_id, vector), each group's queries first and then its candidates from the longest."""
    group, queries, best = None, [], []
    for b in batches:
        groups, kinds, ids = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        edges = np.flatnonzero((groups[1:] != groups[:-1]) | (kinds[1:] != kinds[:-1])) + 1
        for lo, hi in zip(np.r_[0, edges], np.r_[edges, len(ids)]):
            if lo == hi:
                continue
            if groups[lo] != group:
                yield from (block.rows() for block in best)
                group, queries, best = groups[lo], [], []
            for at in range(lo, hi, BUCKET):
                to = min(at + BUCKET, hi)
                part = b.column(3).slice(at, to - at)
                vectors = part.flatten().to_numpy().reshape(to - at, -1)
                if not kinds[lo]:
                    queries.append((ids[at:to], vectors))
                elif queries:
                    if not best:
                        held, own = map(np.concatenate, zip(*queries))
                        best = [Best(held[i : i + STEP], own[i : i + STEP], k) for i in range(0, len(held), STEP)]
                    for block in best:
                        block.visit(ids[at:to], vectors)
    yield from (block.rows() for block in best)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both tables hold arrays of integers.  Products are exact; those beyond a
    long's range count as its nearest end.
    Rows with the query's own id are left out, and ties go to the smaller
    id.  Rows without an id or with nulls in the vector take no part, and
    vectors are compared with those of their own size only.  A query that is
    given twice counts once.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
        return df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    blocks, splits = 1 + queries.count() // QUERY_BLOCK, 1 + vectors.count() // SPLIT
    block, split = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(splits))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = queries.withColumn("block", block).withColumn("split", each(splits)).withColumn("candidate", F.lit(False))
    read = vectors.withColumn("split", split).withColumn("block", each(blocks)).withColumn("candidate", F.lit(True))
    group = F.xxhash64("block", "split", F.size("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = held.unionByName(read).select(group.alias("group"), "candidate", "vec_id", "vector", length.alias("length"))
    rows = rows.repartition("group").sortWithinPartitions("group", "candidate", F.desc("length")).select("group", "candidate", "vec_id", "vector")
    found = rows.mapInArrow(lambda batches: search(batches, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
