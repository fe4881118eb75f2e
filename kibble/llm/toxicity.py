"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term, so it cannot tell an insult that
stands alone from an insult that meets a group mention.  A factorization
machine also gives every term a short vector; the inner product of two
terms' vectors is the weight of their meeting, and it is learned even for
pairs that are rare in the labelled texts.

Terms are the words of a text (lower case, outer punctuation removed) and
the words' first letters, hashed into a fixed number of buckets, so the
model's size never depends on the vocabulary.  The model is fitted on a
bounded sample of labelled texts; scoring reads every whole text once,
where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kibble.llm.words import words_of

#: Lengths in bytes of the word beginnings that count as terms beside the whole word.
STEMS = (4, 5, 6)
#: Terms are hashed into 2 ** BITS buckets.
BITS = 20
#: Labelled texts that a model is fitted on, at most.
MAX_ROWS = 6_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine: buckets it uses, their weights and vectors."""

    used: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` texts; text ``rows[i]`` holds the used term ``terms[i]``."""
        total = self.bias + np.bincount(rows, self.weights[terms], n)
        for v in self.vectors.T:
            meet = np.bincount(rows, v[terms], n) ** 2 - np.bincount(rows, v[terms] ** 2, n)
            total += 0.5 * meet
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def hashed_terms(texts: pa.Array, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of string array ``texts``.

    Terms are buckets, or what ``place`` has for them where that isn't negative.
    """
    found = [np.zeros(0, np.int64)]
    for words in words_of(texts):
        for n in (0, *STEMS):
            rows, hashes = words.hashes(n)
            term = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
            term = term if place is None else place[term]
            found.append(rows[term >= 0] << BITS | term[term >= 0])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def sampled_terms(labelled: DataFrame, text: str, label: str, max_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed terms and labels of at most ``max_rows`` labelled texts, drawn by a hash of the text."""
    sample = (
        labelled.select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).cast("int").alias("y"))
        .where("y is not null")
        .orderBy(F.xxhash64("t", "y"))
        .limit(max_rows)
    )

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, found = hashed_terms(b.column(0))
            found = [t.astype("<i4").tobytes() for t in np.split(found, np.searchsorted(rows, range(1, len(b))))][: len(b)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), b.column(1)], names=["terms", "y"])

    spread = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    got = spread.mapInArrow(terms, "terms binary, y int").toArrow()
    rows = sorted(zip(got.column("terms").to_pylist(), got.column("y").to_pylist()))
    return [np.frombuffer(t, "<i4") for t, _ in rows], np.array([y for _, y in rows], float)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", max_rows: int = MAX_ROWS) -> DataFrame:
    """``docs`` with their labels, for at most ``max_rows`` labels drawn by a hash of the id.

    Only ids are shuffled to draw them.  The drawn labels, whose number is
    bounded, then go to where the texts lie.  Labels that are null or have no
    document are not drawn.
    """
    known = labels.select(doc_id, label).where(F.col(label).isNotNull()).join(docs.select(doc_id), doc_id, "left_semi")
    drawn = known.orderBy(F.xxhash64(doc_id), doc_id, label).limit(max_rows)
    return docs.join(F.broadcast(drawn), doc_id)


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows: int = MAX_ROWS,
    max_terms: int = 768,
    factors: int = 4,
    steps: int = 250,
    seed: int = 7,
) -> ToxicityModel:
    """Fit the model on rows of ``labelled`` whose label is 0 or 1.

    At most ``max_rows`` rows are used.  Of the hashed terms, the
    ``max_terms`` whose presence tells most about the label take part.
    Null texts count as empty; rows without a label are ignored.  Without
    any labelled row every text scores 0.
    """
    terms, y = sampled_terms(labelled, text, label, max_rows)
    return fit_terms(terms, y, max_terms, factors, steps, seed)


def fit_terms(
    terms: list[np.ndarray], y: np.ndarray, max_terms: int, factors: int, steps: int, seed: int
) -> ToxicityModel:
    """Fit on texts given as arrays of distinct buckets, by full-batch Adam on the log loss."""
    if not len(y) or not y.any():
        return ToxicityModel(np.zeros(0, int), -30.0, np.zeros(0), np.zeros((0, factors)))
    rows = np.repeat(np.arange(len(y)), [len(t) for t in terms])
    flat = np.concatenate(terms) if len(rows) else np.zeros(0, int)
    buckets = 1 << BITS
    n1, n0 = y.sum(), len(y) - y.sum()
    in1, in0 = np.bincount(flat, y[rows], buckets), np.bincount(flat, 1 - y[rows], buckets)
    p1, p0, p = in1 / n1, in0 / max(n0, 1), (in1 + in0) / len(y)
    tells = (p1 - p0) / np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / n1 + 1 / max(n0, 1)) + 1e-12)
    tells[in1 + in0 < 2] = 0
    used = np.sort(np.argsort(-np.abs(tells), kind="stable")[:max_terms])
    used = used[tells[used] != 0]

    place = np.full(buckets, -1)
    place[used] = np.arange(len(used))
    keep = place[flat] >= 0
    x = np.zeros((len(y), len(used)), np.float32)
    x[rows[keep], place[flat[keep]]] = 1
    rng = np.random.default_rng(seed)
    theta = [np.array([np.log((n1 + 1) / (n0 + 1))], np.float32), np.zeros(len(used), np.float32), rng.normal(0, 0.01, (len(used), factors)).astype(np.float32)]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        bias, w, v = theta
        xv = x @ v
        z = bias + x @ w + 0.5 * ((xv**2).sum(1) - x @ (v**2).sum(1))
        e = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)).astype(np.float32)
        xe = x.T @ e
        gradients = [e.sum(keepdims=True), xe + 1e-4 * w, x.T @ (xv * e[:, None]) - v * xe[:, None] + 1e-3 * v]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            theta[i] = theta[i] - 0.05 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(used, float(theta[0][0]), theta[1].astype(float), theta[2].astype(float))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic, from 0 to 1; null counts as the empty text."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = np.full(1 << BITS, -1)
        place[model.used] = np.arange(len(model.used))
        for texts in batches:
            yield pa.array(model.scores(*hashed_terms(texts, place), len(texts)))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they were."""
    return docs.where(toxicity(F.col(text), model) < threshold)
