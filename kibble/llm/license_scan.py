"""Finds licence notices in documents, also where a few words were changed.

Every run of three words of every document is joined to the places where
the given texts have it.  Each match votes for a diagonal: the word at
which the text would start in the document.  A literal copy has all its
votes on one diagonal.  Words put in or left out move the rest to a
neighbouring one, so neighbouring diagonals are merged.  What they found of
the text then decides whether the place is reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.decontamination import shingles, texts_words
from kibble.llm.tables import stored, text_hash

#: Words of a run: as many as the shortest phrase that names a licence.
WIDTH = 3


def word_runs(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """(keys, at, run): a hash of each run of WIDTH words and its first word's number; then a row with the number of words and no run."""
    schema = texts.select(*keys).schema.add("at", "long").add("run", "long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words = np.zeros(len(b), np.int64)
            for rows, words in texts_words(b.column(len(keys))):
                runs = shingles(words, WIDTH)
                whole = rows[: len(runs)] == rows[WIDTH - 1 :]
                at = np.arange(len(rows)) - np.searchsorted(rows, rows)
                n_words += np.bincount(rows, minlength=len(b))
                yield batch(b, rows[: len(runs)][whole], at[: len(runs)][whole], pa.array(runs[whole].view(np.int64)))
            yield batch(b, np.arange(len(b)), n_words, pa.nulls(len(b), pa.int64()))

    def batch(b: pa.RecordBatch, rows: np.ndarray, at: np.ndarray, runs: pa.Array) -> pa.RecordBatch:
        taken = (c.take(pa.array(rows)) for c in b.columns[: len(keys)])
        return pa.RecordBatch.from_arrays([*taken, pa.array(at), runs], names=schema.names)

    return texts.select(*keys, text).mapInArrow(hashed, schema)


def scan_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]], doc_id: str = "doc_id", text: str = "text", min_similarity: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Where documents hold ``texts``, a list of (label, text) that tasks keep in memory.

    Returns two tables.  The first has a row for each document: (doc_id,
    text_hash, n_words).  The second has the places found: (doc_id, text_hash,
    nth, label, first_word, last_word, similarity), where ``nth`` is the
    text's place in the list and ``similarity`` the part of the text's runs of
    three words that the place has.

    A text of up to six words must be there word for word, and each place
    where it starts is reported.  Null counts as the empty text.  Documents
    alike in id and text have the same places, listed once.  Texts of fewer
    than three words are refused.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, label, said) for i, (label, said) in enumerate(texts)], "nth int, label string, said string")
    places = stored(word_runs(known, ["nth", "label"], "said"), "license_runs")
    sizes = places.where("run is null").select("nth", (F.col("at") - WIDTH + 1).alias("runs"))
    if sizes.where("runs < 1").count():
        raise ValueError(f"texts need {WIDTH} words at least")
    places = places.where("run is not null").join(sizes, "nth").withColumnRenamed("at", "place")

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_hash(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    runs = word_runs(rows, ["doc_id", "text_hash"], "text")
    # The texts are an argument, so their runs fit where the argument did.
    votes = stored(runs.join(F.broadcast(places), "run", "left").where("run is null or nth is not null"), "license_votes")
    documents = votes.where("run is null").select("doc_id", "text_hash", F.col("at").alias("n_words"))

    votes = votes.where("run is not null").withColumn("diagonal", F.col("at") - F.col("place"))
    of_text = ["doc_id", "text_hash", "nth", "label", "runs"]
    order = Window.partitionBy(*of_text).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.floor(F.col("runs") * (1 - min_similarity))
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("group", F.sum("apart").over(order))
    found = merged.groupBy(*of_text, "group", "place").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    found = found.groupBy(*of_text, "group").agg(F.min("first").alias("first_word"), (F.max("last") + WIDTH - 1).alias("last_word"), (F.count("*") / F.col("runs")).alias("similarity"))
    return documents, found.where(F.col("similarity") >= min_similarity).drop("runs", "group")
