"""Token ids in compressed files that give quick access to single documents.

Each document is a zstandard frame of its own, so reading one needs no
other.  Short documents compress well all the same, because all frames
share a dictionary that is trained on the ids of a bounded sample.

A file starts with MAGIC and the dictionary's SHA-256; frames of
little-endian ids (two bytes each if the vocabulary allows, else four)
follow in ascending order of the documents' ids.  The index is a table with
the file, offset and size of each frame.  It is stored in the same folder as
the files, and so is the dictionary: ``open_tokens`` reads the folder in any
later session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.files import create, new_folder, read_ranges
from kibble.llm.tables import text_hash
from kibble.llm.tokens import word_encoder

MAGIC = b"TOKENS01"
#: Documents longer than this are not drawn for the dictionary's sample.
SAMPLE_CHARS = 50_000


@dataclass(frozen=True)
class TokenStore:
    """Stored documents: ``index`` has one row for each; the dictionary opens their frames."""

    index: DataFrame
    dictionary: bytes
    id_bytes: int
    folder: str


def open_tokens(spark: SparkSession, folder: str) -> TokenStore:
    """The documents that ``write_tokens`` stored in ``folder``."""
    header = spark.read.parquet(f"{folder}/dictionary").first()
    return TokenStore(spark.read.parquet(f"{folder}/index"), bytes(header["dictionary"]), header["id_bytes"], folder)


def train_dictionary(docs: DataFrame, tokenizer: str, id_bytes: int, documents: int, size: int) -> bytes:
    """A dictionary of about ``size`` bytes from the ids of at most ``documents`` documents.

    They are drawn by a hash of id and text.  Tasks pass on only hashes below
    a limit that about twice as many documents meet, however many there are.
    """
    import zstandard

    drawn = F.xxhash64("doc_id", "text")
    part = min(1.0, 2 * documents / max(docs.count(), 1))
    sample = docs.where(F.length("text").between(1, SAMPLE_CHARS) & (drawn <= int((2 * part - 1) * (2**63 - 1024))))
    texts = sample.orderBy(drawn).limit(documents).select("text").toArrow().column(0).combine_chunks()
    parts = [np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes() for ids in word_encoder(tokenizer).encode(texts)]
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:  # too few documents to train on: their ids themselves then
        return b"".join(parts)[-size:]


def write_tokens(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, sample_documents: int = 2000, dictionary_bytes: int = 64 << 10
) -> TokenStore:
    """Encode whole texts and write them in ascending order of ``doc_id``.

    ``end_id`` follows each document; null texts count as empty.  Documents
    without an id come first; those that share one are ordered by a hash of
    their text.  ``tokenizer`` is a tokenizer file's content.
    """
    import zstandard

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_bytes = 2 if len(word_encoder(tokenizer).closes) <= 1 << 16 and end_id < 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, id_bytes, sample_documents, dictionary_bytes)
    folder = new_folder(docs.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        file = out = None
        at = before = 0
        for b in batches:
            if out is None:
                file, out = create(folder, ".tokens")
                at = out.write(MAGIC + hashlib.sha256(dictionary).digest())
            places = []
            for ids in encoder.encode(b.column(1)):
                ids = np.frombuffer(ids + end, "<u4")
                frame = compressor.compress(ids.astype(f"<u{id_bytes}").tobytes())
                out.write(frame)
                places.append((at, len(frame), len(ids), before))
                at, before = at + len(frame), before + len(ids)
            n = len(places)
            columns = [b.column(0), pa.array([shard] * n, pa.int64()), pa.array([file] * n, pa.string()), *(pa.array(c, pa.int64()) for c in (zip(*places) if n else [()] * 4))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shard", "file", "at", "size", "n_tokens", "before"])
        if out is not None:
            out.close()

    order = ["doc_id", "text_hash"]
    sorted_docs = docs.withColumn("text_hash", text_hash(F.col("text"))).repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = sorted_docs.mapInArrow(write, f"doc_id {kind}, shard long, file string, at long, size long, n_tokens long, before long")
    index.write.parquet(f"{folder}/index")
    docs.sparkSession.createDataFrame([(dictionary, id_bytes)], "dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{folder}/dictionary")
    return open_tokens(docs.sparkSession, folder)


def read_tokens(store: TokenStore, index: DataFrame | None = None) -> DataFrame:
    """(doc_id, shard, before, ids) of the documents in ``index``, by default all; ids have four bytes each.

    ``before`` counts the ids of the documents before it in its shard.
    """
    import zstandard

    dictionary, id_bytes = store.dictionary, store.id_bytes
    digest = MAGIC + hashlib.sha256(dictionary).digest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        checked = set()
        for b in batches:
            files = b.column(3).to_pylist()
            for file in set(files) - checked:
                if next(read_ranges([(file, 0, len(digest))])) != digest:
                    raise ValueError(f"{file} was written with another dictionary")
                checked.add(file)
            frames = read_ranges(zip(files, b.column(4).to_pylist(), b.column(5).to_pylist()))
            ids = [np.frombuffer(opener.decompress(f), f"<u{id_bytes}").astype("<u4").tobytes() for f in frames]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(ids, pa.binary())], names=["doc_id", "shard", "before", "ids"])

    index = (store.index if index is None else index).select("doc_id", "shard", "before", "file", "at", "size").sortWithinPartitions("file", "at")
    return index.mapInArrow(read, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, shard long, before long, ids binary")


def with_starts(store: TokenStore) -> TokenStore:
    """The store with ``before`` counting all documents before each one, not only those of its shard.

    The shards' totals, one row each, are summed in order and joined to the
    index, so the ids themselves aren't shuffled.
    """
    totals = store.index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    first = totals.select("shard", F.coalesce(before, F.lit(0)).alias("first"))
    index = store.index.join(first, "shard").withColumn("before", F.col("first") + F.col("before")).drop("first")
    return replace(store, index=index)
