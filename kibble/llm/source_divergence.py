"""How the sources of a corpus differ in the words they use.

Words are counted where the texts are read, a slice of them at a time, so
that only counts are shuffled.  A word is kept if three documents of its
language hold it.  Each document has one source, so the documents that hold
a word in each source add up to those of the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.tables import stored

#: What each byte of a text turns into: ASCII letters into lower case, other ASCII into a space; words are made up of the rest.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Documents that must hold a word.
MIN_DOCS = 3
#: Shares are counted in parts of this.
UNIT = 1_000_000_000
#: Bytes of text whose words are counted at once.
SLICE = 4 << 20
#: Shares (sources times words) that a task compares at once.
BLOCK = 1 << 20


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, with empty ones where a text starts or ends between words."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    words = data.slice(first, last - first).to_pybytes().translate(WORD_BYTES) if last > first else b""
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - first), pa.py_buffer(words)]))


def source_words(docs: DataFrame) -> DataFrame:
    """(lang, source, word, times, docs) of ``docs`` (lang, source, text), none of them null.

    ``times`` counts a word's occurrences, ``docs`` the documents that hold it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends = np.cumsum(pc.binary_length(b.column("text")).to_numpy().astype(np.int64))
            at = 0
            while at < len(b):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
                yield from count_slice(b.slice(at, to - at))
                at = to

    def count_slice(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(b.column("text"))
        row = np.repeat(np.arange(len(b)), words.value_lengths().to_numpy())
        word = words.flatten().dictionary_encode()
        keys, times = np.unique(word.indices.to_numpy().astype(np.int64) * len(b) + row, return_counts=True)
        code, row = np.divmod(keys, len(b))
        columns = [b.column("lang").take(pa.array(row)), b.column("source").take(pa.array(row)), word.dictionary.cast(pa.string()).take(pa.array(code)), pa.array(times)]
        table = pa.table(columns, names=["lang", "source", "word", "times"]).filter(pc.field("word") != "")
        counts = table.group_by(["lang", "source", "word"]).aggregate([("times", "sum"), ("times", "count")])
        yield from counts.select(["lang", "source", "word", "times_sum", "times_count"]).combine_chunks().to_batches()

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, word string, times long, docs long")
    return parts.groupBy("lang", "source", "word").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))


def share(times: Column | str) -> Column:
    """A word's share of all words, smoothed by one occurrence of each, in whole parts of UNIT, and one part more."""
    times = F.col(times) if isinstance(times, str) else times
    part = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (times + 1).cast("decimal(20,0)"), (F.col("all_times") + F.col("n_words")).cast("decimal(20,0)"))
    return part + 1


def pair_distances(shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source's shares lie from those of each other source of its language.

    ``shares`` (lang, block, source, word, share) has for each block of words
    a row of each source without a word, whose share is that of absent words.
    """

    def compare(table: pa.Table) -> pa.Table:
        lang, marker = table.column("lang")[0], pc.is_null(table.column("word"))
        sources = table.filter(marker)
        cells = table.filter(pc.invert(marker))
        names = sources.column("source").combine_chunks()
        row = pc.index_in(cells.column("source"), value_set=names).to_numpy()
        word = cells.column("word").combine_chunks().dictionary_encode()
        p = np.repeat(sources.column("share").to_numpy()[:, None], len(word.dictionary), 1)
        p[row, word.indices.to_numpy()] = cells.column("share").to_numpy()
        values = np.array([((own - p) ** 2 // p).sum(1) for own in p])
        a, b = np.nonzero(~np.eye(len(p), dtype=bool))
        return pa.table([pa.repeat(lang, len(a)), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values[a, b])], names=["lang", "source", "item", "value"])

    parts = shares.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", top_words: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart from others of its language.

    Part ``pair`` has all other sources, the most different first.  Part
    ``term`` has the ``top_words`` words that the source uses more than its
    language does.  A value is the sum of (p - q) ** 2 / q over the words, in
    whole numbers, with p the source's share of a word and q the other's.

    Null languages, sources and texts count as empty.  Each row is a document
    of its own, repeated or not.  Sources without any word take part in
    pairs.
    """
    columns = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text")))
    docs = docs.select(*columns)
    counts = stored(source_words(docs), "source_words")
    whole = counts.groupBy("lang", "word").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    whole = stored(whole.where(F.col("docs") >= MIN_DOCS).drop("docs"), "language_words")
    words = stored(counts.drop("docs").join(whole.select("lang", "word"), ["lang", "word"]), "kept_words")
    langs = whole.groupBy("lang").agg(F.count("*").alias("n_words"), F.sum("times").alias("all_times"))
    totals = words.groupBy("lang", "source").agg(F.sum("times").alias("all_times"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs.select("lang", "n_words"), "lang", "left")
    groups = stored(groups.na.fill(0, ["all_times", "n_words"]), "sources")

    of_source = words.join(groups, ["lang", "source"]).select("lang", "source", "word", share("times").alias("share"))
    of_lang = whole.join(langs, "lang").select("lang", "word", share("times").alias("usual"))
    above = of_source.join(of_lang, ["lang", "word"]).where("share > usual")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"))

    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.max("n_words") / BLOCK).alias("blocks"))
    absent = share(F.lit(0)).alias("share")
    markers = groups.where("n_words > 0").join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("word"), absent)
    cells = of_source.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("word"), "blocks").alias("block"), "source", "word", "share")
    wordless = groups.where("n_words = 0")
    pairs = pair_distances(markers.union(cells)).union(
        wordless.select("lang", "source").join(wordless.select("lang", F.col("source").alias("item")), "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("long"))
    )
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    first = terms.withColumn("rank", rank).where(F.col("rank") <= top_words)
    return pairs.withColumn("rank", rank).union(first)
