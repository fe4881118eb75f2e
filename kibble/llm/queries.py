"""The corpus operators over stored tables.

Each function reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm import toxicity
from kibble.llm.decontamination import drop_leaks, find_leaks
from kibble.llm.license_scan import scan_licenses
from kibble.llm.license_texts import PHRASES, TEXTS
from kibble.llm.line_dedup import remove_shared_lines
from kibble.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kibble.llm.packing import pack_documents
from kibble.llm.personal_data import KINDS, find_personal_data, span_list
from kibble.llm.ranked_search import search
from kibble.llm.source_divergence import source_divergence
from kibble.llm.tables import use_small_batches
from kibble.llm.token_store import read_tokens, with_starts, write_tokens
from kibble.llm.tokens import read_definition
from kibble.llm.vector_search import top_products
from kibble.llm.warc import read_archive, write_archive
from kibble.sources.storage import read_input

#: Tokenizer whose words end tokens, as ``tokens.WordEncoder`` needs.
TOKENIZER = "word_bpe_49k.json"
#: One labelled document in so many is kept from training, to measure with.
FOLDS = 5


def tokenizer() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def held_out(doc_id: str) -> F.Column:
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)) == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model of the labelled documents that are not held out."""
    labels = read_input(spark, data_dir, "labels").where(~held_out("doc_id"))
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(toxicity.labelled_sample(docs, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; 0.5 or more predicts label 1."""
    model = toxicity_model(spark, data_dir)
    docs = read_input(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that many sources share."""
    docs = read_input(spark, data_dir, "documents")
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in documents."""
    return find_leaks(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_input(spark, data_dir, "documents"), tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back: each document's place and a checksum."""
    ids = read_tokens(with_starts(write_tokens(read_input(spark, data_dir, "documents"), tokenizer())))
    return ids.select("doc_id", F.col("before").alias("start"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th embedding with the others, in steps of 1/64."""
    vectors = read_input(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: each record's kind, size and digest."""
    records = read_archive(write_archive(read_input(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a checksum of what is found by form."""
    found = find_personal_data(read_input(spark, data_dir, "documents"))
    counts = (F.size(F.filter("formed", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("formed")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that don't look toxic to a model of the labelled ones."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, data_dir))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that many sources share."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    use_small_batches(spark)
    return drop_leaks(docs, read_input(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    use_small_batches(spark)
    return pack_documents(docs, tokenizer())


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    found = search(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or quotes, and where it names them."""
    documents, places = scan_licenses(read_input(spark, data_dir, "documents"), PHRASES + TEXTS)
    base = F.col("nth") < len(PHRASES)
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    start = F.when(base, F.col("first_word"))
    found = places.groupBy("doc_id", "text_hash").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"), labels(F.when(base, F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("similarity").alias("score")
    )
    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (documents["text_hash"] == found["text_hash"])
    joined = documents.join(found, same, "left").select(documents["doc_id"], "n_words", *found.columns[2:])
    return joined.na.fill(0, ["n_base", "score"]).na.fill("", ["base_labels", "labels"])


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each one apart."""
    return source_divergence(read_input(spark, data_dir, "documents"))
