"""Removal of lines that many sites share: licence notes, menus, banners.

For each distinct line a HyperLogLog sketch gathers the sites that show it.
Sketches merge, so each task sends one small sketch for each line however
often the line occurs.  Lines whose estimate may reach the threshold are
counted exactly, and only these lines are looked at from then on.

The lines of a text that was copied to many sites aren't boilerplate, so
copies count as one site.  Only a document that such lines make up most of
can be a copy of that kind, and only those are compared with each other.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.llm.tables import spread_join, stored, text_hash
from kibble.llm.text_groups import near_text_groups, shingle_hashes

#: A sketch has 2 ** PRECISION registers; its standard error is 1.04 / sqrt(registers).
PRECISION = 8
#: Estimates below the threshold by up to this part of it, or one site, are checked.
DOUBT = 0.25


#: So many words of its own make a document more than a copy with a remark.
OWN_WORDS = 5


def document_lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """One row for each line that isn't blank: document and its length, site, position, length, what the line says and a hash of it."""
    rows = docs.select(F.col(doc_id).alias("doc"), text_hash(F.col(text)).alias("text_hash"), F.col(site).alias("site"), F.length(text).alias("chars"), F.col(text).alias("text"))
    lines = rows.select("doc", "text_hash", "site", "chars", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.select("doc", "text_hash", "site", "chars", "at", F.length("line").alias("size"), F.lower(F.trim("line")).alias("said")).where("said <> ''").withColumn("line", F.xxhash64("said"))


def copied_texts(docs: DataFrame, likely: DataFrame, at_likely: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """(text_hash, root) of texts that are copies of each other though not equal; ``root`` names the group.

    ``at_likely`` has the places of the lines in ``likely``.  Near-duplicate
    texts are copies, unless one has OWN_WORDS or more words in lines of its
    own, and most pairs of neighbouring words there are in no other text of
    the group: then a long notice only made the texts look alike.
    """
    places = at_likely.groupBy("doc", "text_hash", "at").agg(F.first("chars").alias("chars"), F.first("size").alias("size"))
    mostly = places.groupBy("doc", "text_hash").agg(F.sum("size").alias("size"), F.first("chars").alias("chars")).where("2 * size > chars").select("text_hash").distinct()
    # These texts grow with the corpus too, so their hashes are never broadcast.
    texts = stored(docs.join(mostly.hint("merge"), text_hash(F.col(text)) == F.col("text_hash"), "left_semi").select(doc_id, text, site), "mostly_shared")
    groups = stored(near_text_groups(texts, doc_id, text), "near_texts")

    own = document_lines(texts, doc_id, text, site).join(likely, "line", "left_anti").select("text_hash", "at", F.split("said", r"\s+").alias("words")).distinct()
    own = own.join(groups, "text_hash").select("root", "text_hash", F.size("words").alias("n_words"), F.explode(shingle_hashes(F.col("words"), 2)).alias("pair"))
    own = stored(own.groupBy("root", "text_hash", "pair").agg(F.count("*").alias("n")), "own_words")
    known = own.groupBy("root", "pair").agg((F.count("*") > 1).alias("known"))
    judged = spread_join(own, known, ["root", "pair"]).groupBy("text_hash").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known"))
    return groups.join(judged.where((F.col("n") >= OWN_WORDS - 1) & (2 * F.col("known") < F.col("n"))), "text_hash", "left_anti")


def shared_lines(at_likely: DataFrame, copies: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that at least ``min_sites`` distinct sites show.

    Of the texts that ``copies`` (text_hash, root) puts together, and of
    equal ones, only one document that has the line counts.
    """
    shown = at_likely.where("site is not null").select("line", "text_hash", F.xxhash64("site").alias("site"), F.xxhash64("doc", "text_hash", "site").alias("nth"))
    grouped = spread_join(shown, copies, ["text_hash"], "left")
    once = grouped.groupBy("line", F.coalesce("root", "text_hash").alias("root")).agg(F.min_by("site", "nth").alias("site"))
    return once.select("line", "site").distinct().groupBy("line").count().where(F.col("count") >= min_sites).select("line")


def remove_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more sites show.

    Lines are compared without outer spaces and case.  Every row and column
    stays; only ``text`` changes.  Copies of a text count as one site, so
    they keep their lines, for document deduplication to judge.  A document
    without a line of its own stays whole.  Null and empty texts stay as they
    are, blank lines are never removed, and a null site counts as none.
    """
    lines = document_lines(docs, doc_id, text, site)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(PRECISION)))
    low = min(min_sites * (1 - DOUBT), min_sites - 1)
    likely = stored(lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= low).select("line"), "likely_lines")
    at_likely = stored(spread_join(lines.drop("said"), likely, ["line"]), "likely_places")
    shared = stored(shared_lines(at_likely, copied_texts(docs, likely, at_likely, doc_id, text, site), min_sites), "shared_lines")
    flags = spread_join(at_likely, shared, ["line"]).groupBy("doc", "text_hash").agg(F.collect_set("at").alias("goes"))

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), text_hash(F.col(text)).alias("hash"))
    # Documents that lose lines grow with the corpus, so they are never broadcast.
    joined = rows.join(flags.hint("merge"), F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("text_hash")), "left")
    split = joined.select("row", "goes", F.when(F.col("goes").isNotNull(), F.split(F.col("row")[text], "\n")).alias("lines"))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("goes"))
    cut = split.select("row", F.when(F.col("goes").isNotNull(), F.transform(stays, lambda i: F.get("lines", i))).alias("left"))
    new = F.when(F.exists("left", lambda x: F.trim(x) != ""), F.array_join("left", "\n")).otherwise(F.col("row")[text])
    return cut.select(*(new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
