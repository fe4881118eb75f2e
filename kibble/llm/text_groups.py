"""Groups of near-duplicate texts, found by DataFrame operations only.

The groups are those of ``near_duplicates``: SimHash fingerprints that
differ in at most two bits, directly or through others.  Two such
fingerprints have a value in common that is at most one bit away from
each, so all fingerprints that meet at a value belong together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.components import components
from kibble.llm.tables import stored, text_hash

#: Bits b and b + 32 of a hash, once it is moved by b: one sum counts both.
TWO_BITS = 1 << 32 | 1
SPACES = " \t\n\r\x0b\f"


def shingle_hashes(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; fewer words are one run."""
    run = lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(words, i + k) for k in range(width))))
    return F.when(F.size(words) > width, F.transform(F.sequence(F.lit(0), F.size(words) - width), run)).otherwise(F.array(F.xxhash64(F.array_join(words, " "))))


def fingerprints(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(text_hash, fingerprint) of each distinct text that has words."""
    said = F.trim(F.lower(F.col(text)), F.lit(SPACES))
    words = docs.select(F.col(doc_id).alias("doc"), text_hash(F.col(text)).alias("text_hash"), said.alias("said")).where("said <> ''")
    words = words.select("doc", "text_hash", F.split("said", r"\s+").alias("words"))
    hashes = words.select("doc", "text_hash", F.explode(shingle_hashes(F.col("words"), width)).alias("hash"))
    sums = (F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(F.lit(TWO_BITS))).alias(f"b{b}") for b in range(32))
    counts = hashes.groupBy("doc", "text_hash").agg(F.count("*").alias("n"), *sums)
    often = [(b, F.col(f"b{b}").bitwiseAND(F.lit((1 << 32) - 1))) for b in range(32)] + [(b + 32, F.shiftrightunsigned(f"b{b}", 32)) for b in range(32)]
    bits = (F.when(2 * n > F.col("n"), F.lit((1 << b) - (1 << 64) * (b == 63))).otherwise(F.lit(0).cast("long")) for b, n in often)
    return counts.select("text_hash", reduce(Column.bitwiseOR, bits).alias("fingerprint")).groupBy("text_hash").agg(F.min("fingerprint").alias("fingerprint"))


def near_text_groups(docs: DataFrame, doc_id: str, text: str, width: int = 3) -> DataFrame:
    """(text_hash, root) of each text that has near-duplicates which aren't equal to it."""
    prints = stored(fingerprints(docs, doc_id, text, width), "text_fingerprints")
    one_bit = F.array(F.lit(0).cast("long"), *(F.lit((1 << b) - (1 << 64) * (b == 63)) for b in range(64)))
    # Each fingerprint becomes 65 rows, so they are spread before and never broadcast.
    spread = prints.select("fingerprint").distinct().repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    near = spread.select("fingerprint", F.explode(one_bit).alias("bit")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("at"))
    meet = stored(near.groupBy("at").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b").select("at", "a"), "meeting_points")
    roots = components(near.hint("merge").join(meet, "at").where("a < fingerprint").select("a", F.col("fingerprint").alias("b")))
    several = prints.groupBy("fingerprint").count().where("count > 1").select("fingerprint", F.col("fingerprint").alias("root"))
    linked = roots.withColumnRenamed("node", "fingerprint")
    groups = linked.union(several.join(linked, "fingerprint", "left_anti"))
    return prints.join(groups, "fingerprint").select("text_hash", "root")
