"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.llm.tables import spread_join, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); the root is the component's smallest node.

    Large-star and small-star steps take turns: each node hands its larger,
    then its smaller, neighbours to the smallest one it knows.  The links
    become stars in about log(n) turns.  Each turn is stored, and no node's
    neighbours are ever gathered in one place: a step needs their minimum only.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = spread_join(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = spread_join(large, least, ["a"]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
