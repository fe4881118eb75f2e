"""Telling what a correction of the stored warehouse removes, and what it changed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.plans.warehouse import conform, fact_sales
from kibble.schema import RAW_COLUMNS


def fresh_rows(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The raw rows of ``batch`` that equal no row of ``earlier`` in all columns.

    Text is compared exactly and NULL equals NULL.  Rows are compared by a
    256-bit digest, so that the join moves no wide rows of ``earlier``.  Spark
    takes digests for as small as the files' columns and would broadcast
    millions of them, so the join is always a shuffled one.
    """
    values = F.array(*RAW_COLUMNS)
    # The lengths tell where each text ends; joining leaves NULLs out.
    lengths = F.transform(values, lambda text: F.coalesce(F.octet_length(text).cast("string"), F.lit("n")))
    digest = F.unhex(F.sha2(F.concat_ws(",", lengths, values), 256))
    return batch.withColumn("_digest", digest).join(earlier.select(digest.alias("_digest")).hint("merge"), "_digest", "left_anti").drop("_digest")


def keep_facts_of(facts: DataFrame, src: DataFrame) -> DataFrame:
    """Those of a stored batch's ``facts`` that the typed sale rows ``src`` account for.

    Stored facts are numbered by content, so equal ones have ids in a row.
    If ``src`` has fewer rows of a content than there are facts, the first of
    them stay.  Facts of removed rows are the last, so a second run finds
    nothing more to remove.
    """
    content = F.struct(*[c for c in facts.columns if c != "id"])
    kept = conform(fact_sales(src), "fact_sales").groupBy(content.alias("_sale")).agg(F.count("*").alias("_rows"))
    first = facts.groupBy(content.alias("_sale")).agg(F.min("id").alias("_first")).join(kept, "_sale")
    return facts.withColumn("_sale", content).join(first, "_sale").where("id < _first + _rows").select(*facts.columns)


def table_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, removed, changed, rows_after) of each table.

    A row is removed if its id is gone, and changed if any other column
    differs; text is compared exactly and NULL equals NULL.
    """

    def change(name: str) -> DataFrame:
        # A digest of each row is enough to compare it, and one grouping by id brings both together.
        marked = [df.select("id", F.xxhash64(F.to_json(F.struct(*df.columns))).alias("row"), F.lit(now).alias("now")) for now, df in enumerate((before[name], after[name]))]
        rows = marked[0].unionByName(marked[1]).groupBy("id").agg(
            F.expr("count_if(now = 0)").alias("old"), F.expr("count_if(now = 1)").alias("new"), (F.min("row") != F.max("row")).alias("differs")
        )
        return rows.agg(
            F.expr("count_if(old > 0)").alias("rows_before"),
            F.expr("count_if(old > 0 AND new = 0)").alias("removed"),
            F.expr("count_if(old > 0 AND new > 0 AND differs)").alias("changed"),
            F.expr("count_if(new > 0)").alias("rows_after"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(change, before))
