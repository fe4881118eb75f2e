"""Merging a later batch of sale rows into an existing warehouse.

The 13 insert-only dimensions gain the batch's new natural keys and keep
their existing rows and ids.  Customer, product and seller take the batch's
first row for every id it mentions.  Facts are appended with ids above the
existing ones.

A batch may span several files with a ``_file_rank`` (arrival order).  The
merge then equals merging the files one after another: a new store or
supplier keeps the row chosen within the earliest file that names it, and a
customer, product or seller takes its first row in the latest file that
names it.  Dimension ids are digests of natural keys, so equal keys get
equal ids in every batch and a NULL-safe key match is a match on ``id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.operators.merge import append_rows, new_rows, next_id, upsert, insert_if_absent
from kibble.plans.warehouse import BUILDERS, conform, fact_sales
from kibble.schema import INSERT_ONLY, TABLE_NAMES, UPSERTED

Tables = Mapping[str, DataFrame]


def batch_tables(src: DataFrame) -> dict[str, DataFrame]:
    """The dimensions a batch alone would build (no fact)."""
    return {n: conform(BUILDERS[n](src), n) for n in TABLE_NAMES if n != "fact_sales"}


def batch_facts(current: Tables, src: DataFrame) -> DataFrame:
    """The batch's qualifying rows as facts with ids above every current fact id."""
    return conform(fact_sales(src, id_offset=next_id(current["fact_sales"])), "fact_sales")


def merge_batch(current: Tables, src: DataFrame) -> dict[str, DataFrame]:
    """The warehouse after merging typed batch rows ``src`` into ``current``."""
    batch = batch_tables(src)
    merged: dict[str, DataFrame] = {}
    for name in TABLE_NAMES:
        if name in INSERT_ONLY:
            merged[name] = insert_if_absent(current[name], batch[name], ("id",))
        elif name in UPSERTED:
            merged[name] = upsert(current[name], batch[name], ("id",))
    merged["fact_sales"] = append_rows(current["fact_sales"], batch_facts(current, src))
    return merged


def dimension_additions(current: Tables, src: DataFrame) -> DataFrame:
    """(table_name, added_rows): new natural keys per insert-only dimension."""
    batch = batch_tables(src)
    frames = [
        new_rows(current[n], batch[n], ("id",)).agg(F.count(F.lit(1)).cast("bigint").alias("added_rows"))
        .select(F.lit(n).alias("table_name"), "added_rows")
        for n in INSERT_ONLY
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def empty_warehouse(spark) -> dict[str, DataFrame]:
    """The 17 tables with no rows, as a starting point for a stream of batches."""
    from kibble.schema import WAREHOUSE

    return {n: spark.createDataFrame([], WAREHOUSE[n].ddl) for n in TABLE_NAMES}
