"""Helpers that the corpus operators share: stored intermediate tables and joins on uneven keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.sources.storage import new_run_folder, shared_root

#: Parts that the rows of one key are spread over in ``spread_join``.
PARTS = 16
#: Bytes of the batches of rows that tasks hand to Python.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    What follows no longer depends on the executors that computed ``df``,
    and computes nothing twice.
    """
    path = f"{new_run_folder(f'{shared_root(df.sparkSession)}/kibble/corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``facts``, which has one row for each key.

    A third of all ``rows`` may hold the same key.  Their other columns
    spread them over PARTS tasks, each of which gets a copy of the key's
    only fact.  Spark doesn't count the copies when it looks for a table to
    broadcast, so the join is always a shuffled one.
    """
    part = "_part"
    rest = [c for c in rows.columns if c not in keys] or keys
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*rest), F.lit(PARTS)).cast("int"))
    copies = facts.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies.hint("merge"), [*keys, part], how).drop(part)


def text_hash(text: Column) -> Column:
    """With its id, tells a document's row from others; rows alike in both are the same document."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of BATCH_BYTES, unless they are smaller already.

    Spark's own limits allow 10,000 texts or 64 MB, of which a task needs
    several copies.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(spark.conf.get(limit).rstrip("b"))
    spark.conf.set(limit, min(now, BATCH_BYTES) if now > 0 else BATCH_BYTES)
