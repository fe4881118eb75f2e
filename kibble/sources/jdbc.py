"""Relational databases over JDBC: parallel range scans and batched appends.

Reads split a table into ranges of a numeric column so that each task
fetches one range; writes append with batched inserts, matching columns by
name, into tables that already exist with their constraints.  Tables are
appended in the given order, so parents precede children for foreign keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    options: Mapping[str, str] | None = None,
    fetchsize: int = 10000,
) -> DataFrame:
    """Scan a whole table, in ``num_partitions`` ranges of ``partition_column``.

    Without ``bounds`` the column's minimum and maximum are fetched first
    with one aggregate query that the database answers.  Ranges only divide
    the work: rows outside the bounds still land in the first or last range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        lo, hi = bounds or column_bounds(spark, url, table, partition_column, options)
        if lo is not None and hi is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", int(lo))
                .option("upperBound", int(hi) + 1)
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str, options: Mapping[str, str] | None = None) -> tuple:
    """(min, max) of a column, computed by the database in one query.

    The column name is quoted as Spark quotes it when it creates a table.
    """
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return (row[0], row[1]) if row else (None, None)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    mode: str = "append",
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table`` with batched inserts; ``num_partitions`` caps
    the number of concurrent connections."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def export_tables(tables: Mapping[str, DataFrame], url: str, order: Sequence[str] | None = None,
                  options: Mapping[str, str] | None = None, table_prefix: str = "") -> None:
    """Append several tables, parents first."""
    for name in order or list(tables):
        write_jdbc(tables[name], url, f"{table_prefix}{name}", options)
