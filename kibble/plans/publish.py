"""Storing the warehouse and the reports: write, check, then switch readers over.

There is no cross-table transaction on plain Parquet.  So every load writes
its tables to a folder of its own and checks them there.  A log names the
loads that passed, and readers take the last of them: a load that fails at
any point leaves them with the tables they had.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.checks import assert_warehouse
from kibble.plans import marts
from kibble.plans.bulk_load import write_warehouse
from kibble.plans.marts import REPORT_SORT_KEYS, REPORTS
from kibble.sources.storage import new_run_folder, read_tables, row_counts, run_concurrently, write_sorted, write_table
from kibble.schema import TABLE_NAMES


def load_warehouse(src: DataFrame, base: str, folder: str | None = None, parallelism: int = 8) -> str:
    """Store and check the 17 tables of the typed rows ``src``, and make them what readers of ``base`` get.

    Returns the folder of the tables, by default a new one below ``base``.
    Raises ``WarehouseCheckError`` when a check fails; readers of ``base``
    then keep the tables of the load before.
    """
    spark = src.sparkSession
    folder = folder or new_run_folder(base)
    write_warehouse(src, folder, parallelism)
    assert_warehouse(read_tables(spark, folder, TABLE_NAMES), min(parallelism, 3), first_fact=0)
    switch_readers(spark, base, folder)
    return folder


def switch_readers(spark: SparkSession, base: str, folder: str) -> None:
    """Make ``folder`` what readers of ``base`` get from now on."""
    done = spark.createDataFrame([(folder,)], "folder string").withColumn("loaded_at", F.current_timestamp())
    write_table(done, f"{base}/_loads", mode="append")


def latest_load(spark: SparkSession, base: str) -> str:
    """Folder of the last load of ``base`` that passed every check."""
    return spark.read.parquet(f"{base}/_loads").agg(F.max_by("folder", "loaded_at")).first()[0]


def read_warehouse(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, latest_load(spark, base), TABLE_NAMES)


def store_reports(warehouse: Mapping[str, DataFrame], folder: str, parallelism: int = 8) -> None:
    """Compute the 18 reports and store each clustered by its sort key.

    The fact aggregates that several reports share (per product, customer,
    store, supplier and month) are cached first; Spark matches later plans
    against them, so the fact is aggregated once per grain.
    """
    shared = [
        marts.product_table(warehouse), marts.sales_by_customer(warehouse), marts.sales_by_store(warehouse),
        marts.sales_by_supplier(warehouse), marts.sales_by_month(warehouse),
    ]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        actions = []
        for name, report in REPORTS.items():
            df = report(warehouse)
            key = REPORT_SORT_KEYS[name]
            if key is None:
                key = (df.columns[0],)
            actions.append(lambda d=df, n=name, k=key: write_sorted(d, f"{folder}/{n}", k))
        run_concurrently(actions, parallelism)
    finally:
        for df in shared:
            df.unpersist()


def report_counts(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(spark, folder, list(REPORTS), label="report_name")


def report_changes(spark: SparkSession, before: str, now: str) -> DataFrame:
    """How much of each stored report changed from folder ``before`` to ``now``.

    Rows are compared in all columns, NULL equal to NULL, and repeats count.
    A correlation that moved by less than 1e-9 is unchanged.
    """
    changes = None
    for name in REPORTS:
        old, new = (spark.read.parquet(f"{folder}/{name}") for folder in (before, now))
        columns = new.columns
        if name == "quality_rating_sales_correlation":
            earlier = old.agg(F.first(columns[0])).scalar()
            new = new.select(F.when(F.abs(F.col(columns[0]) - earlier) < 1e-9, earlier).otherwise(F.col(columns[0])).alias(columns[0]))
        both = new.withColumn("_now", F.lit(1)).unionByName(old.withColumn("_now", F.lit(0)))
        more = both.groupBy(*columns).agg(F.sum("_now").alias("_rows"), F.sum(2 * F.col("_now") - 1).alias("_more"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        change = more.agg(
            total("_rows").alias("row_count"),
            total(F.greatest("_more", F.lit(0))).alias("rows_new"),
            total(F.greatest(-F.col("_more"), F.lit(0))).alias("rows_gone"),
        ).select(F.lit(name).alias("report_name"), "row_count", "rows_new", "rows_gone")
        changes = change if changes is None else changes.unionByName(change)
    return changes
