"""Audit jobs over ``sales_wide`` and its warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.jobs.inputs import lazy_warehouse
from kibble.operators import checks
from kibble.plans import audit
from kibble.sources.storage import job_folder, new_run_folder, read_input, write_table


def warehouse_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.null_violations(lazy_warehouse(spark, data_dir))


def warehouse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_keys(lazy_warehouse(spark, data_dir))


def warehouse_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_keys(lazy_warehouse(spark, data_dir))


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows the fact load drops, stored beside the warehouse."""
    path = job_folder(spark, "warehouse", data_dir, "sales_wide") + "/rejected_sales_rows"
    write_table(audit.rejected_sales_rows(read_input(spark, data_dir, "sales_wide")), path)
    return spark.read.parquet(path)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.raw_column_profile(read_input(spark, data_dir, "sales_wide"))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once; the hashes that find them are stored first, so that few whole rows are shuffled."""
    raw = read_input(spark, data_dir, "sales_wide")
    path = new_run_folder(job_folder(spark, "duplicates", data_dir)) + "/hashes"
    write_table(audit.repeated_hashes(raw), path)
    return audit.duplicate_raw_rows(raw, spark.read.schema("_hash bigint").parquet(path))


def conflicting_entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.conflicting_entity_attributes(read_input(spark, data_dir, "sales_wide"))


def lookup_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lookup_name_variants(read_input(spark, data_dir, "sales_wide"))
