"""Jobs over ``landing_files``: ingest, audit, and the nightly full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.plans import landing
from kibble.plans.publish import latest_load, load_warehouse, read_warehouse, report_counts, store_reports
from kibble.plans.warehouse import ROW_ID, with_row_ids
from kibble.schema import RAW_COLUMNS, TABLE_NAMES
from kibble.sources.landing import read_sales_csv
from kibble.sources.staging import stage_typed
from kibble.sources.storage import job_folder, new_run_folder, read_input, row_counts, write_table


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed CSV body and store the records as the raw staging table."""
    path = job_folder(spark, "landing", data_dir, "landing_files") + "/raw_sales"
    landing.land_raw(read_input(spark, data_dir, "landing_files"), path)
    return spark.read.parquet(path)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_audit(read_input(spark, data_dir, "landing_files"))


def nightly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files to raw staging, checked warehouse and reports, all replaced.

    Each step reads what the previous one stored, so a failure leaves the
    earlier steps' outputs intact and the later ones untouched.
    """
    folder = job_folder(spark, "nightly", data_dir, "landing_files")
    landing.land_raw(read_input(spark, data_dir, "landing_files"), f"{folder}/raw_sales")
    raw = spark.read.parquet(f"{folder}/raw_sales").select(*RAW_COLUMNS)
    src = stage_typed(with_row_ids(raw), keep=(ROW_ID,))
    warehouse = load_warehouse(src, f"{folder}/warehouse")
    store_reports(read_warehouse(spark, f"{folder}/warehouse"), f"{folder}/marts")
    return (
        row_counts(spark, folder, ["raw_sales"])
        .unionByName(row_counts(spark, warehouse, TABLE_NAMES))
        .unionByName(report_counts(spark, f"{folder}/marts").withColumnRenamed("report_name", "table_name"))
    )


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.customer_version_history(read_input(spark, data_dir, "landing_files"))


def load_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV exports in folder ``path`` into raw staging and a checked warehouse.

    Returns the row counts of the 18 tables.  Each load writes to a folder
    of its own; ``latest_csv_load`` names the last one that passed every
    check, so a failed load changes nothing for readers.
    """
    base = job_folder(spark, "csv_folder", path)
    folder = new_run_folder(base)
    write_table(read_sales_csv(spark, path), f"{folder}/raw_sales")
    src = stage_typed(with_row_ids(spark.read.parquet(f"{folder}/raw_sales")), keep=(ROW_ID,))
    load_warehouse(src, base, folder)
    return row_counts(spark, folder, ["raw_sales", *TABLE_NAMES])


def latest_csv_load(spark: SparkSession, path: str) -> str:
    """Folder of the tables that the last complete load of ``path`` stored."""
    return latest_load(spark, job_folder(spark, "csv_folder", path))


def late_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_revenue_by_month(read_input(spark, data_dir, "landing_files"))
