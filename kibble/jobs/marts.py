"""The report job: warehouse in storage to 18 stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.jobs.increment import load_batches
from kibble.jobs.inputs import typed_sales
from kibble.plans.marts import REPORTS
from kibble.plans.publish import load_warehouse, read_warehouse, report_changes, report_counts, store_reports
from kibble.sources.storage import job_folder, read_tables, write_tables


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse of ``sales_wide``, then compute and store the 18 reports.

    Reports read the stored warehouse tables, so each reads only the small
    dimension files it needs and the fact's columns it aggregates.
    """
    warehouse_folder = job_folder(spark, "warehouse", data_dir, "sales_wide")
    load_warehouse(typed_sales(spark, data_dir), warehouse_folder)
    marts_folder = job_folder(spark, "marts", data_dir, "sales_wide")
    store_reports(read_warehouse(spark, warehouse_folder), marts_folder)
    return report_counts(spark, marts_folder)


def refresh_reports_after_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``sales_increment`` into the stored warehouse of ``sales_wide``,
    replace the reports, and return how much of each changed.

    Reports come from the totals that each batch stored of its own facts."""
    batches = (typed_sales(spark, data_dir, t) for t in ("sales_wide", "sales_increment"))
    store = load_batches(spark, data_dir, "refresh", batches)
    reports, earlier = f"{store.folder}/marts", f"{store.folder}/marts_before"
    store_reports(store.report_tables(upto=0), reports)
    write_tables(read_tables(spark, reports, list(REPORTS)), earlier)
    store_reports(store.report_tables(), reports)
    return report_changes(spark, earlier, reports)
