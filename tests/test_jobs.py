"""The stored jobs over the smallest input: row counts and laws."""

from __future__ import annotations

from kibble.jobs import landing, load, marts
from kibble.plans.marts import REPORTS
from kibble.schema import TABLE_NAMES


def test_build_warehouse_stores_all_tables(spark, small):
    counts = {r.table_name: r.row_count for r in load.build_warehouse(spark, small).collect()}
    assert list(counts) == list(TABLE_NAMES)
    assert counts["fact_sales"] == load.fact_sales(spark, small).count()


def test_build_marts_stores_all_reports(spark, small):
    counts = {r.report_name: r.row_count for r in marts.build_marts(spark, small).collect()}
    assert set(counts) == set(REPORTS)
    assert counts["quality_rating_sales_correlation"] == 1


def test_nightly_refresh_reports_36_tables(spark, small):
    out = {r.table_name: r.row_count for r in landing.nightly_full_refresh(spark, small).collect()}
    assert len(out) == 36
    assert out["raw_sales"] == landing.ingest_sales_csv(spark, small).count()


def test_refreshed_reports_add_up(spark, small):
    before = {r.report_name: r.row_count for r in marts.build_marts(spark, small).collect()}
    changes = marts.refresh_reports_after_increment(spark, small).collect()
    assert {r.report_name: r.row_count - r.rows_new + r.rows_gone for r in changes} == before
    assert any(r.rows_gone for r in changes)


def test_csv_folder_load_equals_landed_records(spark, small, scratch):
    for r in spark.read.parquet(f"{small}/landing_files.parquet").collect():
        with open(f"{scratch}/{r.file_id}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(r.body)
    counts = {r.table_name: r.row_count for r in landing.load_csv_folder(spark, scratch).collect()}
    assert set(counts) == {"raw_sales", *TABLE_NAMES}
    assert counts["raw_sales"] == landing.ingest_sales_csv(spark, small).count()
    assert spark.read.parquet(f"{landing.latest_csv_load(spark, scratch)}/fact_sales").count() == counts["fact_sales"]
