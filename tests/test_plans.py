"""Shape of the physical plans: no Python in the hot path, no cartesian
products, pushed-down scans, and pre-aggregation before joins."""

from __future__ import annotations

import pytest

from kibble.plans.marts import product_abc_classes
from kibble.jobs import audit, load, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    load.dim_product, load.dim_store, load.fact_sales, reports.sales_base, reports.product_top10_best_selling,
    reports.store_monthly_growth, reports.customer_purchase_summary, audit.conflicting_entity_attributes,
])
def test_no_python_and_no_cartesian(spark, small, query):
    text = plan(query(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(reports.time_monthly_yearly_trends(spark, small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    assert all("product_description" not in s for s in schemas)


def test_first_row_limits_before_shuffle(spark, small):
    text = plan(load.dim_customer(spark, small))
    assert "WindowGroupLimit" in text


def test_fact_is_aggregated_before_joining_products(spark, small):
    df = reports.product_revenue_by_category(spark, small)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate") >= 2


def test_products_fall_into_classes_by_revenue_before_them(spark):
    sales = [(4, 5), (1, 60), (2, 15), (1, 10), (3, 10)]
    facts = spark.createDataFrame(sales, "product_id bigint, total int").selectExpr("product_id", "CAST(total AS decimal(14,2)) AS total_price")
    got = product_abc_classes({"fact_sales": facts}).orderBy("revenue_rank").collect()
    assert [(r.product_id, r.revenue_rank, r.abc_class) for r in got] == [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "C")]
