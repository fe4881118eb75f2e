"""Demand forecasts, and the copy of sales for outside analysts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from kibble.jobs import reports
from kibble.plans.anonymous import anonymous_sales, assert_anonymous
from kibble.plans.forecast import product_demand
from kibble.plans.warehouse import build_warehouse
from kibble.sources.staging import stage_typed
from tests.helpers import raw_frame, row


def facts(spark, sales):
    """Facts of (product, year, month, units)."""
    made = [(p, datetime.date(y, m, 15), q) for p, y, m, q in sales]
    return {"fact_sales": spark.createDataFrame(made, "product_id bigint, sale_date date, quantity int")}


def forecasts(w):
    return {(r.product_id, r.sales_year, r.sales_month): (r.units_sold, round(r.units_forecast, 6)) for r in product_demand(w).collect()}


def test_forecast_of_short_histories(spark):
    got = forecasts(facts(spark, [(1, 2023, 8, 4), (1, 2023, 9, 8), (1, 2023, 12, 3), (2, 2023, 11, 5)]))
    assert got == {
        # Judged months know only what was sold up to September.
        (1, 2023, 10): (0, 6.0), (1, 2023, 11): (0, 6.0), (1, 2023, 12): (3, 6.0),
        (1, 2024, 1): (None, 3.0), (1, 2024, 2): (None, 3.0), (1, 2024, 3): (None, 3.0),
        (2, 2024, 1): (None, 2.5), (2, 2024, 2): (None, 2.5), (2, 2024, 3): (None, 2.5),
    }
    assert forecasts(facts(spark, [])) == {}


def test_forecast_follows_a_clear_season(spark):
    # Both products sell ten times as much in December, in many small sales.
    months = [(y, m) for y in (2021, 2022, 2023) for m in range(1, 13) if (y, m) < (2023, 12)]
    sales = [(p, y, m, 1) for p in (1, 2) for y, m in months for _ in range(200 if m == 12 else 20)]
    got = forecasts(facts(spark, sales))
    assert 180 < got[1, 2023, 12][1] < 200 and 20 <= got[1, 2024, 1][1] < 25


def test_judged_forecasts_beat_last_year(spark, medium):
    rows = {(r.product_id, r.sales_year, r.sales_month): r for r in reports.forecast_product_demand(spark, medium).where("units_sold IS NOT NULL").collect()}
    by_month = reports.sales_base(spark, medium).groupBy("product_id", F.year("sale_date"), F.month("sale_date")).agg(F.sum("quantity"))
    sold = {tuple(r)[:3]: r[3] for r in by_month.collect()}
    assert all(r.units_sold == sold.get(k, 0) for k, r in rows.items())
    error = sum((r.units_forecast - r.units_sold) ** 2 for r in rows.values())
    assert error <= 0.75 * sum((sold.get((p, y - 1, m), 0) - r.units_sold) ** 2 for (p, y, m), r in rows.items())


def test_rare_traits_are_hidden(spark):
    common = [row(sale_customer_id=str(i), customer_age=str(30 + i)) for i in range(5)]
    rare = [row(sale_customer_id=str(i), customer_age="41") for i in range(10, 14)] + [row(sale_customer_id="10", customer_age="41")]
    w = build_warehouse(stage_typed(raw_frame(spark, common + rare)))
    copy = anonymous_sales(w).collect()
    assert len(copy) == 10 and len({r.customer_key for r in copy}) == 9
    assert sorted((r.age_from or 0, r.customer_country or "", r.pet_type or "") for r in copy) == [(0, "", "")] * 5 + [(30, "Norway", "Cat")] * 5
    assert {r.customer_key for r in copy}.isdisjoint(r.customer_key for r in anonymous_sales(w).collect())
    assert_anonymous(anonymous_sales(w))
    with pytest.raises(ValueError, match="1 combinations"):
        assert_anonymous(anonymous_sales(w, min_customers=4))
