"""Small hand-built cases for the rules that are easy to get wrong."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from kibble.plans import marts
from kibble.plans.increment import merge_batch
from kibble.plans.warehouse import ROW_ID, build_warehouse, with_row_ids
from kibble.sources.staging import stage_typed
from tests.helpers import raw_frame, row


def typed(spark, records, partitions: int = 1):
    raw = raw_frame(spark, records).repartition(partitions)
    return stage_typed(with_row_ids(raw), keep=(ROW_ID,))


def warehouse(spark, records, partitions: int = 1):
    return build_warehouse(typed(spark, records, partitions))


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_first_row_is_lowest_numeric_id(spark):
    w = warehouse(spark, [row(id="10", product_name="from ten"), row(id="9", product_name="from nine")])
    assert collect(w["product"], "name") == [("from nine",)]


@pytest.mark.parametrize("partitions", [1, 3])
def test_first_row_tie_goes_to_smallest_text(spark, partitions):
    w = warehouse(spark, [row(product_name="b"), row(product_name="a"), row(product_name=None)], partitions)
    assert collect(w["product"], "name") == [("a",)]


def test_ids_with_leading_zeros_are_one_entity(spark):
    w = warehouse(spark, [row(sale_customer_id="007"), row(sale_customer_id="7"), row(sale_customer_id="7.0")])
    assert collect(w["customer"], "id") == [(7,)]
    assert w["fact_sales"].count() == 2


def test_top_n_ties_cut_by_name(spark):
    names = [f"N{i:02d}" for i in range(11)]
    records = [row(sale_customer_id=str(i + 1), customer_first_name=n, customer_last_name=None) for i, n in enumerate(reversed(names))]
    top = marts.customer_top10_by_spending(warehouse(spark, records))
    assert sorted(r.customer_full_name for r in top.collect()) == names[:10]


def test_dimension_ids_do_not_depend_on_row_order(spark):
    records = [row(store_name=f"S{i}", store_city=f"C{i % 3}", supplier_name=f"P{i}") for i in range(12)]
    a = warehouse(spark, records, 1)
    b = warehouse(spark, list(reversed(records)), 4)
    for table in ("country", "city", "store", "supplier"):
        assert sorted(a[table].collect()) == sorted(b[table].collect())


def test_sale_without_city_keeps_store_but_no_fact(spark):
    w = warehouse(spark, [row(store_city=None)])
    assert collect(w["store"], "city_id") == [(None,)]
    assert w["fact_sales"].count() == 0


@pytest.mark.parametrize("change", [{"sale_date": "2/30/2021"}, {"sale_quantity": "abc"}, {"sale_total_price": "1,299.00"},
                                    {"sale_date": "7/4/23"}, {"sale_quantity": "3.0"}])
def test_junk_drops_the_sale_without_error(spark, change):
    assert warehouse(spark, [row(**change)])["fact_sales"].count() == 0


def test_money_is_exact(spark):
    w = warehouse(spark, [row(sale_total_price="123456.78"), row(sale_total_price=" 12.345 ")])
    assert sorted(collect(w["fact_sales"], "total_price")) == [(Decimal("12.35"),), (Decimal("123456.78"),)]


@pytest.mark.parametrize("totals,expected", [(("1.00", "1.01"), "1.00"), (("1.01", "1.02"), "1.02")])
def test_average_rounds_half_up_then_half_even(spark, totals, expected):
    w = warehouse(spark, [row(sale_total_price=t) for t in totals])
    assert collect(marts.customer_avg_check(w), "avg_check") == [(Decimal(expected),)]


def test_supplier_credit_follows_product_first_row(spark):
    w = warehouse(spark, [
        row(id="1", supplier_name="A", sale_total_price="5.00"),
        row(id="2", supplier_name="B", supplier_email="b@sup.test", sale_total_price="7.00"),
    ])
    assert w["supplier"].count() == 2
    assert collect(marts.supplier_top5_by_revenue(w), "supplier_name", "total_revenue") == [("A", Decimal("12.00"))]


def test_supplier_without_city_is_unknown_country(spark):
    w = warehouse(spark, [row(supplier_city=None)])
    assert collect(marts.supplier_distribution_by_country(w), "supplier_country") == [("Unknown",)]


def test_country_counts_sales_not_customers(spark):
    w = warehouse(spark, [row(), row(), row()])
    assert collect(marts.customer_distribution_by_country(w), "customers_count") == [(3,)]
    assert collect(marts.customer_distinct_by_country(w), "customers_count") == [(1,)]


def test_months_of_different_years(spark):
    w = warehouse(spark, [row(sale_date="1/5/2020"), row(sale_date="1/5/2021")])
    assert marts.time_monthly_yearly_trends(w).count() == 2
    assert marts.time_avg_order_by_month(w).count() == 1


def test_period_comparison_skips_gaps_and_zero(spark):
    w = warehouse(spark, [
        row(sale_date="1/5/2023", sale_total_price="100.00"),
        row(sale_date="3/5/2023", sale_total_price="0.00"),
        row(sale_date="4/5/2023", sale_total_price="50.00"),
    ])
    out = marts.time_revenue_period_comparison(w).orderBy("sales_month")
    assert collect(out, "revenue_diff", "revenue_growth_pct") == [
        (Decimal("100.00"), None), (Decimal("-100.00"), -100.0), (Decimal("50.00"), None)
    ]


def test_rating_tie_goes_to_more_reviews(spark):
    w = warehouse(spark, [
        row(sale_product_id="1", product_name="few", product_rating="5.0", product_reviews="1"),
        row(sale_product_id="2", product_name="many", product_rating="5.0", product_reviews="9"),
        row(sale_product_id="3", product_name="low", product_rating="1.0", product_reviews="9"),
    ])
    names = collect(marts.quality_products_high_low_rating(w), "product_name")
    assert sorted(names) == [("low",), ("many",)]


def test_extremes_of_one_product_and_unrated_lowest(spark):
    one = warehouse(spark, [row()])
    assert marts.quality_products_high_low_rating(one).count() == 1
    w = warehouse(spark, [row(sale_product_id="1", product_rating="n/a", product_name="unrated"),
                          row(sale_product_id="2", product_rating="4.0", product_name="rated")])
    assert sorted(collect(marts.quality_products_high_low_rating(w), "product_name")) == [("rated",), ("unrated",)]


def test_namesakes_stay_separate(spark):
    w = warehouse(spark, [row(sale_customer_id="1"), row(sale_customer_id="2")])
    assert marts.customer_avg_check(w).count() == 2


def test_correlation_without_variance_is_one_null_row(spark):
    w = warehouse(spark, [row(sale_product_id=str(i)) for i in range(3)])
    assert collect(marts.quality_rating_sales_correlation(w), "rating_sales_correlation") == [(None,)]


def test_upsert_overwrites_with_null(spark):
    base = warehouse(spark, [row()])
    merged = merge_batch(base, typed(spark, [row(customer_email=None)]))
    assert collect(merged["customer"], "email") == [(None,)]


def test_empty_input(spark):
    w = warehouse(spark, [])
    for name, df in w.items():
        assert df.count() == 0, name
    for name, report in marts.REPORTS.items():
        expected = 1 if name == "quality_rating_sales_correlation" else 0
        assert report(w).count() == expected, name


def test_approximate_distinct_is_exact_for_small_counts(spark):
    records = [row(sale_customer_id=str(i), customer_country=c) for i, c in enumerate(["A", "A", "B", None, "A"])]
    w = warehouse(spark, records)
    got = {r.customer_country: r.customers_count for r in marts.approx_distinct_customers_by_country(w).collect()}
    assert got == {"A": 3, "B": 1, "Unknown": 1}


def test_quantiles_are_exact_for_few_sales(spark):
    totals = ["5.00", "1.00", "4.00", "2.00", "3.00"]
    w = warehouse(spark, [row(sale_total_price=t) for t in totals])
    r = marts.approx_sale_amount_quantiles(w).collect()[0]
    assert (r.p50, r.p90) == (Decimal("3.00"), Decimal("5.00"))
