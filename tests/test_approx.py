"""Approximate reports against exact answers computed from the same warehouse."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from kibble.jobs import reports


def test_distinct_estimates_within_bounds(spark, medium):
    exact = {r.customer_country: r.customers_count for r in reports.customer_distinct_by_country(spark, medium).collect()}
    approx = {r.customer_country: r.customers_count for r in reports.approx_distinct_customers_by_country(spark, medium).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        if n < 100:
            assert approx[country] == n, country
        else:
            assert abs(approx[country] - n) <= 0.05 * n, country


def test_quantile_ranks_within_bounds(spark, medium):
    base = reports.sales_base(spark, medium).select("sale_date", "total_price").collect()
    months = defaultdict(list)
    for r in base:
        months[(r.sale_date.year, r.sale_date.month)].append(r.total_price)
    got = {(r.sales_year, r.sales_month): (r.p50, r.p90) for r in reports.approx_sale_amount_quantiles(spark, medium).collect()}
    assert set(got) == set(months)
    for key, values in months.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[key]):
            if n < 100:
                assert v == values[max(math.ceil(q * n), 1) - 1], key
            else:
                lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, key
