"""Products bought together don't depend on how customers are shared out among tasks."""

from __future__ import annotations

from kibble.plans.marts import products_bought_together
from tests.helpers import rows


def test_customers_shared_out_among_tasks(spark):
    sales = [(c, p) for c in range(6) for p in range(c + 1)] + [(None, 1), (5, 2)]
    warehouse = {"fact_sales": spark.createDataFrame(sales, "customer_id bigint, product_id bigint")}
    expected = rows(products_bought_together(warehouse))
    assert len(expected) == 30 and rows(products_bought_together(warehouse, tasks=4)) == expected
