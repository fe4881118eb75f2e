"""JDBC round trips through an embedded in-memory Derby database."""

from __future__ import annotations

import uuid

from kibble.jobs.inputs import lazy_warehouse
from kibble.plans.marts import product_revenue_by_category
from kibble.schema import TABLE_NAMES
from kibble.sources.jdbc import export_tables, read_jdbc
from tests.helpers import rows

DERBY = {"pushDownPredicate": "false"}


def test_warehouse_round_trip_is_lossless(spark, small):
    url = f"jdbc:derby:memory:rt_{uuid.uuid4().hex[:8]};create=true"
    tables = lazy_warehouse(spark, small)
    export_tables(tables, url, TABLE_NAMES)
    back = {n: read_jdbc(spark, url, n, partition_column="id", num_partitions=3, options=DERBY) for n in TABLE_NAMES}
    for name in ("country", "store", "product", "fact_sales"):
        assert rows(back[name].select(*tables[name].columns)) == rows(tables[name]), name
    assert back["product"].rdd.getNumPartitions() == 3
    assert rows(product_revenue_by_category(back)) == rows(product_revenue_by_category(tables))
