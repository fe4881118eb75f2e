"""Taking a batch, or the sales that it repeats, out of a stored warehouse."""

from __future__ import annotations

import pytest

from kibble.plans.corrections import fresh_rows
from kibble.plans.warehouse import ROW_ID, build_warehouse, with_row_ids
from kibble.sources.staging import stage_typed
from tests.helpers import raw_frame, row, rows


def typed(raw):
    return stage_typed(with_row_ids(raw), keep=(ROW_ID,))


def content(tables):
    """Rows of tables; facts without their ids, which depend on the batches before."""
    return {n: rows(df.drop("id") if n == "fact_sales" else df) for n, df in tables.items()}


def test_digests_of_earlier_sales_are_not_broadcast(spark, small):
    wide, batch = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("sales_wide", "sales_increment"))
    plan = fresh_rows(batch, wide)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_text_that_moves_between_columns_makes_a_row_fresh(spark):
    earlier = raw_frame(spark, [row(customer_first_name="a,b", customer_last_name=None), row(customer_first_name="a", customer_last_name="b,")])
    batch = raw_frame(spark, [row(customer_first_name=None, customer_last_name="a,b"), row(customer_first_name="a,", customer_last_name="b"), row(customer_first_name="a,b", customer_last_name=None)])
    assert sorted(r.customer_last_name for r in fresh_rows(batch, earlier).collect()) == ["a,b", "b"]
