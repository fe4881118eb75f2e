"""The bulk load gives the tables that each builder gives alone, from three scans of the source."""

from __future__ import annotations

import pytest

from kibble.jobs import audit
from kibble.jobs.inputs import typed_sales
from kibble.plans.bulk_load import distinct_names, first_rows, write_warehouse
from kibble.plans.warehouse import FILE_RANK, build_warehouse, fact_sales
from kibble.schema import TABLE_NAMES
from kibble.sources.storage import read_tables
from pyspark.sql import functions as F


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


@pytest.mark.parametrize("files", [1, 3])
def test_stored_tables_equal_the_builders(spark, medium, scratch, files):
    src = typed_sales(spark, medium)
    if files > 1:
        src = src.withColumn(FILE_RANK, F.pmod(F.xxhash64("sale_date", "id"), F.lit(files)))
    write_warehouse(src, f"{scratch}/w")
    stored, expected = read_tables(spark, f"{scratch}/w", TABLE_NAMES), build_warehouse(src)
    for name in TABLE_NAMES:
        columns = [c for c in expected[name].columns if (name, c) != ("fact_sales", "id")]
        got, known = stored[name].select(columns), expected[name].select(columns)
        assert got.schema.simpleString() == known.schema.simpleString()
        both = got.withColumn("n", F.lit(1)).union(known.withColumn("n", F.lit(-1)))
        assert both.groupBy(columns).agg(F.sum("n").alias("n")).where("n <> 0").count() == 0, name


def test_source_is_scanned_three_times(spark, small):
    src = typed_sales(spark, small)
    assert [scans(df) for df in (distinct_names(src), first_rows(src), fact_sales(src))] == [1, 1, 1]


def test_references_are_checked_without_joins(spark, small):
    plan = audit.warehouse_orphan_keys(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
