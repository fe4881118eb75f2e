"""Shared input preparation for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.plans.warehouse import ROW_ID, build_warehouse, with_row_ids
from kibble.sources.staging import stage_typed
from kibble.sources.storage import read_input


def typed_sales(spark: SparkSession, data_dir: str, table: str = "sales_wide") -> DataFrame:
    """Typed sale rows of an input table, each tagged with a row id at the scan."""
    return stage_typed(with_row_ids(read_input(spark, data_dir, table)), keep=(ROW_ID,))


def lazy_warehouse(spark: SparkSession, data_dir: str, table: str = "sales_wide") -> dict[str, DataFrame]:
    """The 17 warehouse tables over an input table, as one lazy plan each."""
    return build_warehouse(typed_sales(spark, data_dir, table))
