"""Warehouse tables as queries: each dimension and the fact over ``sales_wide``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.jobs.inputs import typed_sales
from kibble.plans import warehouse as wh
from kibble.plans.publish import load_warehouse
from kibble.schema import TABLE_NAMES
from kibble.sources.staging import stage_typed
from kibble.sources.storage import job_folder, read_input, row_counts


def stage_sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sales_wide`` with ids, counts and money typed; repeats kept."""
    return stage_typed(read_input(spark, data_dir, "sales_wide"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return wh.conform(wh.BUILDERS[name](typed_sales(spark, data_dir)), name)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "country")


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "state")


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "city")


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_category")


def dim_product_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_brand")


def dim_product_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_material")


def dim_product_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_color")


def dim_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_size")


def dim_pet_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "pet_category")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "supplier")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product")


def dim_pet_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "pet_breed")


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "pet")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "customer")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "seller")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "store")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "fact_sales")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the 17 warehouse tables; return their row counts."""
    folder = load_warehouse(typed_sales(spark, data_dir), job_folder(spark, "warehouse", data_dir, "sales_wide"))
    return row_counts(spark, folder, TABLE_NAMES)
