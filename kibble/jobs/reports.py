"""Reports over the warehouse built from ``sales_wide``.

Each job plans the warehouse and the report as one lazy query, so Spark
reads only the columns the report needs.  ``build_marts`` instead stores
the warehouse once and computes all reports from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.jobs.inputs import lazy_warehouse
from kibble.plans import marts
from kibble.plans.anonymous import anonymous_sales, assert_anonymous
from kibble.plans.forecast import product_demand
from kibble.plans.publish import latest_load, switch_readers
from kibble.sources.storage import job_folder, new_run_folder, read_input, write_sorted


def sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_base(lazy_warehouse(spark, data_dir))


def product_top10_best_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_top10_best_selling(lazy_warehouse(spark, data_dir))


def product_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_revenue_by_category(lazy_warehouse(spark, data_dir))


def product_rating_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_rating_reviews(lazy_warehouse(spark, data_dir))


def customer_top10_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_top10_by_spending(lazy_warehouse(spark, data_dir))


def customer_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_distribution_by_country(lazy_warehouse(spark, data_dir))


def customer_distinct_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_distinct_by_country(lazy_warehouse(spark, data_dir))


def customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_avg_check(lazy_warehouse(spark, data_dir))


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_purchase_summary(lazy_warehouse(spark, data_dir))


def time_monthly_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_monthly_yearly_trends(lazy_warehouse(spark, data_dir))


def time_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_yearly_trends(lazy_warehouse(spark, data_dir))


def time_revenue_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_revenue_period_comparison(lazy_warehouse(spark, data_dir))


def time_avg_order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_avg_order_by_month(lazy_warehouse(spark, data_dir))


def store_top5_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_top5_by_revenue(lazy_warehouse(spark, data_dir))


def store_distribution_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_distribution_city_country(lazy_warehouse(spark, data_dir))


def store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_avg_check(lazy_warehouse(spark, data_dir))


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_monthly_growth(lazy_warehouse(spark, data_dir))


def supplier_top5_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.supplier_top5_by_revenue(lazy_warehouse(spark, data_dir))


def supplier_avg_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.supplier_avg_product_price(lazy_warehouse(spark, data_dir))


def supplier_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.supplier_distribution_by_country(lazy_warehouse(spark, data_dir))


def quality_products_high_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quality_products_high_low_rating(lazy_warehouse(spark, data_dir))


def quality_rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quality_rating_sales_correlation(lazy_warehouse(spark, data_dir))


def quality_most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.quality_most_reviewed_products(lazy_warehouse(spark, data_dir))


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_revenue_by_month(lazy_warehouse(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_distinct_customers_by_country(lazy_warehouse(spark, data_dir))


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_sale_amount_quantiles(lazy_warehouse(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.seller_performance(lazy_warehouse(spark, data_dir))


def supplier_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.supplier_monthly_revenue(lazy_warehouse(spark, data_dir))


def product_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes across ``sales_wide`` and the later batch ``sales_increment``."""
    from kibble.jobs.inputs import typed_sales
    from kibble.plans.increment import merge_batch

    merged = merge_batch(lazy_warehouse(spark, data_dir), typed_sales(spark, data_dir, "sales_increment"))
    return marts.product_price_drift(merged)


def store_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.store_category_mix(lazy_warehouse(spark, data_dir))


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_retention_by_cohort(lazy_warehouse(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_rfm_segments(lazy_warehouse(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task pairs the products of about 100,000 sales, so its memory doesn't grow with the table."""
    tasks = 1 + read_input(spark, data_dir, "sales_wide").count() // 100_000
    return marts.products_bought_together(lazy_warehouse(spark, data_dir), tasks=tasks)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_abc_classes(lazy_warehouse(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand(lazy_warehouse(spark, data_dir))


def anonymous_sales_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of all sales for outside analysts, apart from the warehouse; return it.

    Readers get the copy only once it has been checked as it is stored.  It
    is sorted by customer key, so the order of its rows tells nothing either.
    """
    base = job_folder(spark, "anonymous_sales", data_dir, "sales_wide")
    folder = new_run_folder(base)
    copy = anonymous_sales(lazy_warehouse(spark, data_dir))
    write_sorted(copy, folder, ("customer_key", "sales_year", "sales_month", "product_id"))
    assert_anonymous(spark.read.parquet(folder))
    switch_readers(spark, base, folder)
    return spark.read.parquet(latest_load(spark, base))
