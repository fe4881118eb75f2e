"""Reports over the warehouse.

Semantically every report is a query over ``sales_base``, the fact joined to
its product, supplier, customer and store.  Physically each report first
aggregates the fact at the grain it needs (product, customer, store or
month), which Spark does partially before the shuffle, and only then joins
the much smaller aggregate to the flattened dimension.  A hot product or
store therefore never travels as raw rows, and the fact is never widened.

``w`` is a mapping of table name to DataFrame, as built by
``kibble.plans.warehouse.build_warehouse`` or read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.money import MONEY, growth_pct, money_mean, money_sum, share_pct
from kibble.functions.text import fill_unknown, full_name
from kibble.operators.relational import correlation, extreme_rows, previous_value, previous_value_per_group, top_n
from kibble.plans.warehouse import per_batch

Warehouse = Mapping[str, DataFrame]

PRODUCT = ("product_name", "product_category", "product_brand", "product_color", "product_size", "product_material")


# ---- flattened dimensions -----------------------------------------------------

def _names(dim: DataFrame, id_name: str, name: str) -> DataFrame:
    return dim.select(F.col("id").alias(id_name), F.col("name").alias(name))


def supplier_attributes(w: Warehouse) -> DataFrame:
    """supplier_id, supplier_name and supplier_country (via its city), NULL when unknown."""
    city = w["city"].select(F.col("id").alias("city_id"), F.col("country_id").alias("_city_country_id"))
    return (
        w["supplier"]
        .select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "city_id")
        .join(city, "city_id", "left")
        .join(_names(w["country"], "_city_country_id", "supplier_country"), "_city_country_id", "left")
        .select("supplier_id", "supplier_name", "supplier_country")
    )


PRODUCT_LOOKUP_TABLES = {
    "product_category": ("product_category", "category_id"),
    "product_brand": ("product_brand", "brand_id"),
    "product_color": ("product_color", "color_id"),
    "product_size": ("product_size", "size_id"),
    "product_material": ("product_material", "material_id"),
}
SUPPLIER_FIELDS = ("supplier_id", "supplier_name", "supplier_country")


def product_attributes(w: Warehouse, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per product: its names, rating, reviews and supplier attributes.

    ``fields`` limits the output (``product_id`` is always kept) so that only
    the lookup tables a report needs are joined.
    """
    wanted = fields or (*PRODUCT, "product_rating", "product_reviews", *SUPPLIER_FIELDS)
    p = w["product"].select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "category_id",
        "brand_id",
        "color_id",
        "size_id",
        "material_id",
        F.col("supplier_id").alias("_supplier_id"),
        F.col("rating").alias("product_rating"),
        F.col("reviews").alias("product_reviews"),
    )
    for name, (table, id_col) in PRODUCT_LOOKUP_TABLES.items():
        if name in wanted:
            p = p.join(_names(w[table], id_col, name), id_col, "left")
    if any(f in wanted for f in SUPPLIER_FIELDS):
        sup = supplier_attributes(w)
        p = p.join(sup, p["_supplier_id"] == sup["supplier_id"], "left")
    return p.select("product_id", *[f for f in wanted if f != "product_id"])


def customer_attributes(w: Warehouse) -> DataFrame:
    """One row per customer: names and country name."""
    return (
        w["customer"]
        .select(F.col("id").alias("customer_id"), F.col("first_name").alias("customer_first_name"),
                F.col("last_name").alias("customer_last_name"), "country_id")
        .join(_names(w["country"], "country_id", "customer_country"), "country_id", "left")
        .select("customer_id", "customer_first_name", "customer_last_name", "customer_country")
    )


def store_attributes(w: Warehouse) -> DataFrame:
    """One row per store: name, location, city name and country name."""
    return (
        w["store"]
        .select(F.col("id").alias("store_id"), F.col("name").alias("store_name"),
                F.col("location").alias("store_location"), "city_id", "country_id")
        .join(_names(w["city"], "city_id", "store_city"), "city_id", "left")
        .join(_names(w["country"], "country_id", "store_country"), "country_id", "left")
        .select("store_id", "store_name", "store_location", "store_city", "store_country")
    )


SALES_BASE_COLUMNS = (
    "sale_date", "customer_id", "store_id", "quantity", "total_price", "unit_price", "product_id", *PRODUCT,
    "product_rating", "product_reviews", "customer_first_name", "customer_last_name", "customer_country",
    "store_name", "store_city", "store_country", "supplier_id", "supplier_name", "supplier_country",
)


def sales_base(w: Warehouse) -> DataFrame:
    """One wide reporting row per fact: product, supplier, customer and store attributes.

    Dimensions are flattened first and the fact passes through three left
    joins.  Place names are 'Unknown' when missing.
    """
    fact = w["fact_sales"].select(
        "sale_date", "customer_id", "store_id", "quantity", "total_price", "unit_price",
        F.col("product_id").alias("_product_id"),
    )
    products = product_attributes(w)
    base = (
        fact.join(products, fact["_product_id"] == products["product_id"], "left")
        .join(customer_attributes(w), "customer_id", "left")
        .join(store_attributes(w).drop("store_location"), "store_id", "left")
    )
    return base.select(
        *[
            fill_unknown(c).alias(c) if c in ("customer_country", "store_city", "store_country", "supplier_country") else F.col(c)
            for c in SALES_BASE_COLUMNS
        ]
    )


# ---- fact aggregates at report grain -------------------------------------------

def _year(c: str = "sale_date") -> Column:
    return F.year(c).cast("int").alias("sales_year")


def _month(c: str = "sale_date") -> Column:
    return F.month(c).cast("int").alias("sales_month")


#: What reports sum up facts by, and the function and argument of each measure.
#: All measures can be merged, so totals of batches give those of all facts.
TOTALS: dict[str, tuple[tuple[str, ...], dict[str, tuple[str, str]]]] = {
    "product_totals": (
        ("product_id",),
        {
            "total_quantity_sold": ("sum", "quantity"),
            "revenue": ("sum", "total_price"),
            "unit_price_sum": ("sum", "unit_price"),
            "unit_price_count": ("count", "unit_price"),
        },
    ),
    "customer_totals": (
        ("customer_id",),
        {
            "orders": ("count", "1"),
            "spent": ("sum", "total_price"),
            "priced": ("count", "total_price"),
            "first_sale": ("min", "sale_date"),
            "last_sale": ("max", "sale_date"),
        },
    ),
    "store_totals": (("store_id",), {"revenue": ("sum", "total_price"), "priced": ("count", "total_price")}),
    "month_totals": (("sales_year", "sales_month"), {"revenue_sum": ("sum", "total_price"), "priced": ("count", "total_price")}),
}


def fact_totals(facts: DataFrame, name: str) -> DataFrame:
    """The TOTALS called ``name`` of some facts."""
    keys, measures = TOTALS[name]
    return facts.select("*", _year(), _month()).groupBy(*per_batch(facts), *keys).agg(*(F.expr(f"{f}({of})").alias(m) for m, (f, of) in measures.items()))


def merged_totals(parts: DataFrame, name: str) -> DataFrame:
    """The TOTALS called ``name`` of all facts, from those of several batches."""
    keys, measures = TOTALS[name]
    types = dict(parts.dtypes)
    return parts.groupBy(*keys).agg(*(F.expr(f"{'sum' if f == 'count' else f}({m})").cast(types[m]).alias(m) for m, (f, _) in measures.items()))


def totals(w: Warehouse, name: str) -> DataFrame:
    """The TOTALS called ``name``: as the warehouse keeps them, or else from its facts."""
    return w[name] if name in w else fact_totals(w["fact_sales"], name)


def sales_by_product(w: Warehouse) -> DataFrame:
    """Per product id of the fact: units, revenue, and unit-price sum and count."""
    return totals(w, "product_totals")


def product_table(w: Warehouse) -> DataFrame:
    """One row per product that sold: PRODUCT, avg_rating, reviews_count, units, revenue.

    avg_rating is the stored rating as a double (NULL when unrated), so ties
    between products are decided by the review count and names, not by
    floating-point noise.
    """
    fields = (*PRODUCT, "product_rating", "product_reviews")
    return sales_by_product(w).join(product_attributes(w, fields), "product_id", "inner").select(
        "product_id",
        *PRODUCT,
        F.col("product_rating").cast("double").alias("avg_rating"),
        F.col("product_reviews").cast("bigint").alias("reviews_count"),
        "total_quantity_sold",
        "revenue",
    )


def sales_by_customer(w: Warehouse) -> DataFrame:
    """Per customer id: sales, spending, and first and last sale dates, with names and country."""
    agg = totals(w, "customer_totals")
    return agg.join(customer_attributes(w), "customer_id", "left").withColumn(
        "customer_full_name", full_name("customer_first_name", "customer_last_name")
    )


def sales_by_store(w: Warehouse) -> DataFrame:
    """Per store id: revenue and sale count, with store names and places."""
    agg = totals(w, "store_totals")
    return agg.join(store_attributes(w), "store_id", "left")


def sales_by_supplier(w: Warehouse) -> DataFrame:
    """Per supplier of the product's first row: revenue and unit-price sum and count."""
    per_product = sales_by_product(w).join(
        w["product"].select(F.col("id").alias("product_id"), F.col("supplier_id")), "product_id", "inner"
    )
    agg = per_product.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("unit_price_sum").alias("unit_price_sum"),
        F.sum("unit_price_count").alias("unit_price_count"),
    )
    return agg.join(supplier_attributes(w), "supplier_id", "inner")


def sales_by_month(w: Warehouse) -> DataFrame:
    """Per (year, month) of the sale date: revenue and sale count."""
    return totals(w, "month_totals")


# ---- the 18 reports --------------------------------------------------------------

def _product_order_tail() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in PRODUCT] + [F.col("product_id").asc()]


def product_top10_best_selling(w: Warehouse, n: int = 10) -> DataFrame:
    """Products with the most units sold, then most revenue, then PRODUCT ascending."""
    ranked = top_n(
        product_table(w),
        [F.col("total_quantity_sold").desc_nulls_last(), F.col("revenue").desc_nulls_last(), *_product_order_tail()],
        n,
    )
    return ranked.select(*PRODUCT, "total_quantity_sold")


def product_revenue_by_category(w: Warehouse) -> DataFrame:
    """Revenue per non-NULL product category."""
    categories = product_attributes(w, ("product_category",)).where(F.col("product_category").isNotNull())
    return (
        sales_by_product(w)
        .join(categories, "product_id", "inner")
        .groupBy("product_category")
        .agg(money_sum("revenue").alias("category_revenue"))
    )


def product_rating_reviews(w: Warehouse) -> DataFrame:
    """Rating and review count of every product that sold."""
    return product_table(w).select(*PRODUCT, "avg_rating", "reviews_count")


def customer_top10_by_spending(w: Warehouse, n: int = 10) -> DataFrame:
    """Customers with the highest spending, ties by full name ascending."""
    ranked = top_n(
        sales_by_customer(w),
        [F.col("spent").desc_nulls_last(), F.col("customer_full_name").asc_nulls_last(), F.col("customer_id").asc()],
        n,
    )
    return ranked.select("customer_full_name", F.col("spent").cast(MONEY).alias("total_revenue"))


def customer_distribution_by_country(w: Warehouse) -> DataFrame:
    """Number of sales (not distinct customers) per customer country."""
    return (
        sales_by_customer(w)
        .groupBy(fill_unknown("customer_country").alias("customer_country"))
        .agg(F.sum("orders").cast("bigint").alias("customers_count"))
    )


def customer_distinct_by_country(w: Warehouse) -> DataFrame:
    """Number of distinct customers with sales per customer country."""
    return (
        sales_by_customer(w)
        .groupBy(fill_unknown("customer_country").alias("customer_country"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers_count"))
    )


def customer_avg_check(w: Warehouse) -> DataFrame:
    """Average sale amount of each customer id."""
    return sales_by_customer(w).select("customer_full_name", money_mean(F.col("spent"), F.col("priced")).alias("avg_check"))


def customer_purchase_summary(w: Warehouse) -> DataFrame:
    """Orders, spending, average check and first and last sale of each customer."""
    return sales_by_customer(w).select(
        "customer_id",
        "customer_full_name",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("spent").cast(MONEY).alias("total_spent"),
        money_mean(F.col("spent"), F.col("priced")).alias("avg_check"),
        "first_sale",
        "last_sale",
    )


def time_monthly_yearly_trends(w: Warehouse) -> DataFrame:
    """Revenue per (year, month) with sales."""
    return sales_by_month(w).select("sales_year", "sales_month", F.col("revenue_sum").cast(MONEY).alias("revenue"))


def time_yearly_trends(w: Warehouse) -> DataFrame:
    """Revenue per year with sales."""
    return w["fact_sales"].groupBy(_year()).agg(money_sum("total_price").alias("revenue"))


def time_revenue_period_comparison(w: Warehouse) -> DataFrame:
    """Monthly revenue against the previous month that had sales.

    The comparison window runs over one row per month, so its single
    partition holds a few hundred rows however large the fact is.
    """
    monthly = time_monthly_yearly_trends(w).withColumnRenamed("revenue", "period_revenue")
    with_prev = previous_value(monthly, [F.col("sales_year"), F.col("sales_month")], "period_revenue", "prev_period_revenue")
    return with_prev.select(
        "sales_year",
        "sales_month",
        "period_revenue",
        "prev_period_revenue",
        (F.col("period_revenue") - F.coalesce(F.col("prev_period_revenue"), F.lit(0))).cast(MONEY).alias("revenue_diff"),
        growth_pct(F.col("period_revenue"), F.col("prev_period_revenue")).alias("revenue_growth_pct"),
    )


def time_avg_order_by_month(w: Warehouse) -> DataFrame:
    """Average sale amount per calendar month, all years pooled."""
    return (
        sales_by_month(w)
        .groupBy("sales_month")
        .agg(F.sum("revenue_sum").alias("s"), F.sum("priced").alias("n"))
        .select("sales_month", money_mean(F.col("s"), F.col("n")).alias("avg_order_amount"))
    )


def store_top5_by_revenue(w: Warehouse, n: int = 5) -> DataFrame:
    """Stores with the highest revenue, ties by name ascending."""
    ranked = top_n(
        sales_by_store(w),
        [F.col("revenue").desc_nulls_last(), F.col("store_name").asc_nulls_last(), F.col("store_id").asc()],
        n,
    )
    return ranked.select("store_name", F.col("revenue").cast(MONEY).alias("total_revenue"))


def store_distribution_city_country(w: Warehouse) -> DataFrame:
    """Revenue per store country and city name; namesake cities of one country merge."""
    return (
        sales_by_store(w)
        .groupBy(fill_unknown("store_country").alias("store_country"), fill_unknown("store_city").alias("store_city"))
        .agg(money_sum("revenue").alias("revenue"))
    )


def store_avg_check(w: Warehouse) -> DataFrame:
    """Average sale amount of each store id."""
    return sales_by_store(w).select("store_name", money_mean(F.col("revenue"), F.col("priced")).alias("avg_check"))


def store_monthly_growth(w: Warehouse) -> DataFrame:
    """Each store's monthly revenue against its own previous month with sales.

    The window is partitioned by store over monthly aggregates, so even the
    busiest store contributes one row per month.
    """
    monthly = w["fact_sales"].groupBy("store_id", _year(), _month()).agg(F.sum("total_price").cast(MONEY).alias("revenue"))
    with_prev = previous_value_per_group(
        monthly, ["store_id"], [F.col("sales_year"), F.col("sales_month")], "revenue", "prev_revenue"
    )
    return with_prev.join(store_attributes(w), "store_id", "left").select(
        "store_name",
        "store_location",
        "store_city",
        "sales_year",
        "sales_month",
        "revenue",
        "prev_revenue",
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def supplier_top5_by_revenue(w: Warehouse, n: int = 5) -> DataFrame:
    """Suppliers credited with the highest revenue, ties by name ascending."""
    ranked = top_n(
        sales_by_supplier(w),
        [F.col("revenue").desc_nulls_last(), F.col("supplier_name").asc_nulls_last(), F.col("supplier_id").asc()],
        n,
    )
    return ranked.select("supplier_name", F.col("revenue").cast(MONEY).alias("total_revenue"))


def supplier_avg_product_price(w: Warehouse) -> DataFrame:
    """Average unit price over the sale rows credited to each supplier."""
    return sales_by_supplier(w).select(
        "supplier_name", money_mean(F.col("unit_price_sum"), F.col("unit_price_count")).alias("avg_product_price")
    )


def supplier_distribution_by_country(w: Warehouse) -> DataFrame:
    """Revenue per supplier country; a supplier without a city counts as 'Unknown'."""
    return (
        sales_by_supplier(w)
        .groupBy(fill_unknown("supplier_country").alias("supplier_country"))
        .agg(money_sum("revenue").alias("revenue"))
    )


def quality_products_high_low_rating(w: Warehouse) -> DataFrame:
    """The best-rated and the worst-rated product that sold (one row if the same)."""
    tail = [F.col("reviews_count").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in PRODUCT]]
    products = product_table(w).select(*PRODUCT, "avg_rating", "reviews_count")
    both = extreme_rows(
        products,
        [F.col("avg_rating").desc_nulls_last(), *tail],
        [F.col("avg_rating").asc_nulls_first(), *tail],
    )
    return both.select(*PRODUCT, "avg_rating")


def quality_rating_sales_correlation(w: Warehouse) -> DataFrame:
    """Pearson correlation of rating and units sold across products; always one row."""
    return correlation(product_table(w), "avg_rating", "total_quantity_sold", "rating_sales_correlation")


def quality_most_reviewed_products(w: Warehouse) -> DataFrame:
    """All products that sold, most reviewed first (no limit)."""
    return (
        product_table(w)
        .orderBy(F.col("reviews_count").desc_nulls_last(), F.col("avg_rating").desc_nulls_last(),
                 F.col("product_name").asc_nulls_last())
        .select(*PRODUCT, "reviews_count")
    )


def category_revenue_by_month(w: Warehouse) -> DataFrame:
    """Revenue per product category per (year, month)."""
    per_product_month = w["fact_sales"].groupBy("product_id", _year(), _month()).agg(F.sum("total_price").alias("revenue_sum"))
    categories = product_attributes(w, ("product_category",)).where(F.col("product_category").isNotNull())
    return (
        per_product_month.join(categories, "product_id", "inner")
        .groupBy("product_category", "sales_year", "sales_month")
        .agg(money_sum("revenue_sum").alias("revenue"))
    )


def seller_attributes(w: Warehouse) -> DataFrame:
    """One row per seller: full name and country name."""
    return (
        w["seller"]
        .select(F.col("id").alias("seller_id"), "first_name", "last_name", "country_id")
        .join(_names(w["country"], "country_id", "seller_country"), "country_id", "left")
        .select("seller_id", full_name("first_name", "last_name").alias("seller_full_name"), "seller_country")
    )


def seller_performance(w: Warehouse) -> DataFrame:
    """Sales, units, revenue, average check and active months of each seller.

    The fact is aggregated per seller before it meets the seller table.
    """
    agg = w["fact_sales"].groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("priced"),
        F.countDistinct(F.year("sale_date") * 100 + F.month("sale_date")).cast("bigint").alias("active_months"),
    )
    return agg.join(seller_attributes(w), "seller_id", "left").select(
        "seller_id",
        "seller_full_name",
        fill_unknown("seller_country").alias("seller_country"),
        "sales",
        "units",
        F.col("revenue").cast(MONEY).alias("revenue"),
        money_mean(F.col("revenue"), F.col("priced")).alias("avg_check"),
        "active_months",
    )


def supplier_monthly_revenue(w: Warehouse) -> DataFrame:
    """Revenue per supplier (of the product's first row) per (year, month).

    The fact is aggregated per (product, month) first; only that aggregate
    meets the product and supplier tables.
    """
    per_product_month = w["fact_sales"].groupBy("product_id", _year(), _month()).agg(
        F.sum("total_price").alias("revenue_sum")
    )
    suppliers = w["product"].select(F.col("id").alias("product_id"), "supplier_id").where(F.col("supplier_id").isNotNull())
    per_supplier = (
        per_product_month.join(suppliers, "product_id", "inner")
        .groupBy("supplier_id", "sales_year", "sales_month")
        .agg(money_sum("revenue_sum").alias("revenue"))
    )
    names = w["supplier"].select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return per_supplier.join(names, "supplier_id", "inner").select("supplier_name", "sales_year", "sales_month", "revenue")


def product_price_drift(w: Warehouse) -> DataFrame:
    """Products sold at more than one unit price: how many prices, lowest and highest.

    Run over a warehouse that has merged later batches, it shows which
    products changed price between exports.
    """
    return (
        w["fact_sales"].where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(
            F.countDistinct("unit_price").cast("bigint").alias("distinct_prices"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .where(F.col("distinct_prices") > 1)
    )


def store_category_mix(w: Warehouse) -> DataFrame:
    """Each product category's revenue and share of revenue within each store.

    The fact is aggregated per (store, product) first; the store totals come
    from a window over the aggregated rows, partitioned by store.  Sales of
    products without a category count as 'Unknown'.
    """
    per_product = w["fact_sales"].groupBy("store_id", "product_id").agg(F.sum("total_price").alias("revenue_sum"))
    categories = product_attributes(w, ("product_category",))
    mix = (
        per_product.join(categories, "product_id", "left")
        .groupBy("store_id", fill_unknown("product_category").alias("product_category"))
        .agg(money_sum("revenue_sum").alias("revenue"))
        .withColumn("_store_total", F.sum("revenue").over(Window.partitionBy("store_id")))
    )
    return mix.join(store_attributes(w), "store_id", "left").select(
        "store_name",
        "store_location",
        "product_category",
        "revenue",
        share_pct(F.col("revenue"), F.col("_store_total")).alias("share_pct"),
    )


def approx_distinct_customers_by_country(w: Warehouse, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers with sales per customer country.

    The fact is first reduced to one row per customer (partially, before the
    shuffle), joined to the customer's country, and the ids are folded into
    mergeable HLL sketches (lg_k=14: about 0.8% standard error).  The sketch
    keeps exact coupons while a country has few customers, so small counts
    come out exact.
    """
    customers = sales_by_customer(w)
    return customers.groupBy(fill_unknown("customer_country").alias("customer_country")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("customers_count")
    )


def approx_sale_amount_quantiles(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the sale amount per (year, month).

    ``percentile_approx`` keeps a mergeable quantile summary per month with
    rank error at most n/accuracy, and returns exact order statistics while a
    month has fewer values than the summary holds.
    """
    return w["fact_sales"].groupBy(_year(), _month()).agg(
        F.percentile_approx("total_price", [0.5, 0.9], accuracy).alias("_q")
    ).select(
        "sales_year",
        "sales_month",
        F.col("_q")[0].cast("decimal(14,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(14,2)").alias("p90"),
    )


REPORTS = {
    "product_top10_best_selling": product_top10_best_selling,
    "product_revenue_by_category": product_revenue_by_category,
    "product_rating_reviews": product_rating_reviews,
    "customer_top10_by_spending": customer_top10_by_spending,
    "customer_distribution_by_country": customer_distribution_by_country,
    "customer_avg_check": customer_avg_check,
    "time_monthly_yearly_trends": time_monthly_yearly_trends,
    "time_revenue_period_comparison": time_revenue_period_comparison,
    "time_avg_order_by_month": time_avg_order_by_month,
    "store_top5_by_revenue": store_top5_by_revenue,
    "store_distribution_city_country": store_distribution_city_country,
    "store_avg_check": store_avg_check,
    "supplier_top5_by_revenue": supplier_top5_by_revenue,
    "supplier_avg_product_price": supplier_avg_product_price,
    "supplier_distribution_by_country": supplier_distribution_by_country,
    "quality_products_high_low_rating": quality_products_high_low_rating,
    "quality_rating_sales_correlation": quality_rating_sales_correlation,
    "quality_most_reviewed_products": quality_most_reviewed_products,
}

# Storage clustering of each stored report: year and month for the monthly
# series, country and city for the place distribution, none for the one-row
# correlation, and the first output column (None here) for the rest.
REPORT_SORT_KEYS: dict[str, tuple[str, ...] | None] = {name: None for name in REPORTS}
REPORT_SORT_KEYS["time_monthly_yearly_trends"] = ("sales_year", "sales_month")
REPORT_SORT_KEYS["time_revenue_period_comparison"] = ("sales_year", "sales_month")
REPORT_SORT_KEYS["store_distribution_city_country"] = ("store_country", "store_city")
REPORT_SORT_KEYS["quality_rating_sales_correlation"] = ()


def customer_retention_by_cohort(w: Warehouse) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month.

    The fact is reduced to each customer's set of months in one shuffle; what
    follows works on one row per cohort and month.  Months in which nobody of
    a cohort bought have no row.
    """
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    months = w["fact_sales"].select("customer_id", month).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = (
        months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Every customer of a cohort buys in its first month, so that is the largest count.
    sized = active.withColumn("cohort_size", F.max("customers").over(Window.partitionBy("first")))
    return sized.select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"),
        (F.col("first") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"),
        "cohort_size",
        "customers",
        share_pct(F.col("customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def fifths(values: DataFrame, column: str, ranges: int = 256) -> Column:
    """The cut points of ``column`` at each fifth of the rows, as an array from a scalar subquery.

    The k-th is the smallest value that, with all below it, covers k fifths
    of the rows.  Values are counted first and summed up within ranges of
    about equal size, so that no task sorts them all.
    """
    counts = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = counts.agg(F.percentile_approx("value", steps, 10 * ranges)).scalar()
    ranged = counts.withColumn("bounds", bounds).withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("value"))))
    ends = ranged.groupBy("range").agg(F.sum("n").alias("rows")).withColumns({
        "before": F.sum("rows").over(Window.orderBy("range")) - F.col("rows"),
        "all": F.sum("rows").over(Window.partitionBy()),
    })
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    reached = ranged.join(ends, "range").select("value", "all", upto.alias("upto"))
    return reached.agg(F.array(*[F.min(F.when(F.col("upto") * 5 >= F.col("all") * k, F.col("value"))) for k in range(1, 5)])).scalar()


def customer_rfm_segments(w: Warehouse) -> DataFrame:
    """Recency, number of sales and spending of each customer, each scored from 1 to 5.

    A score is one more than the number of whole fifths of all customers
    that do worse, so customers with equal values get equal scores.
    """
    customers = w["fact_sales"].groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast(MONEY).alias("total_spent"),
    ).withColumn("last_day", F.unix_date("last_sale"))
    newest = w["fact_sales"].agg(F.max("sale_date")).scalar()
    measures = ("last_day", "orders", "total_spent")
    score = lambda c: (1 + F.size(F.filter(f"{c}_fifths", lambda cut: cut < F.col(c)))).cast("int")
    return customers.withColumns({f"{c}_fifths": fifths(customers, c) for c in measures}).select(
        "customer_id",
        F.date_diff(newest, "last_sale").alias("recency_days"),
        "orders",
        "total_spent",
        score("last_day").alias("recency_score"),
        score("orders").alias("orders_score"),
        score("total_spent").alias("spent_score"),
    )


def products_bought_together(w: Warehouse, n: int = 5, tasks: int | None = None) -> DataFrame:
    """The ``n`` products whose buyers overlap most with each product's own.

    Similarity is the share of customers who bought both among those who
    bought either; ties go to the smaller id.  Pairs arise from what each
    customer bought, once in each direction only after they are counted.
    Customers are shared out among ``tasks``: their purchases are small next
    to the pairs that a task has to count, so their size tells too little.
    """
    bought = w["fact_sales"].select("customer_id", "product_id").distinct()
    if tasks:
        bought = bought.repartition(tasks, "customer_id")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = bought.select("customer_id", F.col("product_id").alias("companion_id"))
    pairs = (
        bought.join(other, "customer_id").where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared_customers"))
    )
    either = F.col("buyers") + F.col("companion_buyers") - F.col("shared_customers")
    rated = (
        pairs.join(buyers, "product_id")
        .join(buyers.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("companion_buyers")), "companion_id")
        .select("product_id", "companion_id", "shared_customers", (F.col("shared_customers") / either).alias("similarity"))
    )
    both = rated.union(rated.select("companion_id", "product_id", "shared_customers", "similarity"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "companion_id"))
    return both.withColumn("position", place).where(F.col("position") <= n).select(
        "product_id", "companion_id", "position", "shared_customers", "similarity"
    )


def product_abc_classes(w: Warehouse, ranges: int = 256) -> DataFrame:
    """Products ranked by revenue, in classes by the share of revenue ranked before them.

    Below 80 % a product is in class A, below 95 % in B, else in C.  Products
    are ranked within ranges of about equally many, and each range starts
    from what those above it add up to, so that no task ranks them all.
    """
    products = w["fact_sales"].groupBy("product_id").agg(money_sum("total_price").alias("revenue"))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = products.agg(F.percentile_approx("revenue", steps, 10 * ranges)).scalar()
    ranged = products.withColumn("bounds", bounds).withColumn("range", F.size(F.filter("bounds", lambda b: b >= F.col("revenue")))).drop("bounds")
    exact = "decimal(38,2)"
    sums = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").cast(exact).alias("sum"))
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "range",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("ranked"),
        F.coalesce(F.sum("sum").over(above), F.lit(0)).cast(exact).alias("before"),
        F.sum("sum").over(Window.partitionBy()).cast(exact).alias("all"),
    )
    order = Window.partitionBy("range").orderBy(F.col("revenue").desc(), "product_id")
    upto = F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = ranged.select("*", F.row_number().over(order).alias("nth"), (upto - F.col("revenue")).alias("own")).join(starts, "range")
    hundred = (F.col("before") + F.col("own")) * 100
    below = lambda share: hundred < F.col("all") * share
    return rows.select(
        "product_id",
        "revenue",
        (F.col("ranked") + F.col("nth")).alias("revenue_rank"),
        F.when(below(80), "A").when(below(95), "B").otherwise("C").alias("abc_class"),
    )
