"""Independent DuckDB SQL for the reports, used to test the Spark plans.

Each constant is one query over ``sales_wide``: it rebuilds the warehouse
(``kibble.plans.warehouse_sql``), flattens it into ``sales_base`` and
aggregates that directly, with no pre-aggregation.  DuckDB averages and
divides decimals as doubles, so means and growth rates are computed from
integer cents with explicit rounding.
"""

from __future__ import annotations

from kibble.plans.warehouse_sql import WAREHOUSE_CTES, warehouse_ctes

PRODUCT = "product_name, product_category, product_brand, product_color, product_size, product_material"
PRODUCT_ASC = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in PRODUCT.split(","))


def sql_money_mean(total: str, count: str) -> str:
    """Mean of a decimal(…,2) sum over a count: half up at 6 places, then half even at 2."""
    s = f"CAST(({total}) * 100 AS HUGEINT)"
    u = f"((20000 * abs({s}) + ({count})) // (2 * ({count})))"
    cents = f"({u} // 10000 + CASE WHEN {u} % 10000 > 5000 OR ({u} % 10000 = 5000 AND ({u} // 10000) % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"CASE WHEN ({count}) = 0 THEN NULL ELSE "
        f"CAST(CAST(sign({s}) * {cents} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
    )


def sql_growth_pct(cur: str, prev: str) -> str:
    """(cur - prev) / prev * 100, half even at 2 places, as double; NULL for a NULL or 0 prev."""
    c = f"CAST(({cur}) * 100 AS HUGEINT)"
    p = f"CAST(({prev}) * 100 AS HUGEINT)"
    n = f"(({c} - {p}) * 10000)"
    a, b = f"abs({n})", f"abs({p})"
    q = f"({a} // {b} + CASE WHEN 2 * ({a} % {b}) > {b} OR (2 * ({a} % {b}) = {b} AND ({a} // {b}) % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CASE WHEN ({prev}) IS NULL OR ({prev}) = 0 THEN NULL ELSE sign({n}) * sign({p}) * {q} / 100.0 END"


SALES_BASE_CTES = WAREHOUSE_CTES + """,
sales_base AS (
  SELECT f.sale_date, f.customer_id, f.store_id, f.quantity, f.total_price, f.unit_price,
         p.id AS product_id, p.name AS product_name, pc.name AS product_category, pb.name AS product_brand,
         pco.name AS product_color, ps.name AS product_size, pm.name AS product_material,
         p.rating AS product_rating, p.reviews AS product_reviews,
         c.first_name AS customer_first_name, c.last_name AS customer_last_name,
         coalesce(cc.name, 'Unknown') AS customer_country,
         s.name AS store_name, coalesce(sci.name, 'Unknown') AS store_city, coalesce(sco.name, 'Unknown') AS store_country,
         su.id AS supplier_id, su.name AS supplier_name, coalesce(suco.name, 'Unknown') AS supplier_country
  FROM fact_sales f
  LEFT JOIN product p ON f.product_id = p.id
  LEFT JOIN product_category pc ON p.category_id = pc.id
  LEFT JOIN product_brand pb ON p.brand_id = pb.id
  LEFT JOIN product_color pco ON p.color_id = pco.id
  LEFT JOIN product_size ps ON p.size_id = ps.id
  LEFT JOIN product_material pm ON p.material_id = pm.id
  LEFT JOIN supplier su ON p.supplier_id = su.id
  LEFT JOIN city suci ON su.city_id = suci.id
  LEFT JOIN country suco ON suci.country_id = suco.id
  LEFT JOIN customer c ON f.customer_id = c.id
  LEFT JOIN country cc ON c.country_id = cc.id
  LEFT JOIN store s ON f.store_id = s.id
  LEFT JOIN city sci ON s.city_id = sci.id
  LEFT JOIN country sco ON s.country_id = sco.id
),
products AS (
  SELECT product_id, {P}, max(product_rating)::DOUBLE AS avg_rating, max(product_reviews)::BIGINT AS reviews_count,
         sum(quantity)::BIGINT AS total_quantity_sold, sum(total_price) AS revenue
  FROM sales_base WHERE product_id IS NOT NULL GROUP BY product_id, {P}
),
monthly AS (
  SELECT year(sale_date)::INT AS sales_year, month(sale_date)::INT AS sales_month,
         sum(total_price)::DECIMAL(18,2) AS revenue
  FROM sales_base GROUP BY 1, 2
)""".replace("{P}", PRODUCT)


def sql_share_pct(part: str, whole: str) -> str:
    """part / whole * 100, half to even at 2 places, as double; NULL for a NULL or 0 whole."""
    n = f"(CAST(({part}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST(({whole}) * 100 AS HUGEINT)"
    a, b = f"abs({n})", f"abs({d})"
    q = f"({a} // {b} + CASE WHEN 2 * ({a} % {b}) > {b} OR (2 * ({a} % {b}) = {b} AND ({a} // {b}) % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CASE WHEN ({whole}) IS NULL OR ({whole}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * {q} / 100.0 END"


def _with(body: str) -> str:
    return f"WITH {SALES_BASE_CTES}\n{body}"


SALES_BASE = _with("SELECT * FROM sales_base")

PRODUCT_TOP10_BEST_SELLING = _with(f"""SELECT {PRODUCT}, total_quantity_sold FROM products
ORDER BY total_quantity_sold DESC, revenue DESC, {PRODUCT_ASC}, product_id LIMIT 10""")

PRODUCT_REVENUE_BY_CATEGORY = _with("""SELECT product_category, sum(total_price)::DECIMAL(18,2) AS category_revenue
FROM sales_base WHERE product_category IS NOT NULL GROUP BY product_category""")

PRODUCT_RATING_REVIEWS = _with(f"SELECT {PRODUCT}, avg_rating, reviews_count FROM products")

CUSTOMER_TOP10_BY_SPENDING = _with("""SELECT customer_full_name, total_revenue FROM (
  SELECT customer_id, concat_ws(' ', customer_first_name, customer_last_name) AS customer_full_name,
         sum(total_price)::DECIMAL(18,2) AS total_revenue
  FROM sales_base GROUP BY customer_id, customer_first_name, customer_last_name)
ORDER BY total_revenue DESC, customer_full_name ASC, customer_id LIMIT 10""")

CUSTOMER_DISTRIBUTION_BY_COUNTRY = _with("""SELECT customer_country, count(customer_id)::BIGINT AS customers_count
FROM sales_base GROUP BY customer_country""")

CUSTOMER_DISTINCT_BY_COUNTRY = _with("""SELECT customer_country, count(DISTINCT customer_id)::BIGINT AS customers_count
FROM sales_base GROUP BY customer_country""")

CUSTOMER_AVG_CHECK = _with(f"""SELECT concat_ws(' ', customer_first_name, customer_last_name) AS customer_full_name,
       {sql_money_mean('sum(total_price)', 'count(total_price)')} AS avg_check
FROM sales_base GROUP BY customer_id, customer_first_name, customer_last_name""")

CUSTOMER_PURCHASE_SUMMARY = _with(f"""SELECT customer_id, concat_ws(' ', customer_first_name, customer_last_name) AS customer_full_name,
       count(*)::BIGINT AS orders, sum(total_price)::DECIMAL(18,2) AS total_spent,
       {sql_money_mean('sum(total_price)', 'count(total_price)')} AS avg_check,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM sales_base GROUP BY customer_id, customer_first_name, customer_last_name""")

TIME_MONTHLY_YEARLY_TRENDS = _with("SELECT sales_year, sales_month, revenue FROM monthly")

TIME_YEARLY_TRENDS = _with("""SELECT year(sale_date)::INT AS sales_year, sum(total_price)::DECIMAL(18,2) AS revenue
FROM sales_base GROUP BY 1""")

TIME_REVENUE_PERIOD_COMPARISON = _with(f"""SELECT sales_year, sales_month, revenue AS period_revenue, prev AS prev_period_revenue,
       (revenue - coalesce(prev, 0))::DECIMAL(18,2) AS revenue_diff,
       {sql_growth_pct('revenue', 'prev')} AS revenue_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY sales_year, sales_month) AS prev FROM monthly)""")

TIME_AVG_ORDER_BY_MONTH = _with(f"""SELECT month(sale_date)::INT AS sales_month,
       {sql_money_mean('sum(total_price)', 'count(total_price)')} AS avg_order_amount
FROM sales_base GROUP BY 1""")

STORE_TOP5_BY_REVENUE = _with("""SELECT store_name, total_revenue FROM (
  SELECT store_id, store_name, sum(total_price)::DECIMAL(18,2) AS total_revenue FROM sales_base GROUP BY store_id, store_name)
ORDER BY total_revenue DESC, store_name ASC NULLS LAST, store_id LIMIT 5""")

STORE_DISTRIBUTION_CITY_COUNTRY = _with("""SELECT store_country, store_city, sum(total_price)::DECIMAL(18,2) AS revenue
FROM sales_base GROUP BY store_country, store_city""")

STORE_AVG_CHECK = _with(f"""SELECT store_name, {sql_money_mean('sum(total_price)', 'count(total_price)')} AS avg_check
FROM sales_base GROUP BY store_id, store_name""")

SUPPLIER_TOP5_BY_REVENUE = _with("""SELECT supplier_name, total_revenue FROM (
  SELECT supplier_id, supplier_name, sum(total_price)::DECIMAL(18,2) AS total_revenue
  FROM sales_base WHERE supplier_id IS NOT NULL GROUP BY supplier_id, supplier_name)
ORDER BY total_revenue DESC, supplier_name ASC NULLS LAST, supplier_id LIMIT 5""")

SUPPLIER_AVG_PRODUCT_PRICE = _with(f"""SELECT supplier_name,
       {sql_money_mean('sum(unit_price)', 'count(unit_price)')} AS avg_product_price
FROM sales_base WHERE supplier_id IS NOT NULL GROUP BY supplier_id, supplier_name""")

SUPPLIER_DISTRIBUTION_BY_COUNTRY = _with("""SELECT supplier_country, sum(total_price)::DECIMAL(18,2) AS revenue
FROM sales_base WHERE supplier_id IS NOT NULL GROUP BY supplier_country""")

QUALITY_PRODUCTS_HIGH_LOW_RATING = _with(f"""SELECT * FROM (
  SELECT {PRODUCT}, avg_rating FROM products
  ORDER BY avg_rating DESC NULLS LAST, reviews_count DESC NULLS LAST, {PRODUCT_ASC} LIMIT 1)
UNION
SELECT * FROM (
  SELECT {PRODUCT}, avg_rating FROM products
  ORDER BY avg_rating ASC NULLS FIRST, reviews_count DESC NULLS LAST, {PRODUCT_ASC} LIMIT 1)""")

QUALITY_RATING_SALES_CORRELATION = _with("""SELECT CASE WHEN isnan(r) THEN NULL ELSE r END AS rating_sales_correlation
FROM (SELECT corr(avg_rating, total_quantity_sold::DOUBLE) AS r FROM products)""")

QUALITY_MOST_REVIEWED_PRODUCTS = _with(f"""SELECT {PRODUCT}, reviews_count FROM products
ORDER BY reviews_count DESC, avg_rating DESC NULLS LAST, product_name ASC NULLS LAST""")

CATEGORY_REVENUE_BY_MONTH = _with("""SELECT product_category, year(sale_date)::INT AS sales_year, month(sale_date)::INT AS sales_month,
       sum(total_price)::DECIMAL(18,2) AS revenue
FROM sales_base WHERE product_category IS NOT NULL GROUP BY 1, 2, 3""")

STORE_MONTHLY_GROWTH = f"""WITH {WAREHOUSE_CTES},
store_months AS (
  SELECT store_id, year(sale_date)::INT AS sales_year, month(sale_date)::INT AS sales_month,
         sum(total_price)::DECIMAL(18,2) AS revenue
  FROM fact_sales GROUP BY 1, 2, 3
)
SELECT s.name AS store_name, s.location AS store_location, ci.name AS store_city, m.sales_year, m.sales_month,
       m.revenue, m.prev AS prev_revenue, {sql_growth_pct('m.revenue', 'm.prev')} AS growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY sales_year, sales_month) AS prev FROM store_months) m
LEFT JOIN store s ON m.store_id = s.id
LEFT JOIN city ci ON s.city_id = ci.id"""

SELLER_PERFORMANCE = f"""WITH {WAREHOUSE_CTES}
SELECT f.seller_id, concat_ws(' ', s.first_name, s.last_name) AS seller_full_name,
       coalesce(c.name, 'Unknown') AS seller_country, count(*)::BIGINT AS sales, sum(f.quantity)::BIGINT AS units,
       sum(f.total_price)::DECIMAL(18,2) AS revenue,
       {sql_money_mean('sum(f.total_price)', 'count(f.total_price)')} AS avg_check,
       count(DISTINCT year(f.sale_date) * 100 + month(f.sale_date))::BIGINT AS active_months
FROM fact_sales f
LEFT JOIN seller s ON f.seller_id = s.id
LEFT JOIN country c ON s.country_id = c.id
GROUP BY f.seller_id, s.first_name, s.last_name, c.name"""

SUPPLIER_MONTHLY_REVENUE = _with("""SELECT supplier_name, year(sale_date)::INT AS sales_year, month(sale_date)::INT AS sales_month,
       sum(total_price)::DECIMAL(18,2) AS revenue
FROM sales_base WHERE supplier_id IS NOT NULL GROUP BY supplier_id, supplier_name, 2, 3""")

PRODUCT_PRICE_DRIFT = f"""WITH {warehouse_ctes("(SELECT * FROM sales_wide UNION ALL SELECT * FROM sales_increment)")}
SELECT product_id, count(DISTINCT unit_price)::BIGINT AS distinct_prices,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM fact_sales
WHERE unit_price IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT unit_price) > 1"""

STORE_CATEGORY_MIX = f"""WITH {WAREHOUSE_CTES},
mix AS (
  SELECT f.store_id, coalesce(pc.name, 'Unknown') AS product_category, sum(f.total_price)::DECIMAL(18,2) AS revenue
  FROM fact_sales f
  LEFT JOIN product p ON f.product_id = p.id
  LEFT JOIN product_category pc ON p.category_id = pc.id
  GROUP BY 1, 2
)
SELECT s.name AS store_name, s.location AS store_location, m.product_category, m.revenue,
       {sql_share_pct('m.revenue', 'sum(m.revenue) OVER (PARTITION BY m.store_id)')} AS share_pct
FROM mix m LEFT JOIN store s ON m.store_id = s.id"""

CUSTOMER_RETENTION_BY_COHORT = f"""WITH {WAREHOUSE_CTES},
active AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS m FROM fact_sales),
cohort AS (SELECT customer_id, min(m) AS first FROM active GROUP BY customer_id),
size AS (SELECT first, count(*) AS cohort_size FROM cohort GROUP BY first)
SELECT year(first)::INT AS cohort_year, month(first)::INT AS cohort_month, date_diff('month', first, m)::INT AS months_later,
       cohort_size, count(*) AS customers, {sql_share_pct('count(*)', 'cohort_size')} AS retention_pct
FROM active JOIN cohort USING (customer_id) JOIN size USING (first)
GROUP BY first, m, cohort_size"""

CUSTOMER_RFM_SEGMENTS = f"""WITH {WAREHOUSE_CTES},
customers AS (
  SELECT customer_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM fact_sales))::INT AS recency_days,
         count(*) AS orders, sum(total_price)::DECIMAL(18,2) AS total_spent
  FROM fact_sales GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS orders_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS spent_score
FROM customers"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {WAREHOUSE_CTES},
bought AS (SELECT DISTINCT customer_id, product_id FROM fact_sales),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
rated AS (
  SELECT s.*, shared_customers / (p.n + c.n - shared_customers) AS similarity
  FROM shared s JOIN buyers p ON s.product_id = p.product_id JOIN buyers c ON s.companion_id = c.product_id)
SELECT product_id, companion_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id))::INT AS position,
       shared_customers, similarity
FROM rated QUALIFY position <= 5"""

PRODUCT_ABC_CLASSES = f"""WITH {WAREHOUSE_CTES},
products AS (SELECT product_id, sum(total_price)::DECIMAL(18,2) AS revenue FROM fact_sales GROUP BY product_id),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank,
         sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) - revenue AS before,
         sum(revenue) OVER () AS total
  FROM products)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
