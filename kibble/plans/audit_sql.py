"""Independent DuckDB SQL for the raw audits and the warehouse checks, used
to test the Spark plans.  Each constant is one query over ``sales_wide``."""

from __future__ import annotations

from kibble.plans.warehouse_sql import WAREHOUSE_CTES, sql_date, sql_typed
from kibble.schema import DATE_COLUMNS, RAW_COLUMNS, WAREHOUSE, typed_type

_RAW = ", ".join(RAW_COLUMNS)

REJECTED_SALES_ROWS = f"""SELECT {_RAW}, reason FROM (
  SELECT *, CASE
    WHEN {sql_date('sale_date')} IS NULL THEN 'bad_date'
    WHEN {sql_typed('sale_customer_id')} IS NULL THEN 'no_customer'
    WHEN {sql_typed('sale_seller_id')} IS NULL THEN 'no_seller'
    WHEN {sql_typed('sale_product_id')} IS NULL THEN 'no_product'
    WHEN {sql_typed('sale_quantity')} IS NULL THEN 'bad_quantity'
    WHEN {sql_typed('sale_total_price')} IS NULL THEN 'bad_total'
    WHEN store_name IS NULL OR store_city IS NULL OR store_country IS NULL THEN 'no_store'
  END AS reason
  FROM sales_wide) WHERE reason IS NOT NULL"""


def _invalid(c: str) -> str:
    if c in DATE_COLUMNS:
        return f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {sql_date(c)} IS NULL)"
    if typed_type(c) == "string":
        return "0"
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {sql_typed(c)} IS NULL)"


RAW_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {c} = '')::BIGINT AS blank_count, ({_invalid(c)})::BIGINT AS invalid_count, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count FROM sales_wide"
    for c in RAW_COLUMNS
)

DUPLICATE_RAW_ROWS = f"""SELECT {_RAW}, count(*)::BIGINT AS copies FROM sales_wide
GROUP BY {_RAW} HAVING count(*) > 1"""

_ENTITIES = {
    "customer": ("sale_customer_id", [c for c in RAW_COLUMNS if c.startswith("customer_")]),
    "seller": ("sale_seller_id", [c for c in RAW_COLUMNS if c.startswith("seller_")]),
    "product": ("sale_product_id", [c for c in RAW_COLUMNS if c.startswith("product_")] + ["pet_category"]
                + [c for c in RAW_COLUMNS if c.startswith("supplier_")]),
}

CONFLICTING_ENTITY_ATTRIBUTES = "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, entity_id, '{c}' AS column_name, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS value_count "
    f"FROM (SELECT {sql_typed(id_col)} AS entity_id, {c} FROM sales_wide) WHERE entity_id IS NOT NULL "
    f"GROUP BY entity_id HAVING count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1"
    for entity, (id_col, cols) in _ENTITIES.items()
    for c in cols
)

# Fact ids are scan positions, which SQL cannot reproduce; the checks below
# number facts with row_number instead, which is equally unique.
_CHECK_CTES = WAREHOUSE_CTES.replace(
    "fact_sales AS (\n  SELECT ", "fact_sales AS (\n  SELECT row_number() OVER () AS id, ", 1
)

WAREHOUSE_NULL_VIOLATIONS = f"WITH {_CHECK_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {t}"
    for t, spec in WAREHOUSE.items()
    for c in spec.required
)


def _key_value(cols) -> str:
    return "to_json([" + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + "])"


WAREHOUSE_DUPLICATE_KEYS = f"WITH {_CHECK_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_name, {_key_value(key)} AS key_value, "
    f"count(*)::BIGINT AS occurrences FROM {t} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for t, spec in WAREHOUSE.items()
    for key in ([("id",)] + ([spec.natural_key] if spec.natural_key else []))
)

WAREHOUSE_ORPHAN_KEYS = f"WITH {_CHECK_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{fk}' AS column_name, c.{fk} AS missing_id, count(*)::BIGINT AS occurrences "
    f"FROM {t} c WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT id FROM {parent}) GROUP BY c.{fk}"
    for t, spec in WAREHOUSE.items()
    for fk, parent in spec.foreign_keys.items()
)

LOOKUP_NAME_VARIANTS = """WITH texts AS (
  SELECT unnest(['product_category', 'product_brand', 'product_material', 'product_color', 'product_size', 'pet_category',
                 'country', 'country', 'country', 'country']) AS table_name,
         unnest([product_category, product_brand, product_material, product_color, product_size, pet_category,
                 customer_country, seller_country, store_country, supplier_country]) AS spelling
  FROM sales_wide
),
counted AS (
  SELECT table_name, spelling, lower(trim(spelling, ' ' || chr(9) || chr(10) || chr(13))) AS name, count(*) AS occurrences
  FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT table_name, name, count(*) AS spellings, first(spelling ORDER BY occurrences DESC, spelling) AS preferred
  FROM counted GROUP BY ALL
)
SELECT table_name, spelling, occurrences, preferred
FROM counted JOIN best USING (table_name, name) WHERE spellings > 1"""
