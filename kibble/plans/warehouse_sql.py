"""Independent DuckDB SQL for the warehouse tables, used to test the Spark plans.

Each constant is one query over the input table ``sales_wide`` registered
as a view.  The id digest is spelled out in SQL so that DuckDB reproduces
the ids exactly (``kibble.functions.keys`` documents the encoding).
"""

from __future__ import annotations

from kibble.schema import CUSTOMER_COLUMNS, RAW_COLUMNS, SELLER_COLUMNS, UPSERTED, WAREHOUSE, typed_type

_INT = r"^\s*[+-]?[0-9]+\s*$"
_DEC = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def sql_key(table: str, *parts: str) -> str:
    """SQL for the 60-bit id of a natural key."""
    enc = ", ".join(f"coalesce('s' || strlen({p}) || ':' || {p}, 'n')" for p in parts)
    return f"('0x' || substr(md5(concat_ws('|', '{table}', {enc})), 1, 15))::BIGINT"


def sql_key_if(table: str, *parts: str) -> str:
    present = " AND ".join(f"{p} IS NOT NULL" for p in parts)
    return f"CASE WHEN {present} THEN {sql_key(table, *parts)} END"


def sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_DATE}') AND NOT ends_with({c}, '/0000') "
        f"THEN TRY_CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END"
    )


def sql_typed(c: str) -> str:
    t = typed_type(c)
    stripped = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    if t in ("bigint", "int"):
        return f"CASE WHEN regexp_matches({c}, '{_INT}') THEN TRY_CAST({stripped} AS {t.upper()}) END"
    if t.startswith("decimal"):
        return f"CASE WHEN regexp_matches({c}, '{_DEC}') THEN TRY_CAST({stripped} AS {t.upper()}) END"
    if c in ("store_state", "customer_postal_code", "seller_postal_code"):
        return f"nullif({c}, '')"
    return c


def typed_select(source: str = "sales_wide", extra: str = "") -> str:
    cols = ",\n    ".join(f"{sql_typed(c)} AS {c}" for c in RAW_COLUMNS)
    return f"SELECT {extra}{cols}\n  FROM {source}"


STORE_CITY_ID = (
    f"CASE WHEN store_city IS NOT NULL AND store_country IS NOT NULL "
    f"THEN {sql_key('city', 'store_city', 'store_state', 'store_country')} END"
)


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


PRODUCT_ORDER = _asc(
    ("id", *[c for c in RAW_COLUMNS if c.startswith("product_")], "supplier_name", "supplier_email", "supplier_phone",
     "pet_category", "supplier_contact", "supplier_address", "supplier_city", "supplier_country")
)


def table_selects(t: str = "typed") -> dict[str, str]:
    """One SELECT per warehouse table (the fact without ids) over the typed relation ``t``."""
    out = {
        "country": f"""SELECT {sql_key('country', 'name')} AS id, name FROM (
    SELECT customer_country AS name FROM {t} UNION SELECT seller_country FROM {t}
    UNION SELECT store_country FROM {t} UNION SELECT supplier_country FROM {t}) WHERE name IS NOT NULL""",
        "state": f"""SELECT {sql_key('state', 'name', 'country')} AS id, name, {sql_key('country', 'country')} AS country_id FROM (
    SELECT DISTINCT store_state AS name, store_country AS country FROM {t}
    WHERE store_state IS NOT NULL AND store_country IS NOT NULL)""",
        "city": f"""SELECT {sql_key('city', 'name', 'state', 'country')} AS id, name,
         {sql_key_if('state', 'state', 'country')} AS state_id, {sql_key('country', 'country')} AS country_id FROM (
    SELECT store_city AS name, store_state AS state, store_country AS country FROM {t}
      WHERE store_city IS NOT NULL AND store_country IS NOT NULL
    UNION
    SELECT supplier_city, NULL, supplier_country FROM {t}
      WHERE supplier_city IS NOT NULL AND supplier_country IS NOT NULL)""",
    }
    for table in ("product_category", "product_brand", "product_material", "product_color", "product_size", "pet_category"):
        out[table] = (
            f"SELECT {sql_key(table, 'name')} AS id, name FROM "
            f"(SELECT DISTINCT {table} AS name FROM {t} WHERE {table} IS NOT NULL)"
        )
    out["supplier"] = f"""SELECT {sql_key('supplier', 'supplier_name', 'supplier_email', 'supplier_phone')} AS id,
         supplier_name AS name, supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone,
         supplier_address AS address,
         CASE WHEN supplier_city IS NOT NULL AND supplier_country IS NOT NULL
              THEN {sql_key('city', 'supplier_city', 'NULL', 'supplier_country')} END AS city_id
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_email, supplier_phone
          ORDER BY {_asc(('supplier_contact', 'supplier_address', 'supplier_city', 'supplier_country'))}) AS rn
        FROM {t} WHERE supplier_name IS NOT NULL) WHERE rn = 1"""
    out["product"] = f"""SELECT sale_product_id AS id, product_name AS name,
         {sql_key_if('pet_category', 'pet_category')} AS pet_category_id,
         {sql_key_if('product_category', 'product_category')} AS category_id,
         {sql_key_if('product_brand', 'product_brand')} AS brand_id,
         {sql_key_if('product_material', 'product_material')} AS material_id,
         {sql_key_if('product_color', 'product_color')} AS color_id,
         {sql_key_if('product_size', 'product_size')} AS size_id,
         CASE WHEN supplier_name IS NOT NULL THEN {sql_key('supplier', 'supplier_name', 'supplier_email', 'supplier_phone')} END AS supplier_id,
         product_quantity AS quantity, product_weight AS weight, product_rating AS rating, product_reviews AS reviews,
         {sql_date('product_release_date')} AS release_date, {sql_date('product_expiry_date')} AS expiry_date,
         product_description AS description
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY {PRODUCT_ORDER}) AS rn
        FROM {t} WHERE sale_product_id IS NOT NULL) WHERE rn = 1"""
    out["pet_breed"] = f"""SELECT {sql_key('pet_breed', 'type_name', 'breed_name')} AS id, type_name, breed_name FROM (
    SELECT DISTINCT customer_pet_type AS type_name, customer_pet_breed AS breed_name FROM {t}
    WHERE customer_pet_type IS NOT NULL AND customer_pet_breed IS NOT NULL)"""
    out["pet"] = f"""SELECT {sql_key('pet', 'n', 't', 'b')} AS id, n AS name, {sql_key('pet_breed', 't', 'b')} AS pet_breed_id FROM (
    SELECT DISTINCT customer_pet_name AS n, customer_pet_type AS t, customer_pet_breed AS b FROM {t}
    WHERE customer_pet_name IS NOT NULL AND customer_pet_type IS NOT NULL AND customer_pet_breed IS NOT NULL)"""
    out["customer"] = f"""SELECT sale_customer_id AS id, customer_first_name AS first_name, customer_last_name AS last_name,
         customer_age AS age, customer_email AS email, customer_postal_code AS postal_code,
         {sql_key_if('country', 'customer_country')} AS country_id,
         {sql_key_if('pet', 'customer_pet_name', 'customer_pet_type', 'customer_pet_breed')} AS pet_id
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY {_asc(('id', *CUSTOMER_COLUMNS))}) AS rn
        FROM {t} WHERE sale_customer_id IS NOT NULL) WHERE rn = 1"""
    out["seller"] = f"""SELECT sale_seller_id AS id, seller_first_name AS first_name, seller_last_name AS last_name,
         seller_email AS email, seller_postal_code AS postal_code,
         {sql_key_if('country', 'seller_country')} AS country_id
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY {_asc(('id', *SELLER_COLUMNS))}) AS rn
        FROM {t} WHERE sale_seller_id IS NOT NULL) WHERE rn = 1"""
    out["store"] = f"""SELECT {sql_key('store', 'store_name', 'store_location', 'CAST(city_id AS VARCHAR)')} AS id,
         store_name AS name, store_location AS location, store_phone AS phone, store_email AS email, city_id,
         {sql_key_if('state', 'store_state', 'store_country')} AS state_id,
         {sql_key_if('country', 'store_country')} AS country_id
  FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_location, city_id
          ORDER BY {_asc(('store_phone', 'store_email', 'store_state', 'store_country'))}) AS rn
        FROM (SELECT *, {STORE_CITY_ID} AS city_id FROM {t} WHERE store_name IS NOT NULL)) WHERE rn = 1"""
    out["fact_sales"] = f"""SELECT {sql_date('sale_date')} AS sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
         sale_product_id AS product_id,
         {sql_key('store', 'store_name', 'store_location', 'CAST(' + STORE_CITY_ID + ' AS VARCHAR)')} AS store_id,
         sale_quantity AS quantity, sale_total_price AS total_price, product_price AS unit_price
  FROM {t}
  WHERE {sql_date('sale_date')} IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
    AND sale_product_id IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
    AND store_name IS NOT NULL AND store_city IS NOT NULL AND store_country IS NOT NULL"""
    return out


def warehouse_ctes(source: str = "sales_wide") -> str:
    """CTEs ``typed``, the 16 dimensions and ``fact_sales`` (without ids) over ``source``."""
    parts = [f"typed AS (\n  {typed_select(source)}\n)"]
    parts += [f"{name} AS (\n  {sql}\n)" for name, sql in table_selects("typed").items()]
    return ",\n".join(parts)


WAREHOUSE_CTES = warehouse_ctes()


def _dim(name: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\nSELECT * FROM {name}"


STAGE_SALES_TYPED = typed_select()
DIM_COUNTRY = _dim("country")
DIM_STATE = _dim("state")
DIM_CITY = _dim("city")
DIM_PRODUCT_CATEGORY = _dim("product_category")
DIM_PRODUCT_BRAND = _dim("product_brand")
DIM_PRODUCT_MATERIAL = _dim("product_material")
DIM_PRODUCT_COLOR = _dim("product_color")
DIM_PRODUCT_SIZE = _dim("product_size")
DIM_PET_CATEGORY = _dim("pet_category")
DIM_SUPPLIER = _dim("supplier")
DIM_PRODUCT = _dim("product")
DIM_PET_BREED = _dim("pet_breed")
DIM_PET = _dim("pet")
DIM_CUSTOMER = _dim("customer")
DIM_SELLER = _dim("seller")
DIM_STORE = _dim("store")


INSERT_ONLY = ("country", "state", "city", "product_category", "product_brand", "product_material",
               "product_color", "product_size", "pet_category", "supplier", "pet_breed", "pet", "store")


def _two_batches() -> str:
    return f"""wt AS (
  {typed_select("sales_wide")}
), bt AS (
  {typed_select("sales_increment")}
)"""


def _upsert(table: str) -> str:
    old = table_selects("wt")[table]
    new = table_selects("bt")[table]
    return f"""WITH {_two_batches()}, old AS ({old}), new AS ({new})
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE id NOT IN (SELECT id FROM new)"""


UPSERT_CUSTOMER = _upsert("customer")
UPSERT_PRODUCT = _upsert("product")
UPSERT_SELLER = _upsert("seller")

INCREMENT_DIMENSION_ADDITIONS = f"""WITH {_two_batches()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS added_rows FROM ({table_selects('bt')[n]}) b "
    f"WHERE b.id NOT IN (SELECT id FROM ({table_selects('wt')[n]}) w)"
    for n in INSERT_ONLY
)

RELOAD_SAME_BATCH = f"""WITH {WAREHOUSE_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS rows_before, "
    f"{'2 * ' if n == 'fact_sales' else ''}count(*)::BIGINT AS rows_after FROM {n}"
    for n in ("country", "state", "city", "product_category", "product_brand", "product_material", "product_color",
              "product_size", "pet_category", "supplier", "product", "pet_breed", "pet", "customer", "seller", "store",
              "fact_sales")
)


def _details(table: str, typed: str) -> str:
    """Rows of a table as (id, column_name, value), references as the texts they stand for."""
    dims = table_selects(typed)
    columns, joins = ["r.id"], ""
    for column in (c.split()[0] for c in WAREHOUSE[table].ddl.split(", ")):
        if column == "pet_id":
            columns += ["p.name AS pet_name", "b.type_name AS pet_type", "b.breed_name AS pet_breed"]
            joins += f" LEFT JOIN ({dims['pet']}) p ON r.pet_id = p.id LEFT JOIN ({dims['pet_breed']}) b ON p.pet_breed_id = b.id"
        elif column == "supplier_id":
            columns += [f"s.{c} AS supplier_{c}" for c in ("name", "email", "phone")]
            joins += f" LEFT JOIN ({dims['supplier']}) s ON r.supplier_id = s.id"
        elif column.endswith("_id"):
            name = column.removesuffix("_id")
            columns.append(f"{name}.name AS {name}")
            dim = name if name in dims else f"product_{name}"
            joins += f" LEFT JOIN ({dims[dim]}) {name} ON r.{column} = {name}.id"
        elif column != "id":
            columns.append(f"r.{column}::VARCHAR AS {column}")
    names = ", ".join(c.split()[-1] for c in columns[1:])
    return f"""SELECT id, column_name, value FROM (SELECT {", ".join(columns)} FROM ({dims[table]}) r{joins})
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({names}))"""


MERGE_CHANGE_LOG = f"""WITH {_two_batches()}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, id, column_name, o.value AS old_value, b.value AS new_value
FROM ({_details(n, 'wt')}) o JOIN ({_details(n, 'bt')}) b USING (id, column_name)
WHERE o.value IS DISTINCT FROM b.value"""
    for n in UPSERTED
)
