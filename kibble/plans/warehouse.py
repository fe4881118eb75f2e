"""Normalise wide sale rows into a snowflake of 16 dimensions and one fact.

Every builder takes ``src``, the typed staging rows (see
``kibble.sources.staging.stage_typed``), and returns its table lazily.

Dimension ids are digests of natural keys (``kibble.functions.keys``), so
any row can compute the id of the country, city, store or supplier it names
from its own text.  That removes every lookup join from the load: each
dimension is one distinct or first-row aggregation over the source, and the
fact is a filtered projection of it.  The references still resolve, because
each parent table holds exactly the keys its children can name; the
foreign-key checks prove it on every build.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.keys import key_sql, natural_key_id, natural_key_id_if
from kibble.functions.sqltext import ident
from kibble.functions.parse import parse_us_date
from kibble.operators.relational import ascending_nulls_last, first_row_per_key, union_columns
from kibble.schema import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SELLER_COLUMNS, TABLE_NAMES, WAREHOUSE

COUNTRY_SOURCES = ("customer_country", "seller_country", "store_country", "supplier_country")
# Product attributes that are themselves lookup tables: table -> source column.
PRODUCT_LOOKUPS = {
    "product_category": "product_category",
    "product_brand": "product_brand",
    "product_material": "product_material",
    "product_color": "product_color",
    "product_size": "product_size",
    "pet_category": "pet_category",
}
ROW_ID = "_row_id"
# Optional ordering that a caller may attach to ``src``: the arrival rank of
# the file a row came from, for merging several files as one batch.
FILE_RANK = "_file_rank"
# Optional number of the batch that a row of ``src`` belongs to.  Every table
# then has the rows that each batch alone would give it, with their batch.
BATCH = "batch_id"


def per_batch(df: DataFrame) -> list[str]:
    """The column that tells the rows of several batches apart, if there is one."""
    return [BATCH] if BATCH in df.columns else []


# ---- ids of parents, computed from a row's own text -------------------------
# Each helper takes column names (``None`` for a part that is always NULL).

def country_id(country: str) -> Column:
    return natural_key_id_if("country", country)


def state_id(state: str, country: str) -> Column:
    return natural_key_id_if("state", state, country)


def city_id(city: str, state: str | None, country: str) -> Column:
    """Id of the city (name, optional state, country); NULL without name or country."""
    return F.expr(
        f"CASE WHEN {ident(city)} IS NOT NULL AND {ident(country)} IS NOT NULL "
        f"THEN {key_sql('city', city, state, country)} END"
    )


def supplier_id(name: str, email: str, phone: str) -> Column:
    """Id of the supplier (name, email, phone), NULL parts equal; NULL without a name."""
    return F.expr(f"CASE WHEN {ident(name)} IS NOT NULL THEN {key_sql('supplier', name, email, phone)} END")


def store_id(name: str, location: str, city: str) -> Column:
    """Id of the store (name, location, city id), NULL parts equal; NULL without a name."""
    return F.expr(f"CASE WHEN {ident(name)} IS NOT NULL THEN {key_sql('store', name, location, city)} END")


def pet_breed_id(pet_type: str, breed: str) -> Column:
    return natural_key_id_if("pet_breed", pet_type, breed)


def pet_id(name: str, pet_type: str, breed: str) -> Column:
    return natural_key_id_if("pet", name, pet_type, breed)


def store_city_id() -> Column:
    return city_id("store_city", "store_state", "store_country")


# ---- dimensions ---------------------------------------------------------------

def dim_country(src: DataFrame) -> DataFrame:
    """Every distinct country text named by a customer, seller, store or supplier."""
    names = union_columns(src, COUNTRY_SOURCES, "name", per_batch(src))
    return names.select(*per_batch(src), natural_key_id("country", "name").alias("id"), "name")


def dim_state(src: DataFrame) -> DataFrame:
    """Distinct (store_state, store_country), both present."""
    pairs = src.select(*per_batch(src), F.col("store_state").alias("name"), F.col("store_country").alias("country")).dropna().distinct()
    return pairs.select(
        *per_batch(src),
        state_id("name", "country").alias("id"),
        "name",
        country_id("country").alias("country_id"),
    )


def dim_city(src: DataFrame) -> DataFrame:
    """Store cities with their optional state, and supplier cities without one.

    A stateless store city and a supplier city of the same name and country
    are one row; one name in two states is two rows.
    """
    stores = src.select(
        *per_batch(src),
        F.col("store_city").alias("name"), F.col("store_state").alias("state"), F.col("store_country").alias("country")
    ).where(F.col("name").isNotNull() & F.col("country").isNotNull())
    suppliers = src.select(
        *per_batch(src),
        F.col("supplier_city").alias("name"), F.lit(None).cast("string").alias("state"), F.col("supplier_country").alias("country")
    ).where(F.col("name").isNotNull() & F.col("country").isNotNull())
    cities = stores.unionByName(suppliers).distinct()
    return cities.select(
        *per_batch(src),
        city_id("name", "state", "country").alias("id"),
        "name",
        state_id("state", "country").alias("state_id"),
        country_id("country").alias("country_id"),
    )


def dim_lookup(src: DataFrame, table: str, column: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one product attribute, each with an id."""
    column = column or PRODUCT_LOOKUPS[table]
    names = src.select(*per_batch(src), F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.select(*per_batch(src), natural_key_id(table, "name").alias("id"), "name")


def dim_product_category(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "product_category")


def dim_product_brand(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "product_brand")


def dim_product_material(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "product_material")


def dim_product_color(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "product_color")


def dim_product_size(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "product_size")


def dim_pet_category(src: DataFrame) -> DataFrame:
    return dim_lookup(src, "pet_category")


def _rank_first(src: DataFrame, newest_file_first: bool) -> list[Column]:
    """Leading sort key when ``src`` spans several ranked files."""
    if FILE_RANK not in src.columns:
        return []
    rank = F.col(FILE_RANK)
    return [rank.desc() if newest_file_first else rank.asc()]


SUPPLIER_SURVIVOR_ORDER = ("supplier_contact", "supplier_address", "supplier_city", "supplier_country")


def dim_supplier(src: DataFrame) -> DataFrame:
    """One supplier per (name, email, phone), NULL parts equal.

    When rows of one key disagree elsewhere, the smallest by contact,
    address, city and country (NULLs last) is kept.  Its city is the
    stateless city of that name in its country.
    """
    rows = src.where(F.col("supplier_name").isNotNull())
    order = _rank_first(src, newest_file_first=False) + ascending_nulls_last(SUPPLIER_SURVIVOR_ORDER)
    first = first_row_per_key(rows, (*per_batch(src), "supplier_name", "supplier_email", "supplier_phone"), order)
    return first.select(
        *per_batch(src),
        supplier_id("supplier_name", "supplier_email", "supplier_phone").alias("id"),
        F.col("supplier_name").alias("name"),
        F.col("supplier_contact").alias("contact"),
        F.col("supplier_email").alias("email"),
        F.col("supplier_phone").alias("phone"),
        F.col("supplier_address").alias("address"),
        city_id("supplier_city", None, "supplier_country").alias("city_id"),
    )


def first_row_order(src: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The first-row rule: lowest typed row id (NULLs last), then the entity's
    columns in export order, ascending, NULLs last, text by UTF-8 bytes."""
    return _rank_first(src, newest_file_first=True) + ascending_nulls_last(("id", *columns))


# Product attributes in export order that decide ties, then the columns that
# only make the choice total.
PRODUCT_TIE_COLUMNS = (*PRODUCT_COLUMNS, "supplier_name", "supplier_email", "supplier_phone")
PRODUCT_EXTRA_TIES = ("pet_category", "supplier_contact", "supplier_address", "supplier_city", "supplier_country")


def dim_product(src: DataFrame) -> DataFrame:
    """One row per typed product id, from its first sale row."""
    rows = src.where(F.col("sale_product_id").isNotNull())
    first = first_row_per_key(rows, (*per_batch(src), "sale_product_id"), first_row_order(src, (*PRODUCT_TIE_COLUMNS, *PRODUCT_EXTRA_TIES)))
    return first.select(
        *per_batch(src),
        F.col("sale_product_id").alias("id"),
        F.col("product_name").alias("name"),
        natural_key_id_if("pet_category", "pet_category").alias("pet_category_id"),
        natural_key_id_if("product_category", "product_category").alias("category_id"),
        natural_key_id_if("product_brand", "product_brand").alias("brand_id"),
        natural_key_id_if("product_material", "product_material").alias("material_id"),
        natural_key_id_if("product_color", "product_color").alias("color_id"),
        natural_key_id_if("product_size", "product_size").alias("size_id"),
        supplier_id("supplier_name", "supplier_email", "supplier_phone").alias("supplier_id"),
        F.col("product_quantity").alias("quantity"),
        F.col("product_weight").alias("weight"),
        F.col("product_rating").alias("rating"),
        F.col("product_reviews").alias("reviews"),
        parse_us_date("product_release_date").alias("release_date"),
        parse_us_date("product_expiry_date").alias("expiry_date"),
        F.col("product_description").alias("description"),
    )


def dim_pet_breed(src: DataFrame) -> DataFrame:
    """Distinct (pet type, breed), both present."""
    pairs = src.select(*per_batch(src), F.col("customer_pet_type").alias("type_name"), F.col("customer_pet_breed").alias("breed_name")).dropna().distinct()
    return pairs.select(*per_batch(src), pet_breed_id("type_name", "breed_name").alias("id"), "type_name", "breed_name")


def dim_pet(src: DataFrame) -> DataFrame:
    """Distinct pets by (name, type, breed), all present; namesakes of one breed share a row."""
    pets = src.select(*per_batch(src), "customer_pet_name", "customer_pet_type", "customer_pet_breed").dropna().distinct()
    return pets.select(
        *per_batch(src),
        pet_id("customer_pet_name", "customer_pet_type", "customer_pet_breed").alias("id"),
        F.col("customer_pet_name").alias("name"),
        pet_breed_id("customer_pet_type", "customer_pet_breed").alias("pet_breed_id"),
    )


CUSTOMER_EXTRA_TIES: tuple[str, ...] = ()


def dim_customer(src: DataFrame) -> DataFrame:
    """One row per typed customer id, from its first sale row."""
    rows = src.where(F.col("sale_customer_id").isNotNull())
    first = first_row_per_key(rows, (*per_batch(src), "sale_customer_id"), first_row_order(src, CUSTOMER_COLUMNS))
    return first.select(
        *per_batch(src),
        F.col("sale_customer_id").alias("id"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_age").alias("age"),
        F.col("customer_email").alias("email"),
        F.col("customer_postal_code").alias("postal_code"),
        country_id("customer_country").alias("country_id"),
        pet_id("customer_pet_name", "customer_pet_type", "customer_pet_breed").alias("pet_id"),
    )


def dim_seller(src: DataFrame) -> DataFrame:
    """One row per typed seller id, from its first sale row."""
    rows = src.where(F.col("sale_seller_id").isNotNull())
    first = first_row_per_key(rows, (*per_batch(src), "sale_seller_id"), first_row_order(src, SELLER_COLUMNS))
    return first.select(
        *per_batch(src),
        F.col("sale_seller_id").alias("id"),
        F.col("seller_first_name").alias("first_name"),
        F.col("seller_last_name").alias("last_name"),
        F.col("seller_email").alias("email"),
        F.col("seller_postal_code").alias("postal_code"),
        country_id("seller_country").alias("country_id"),
    )


STORE_SURVIVOR_ORDER = ("store_phone", "store_email", "store_state", "store_country")


def dim_store(src: DataFrame) -> DataFrame:
    """One store per (name, location, city id), NULL parts equal.

    When rows of one key disagree elsewhere, the smallest by phone, e-mail,
    state and country (NULLs last) is kept, and its state and country ids
    come from that row.
    """
    rows = src.where(F.col("store_name").isNotNull()).withColumn("_city_id", store_city_id())
    order = _rank_first(src, newest_file_first=False) + ascending_nulls_last(STORE_SURVIVOR_ORDER)
    first = first_row_per_key(rows, (*per_batch(src), "store_name", "store_location", "_city_id"), order)
    return first.select(
        *per_batch(src),
        store_id("store_name", "store_location", "_city_id").alias("id"),
        F.col("store_name").alias("name"),
        F.col("store_location").alias("location"),
        F.col("store_phone").alias("phone"),
        F.col("store_email").alias("email"),
        F.col("_city_id").alias("city_id"),
        state_id("store_state", "store_country").alias("state_id"),
        country_id("store_country").alias("country_id"),
    )


# ---- fact -------------------------------------------------------------------------

def qualifies_for_fact() -> Column:
    """A typed row becomes a fact when its date is valid, the three sale ids,
    quantity and total are present and its store resolves (name, city and
    country present; location and state may be NULL)."""
    return (
        parse_us_date("sale_date").isNotNull()
        & F.col("sale_customer_id").isNotNull()
        & F.col("sale_seller_id").isNotNull()
        & F.col("sale_product_id").isNotNull()
        & F.col("sale_quantity").isNotNull()
        & F.col("sale_total_price").isNotNull()
        & F.col("store_name").isNotNull()
        & F.col("store_city").isNotNull()
        & F.col("store_country").isNotNull()
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Tag each row with a unique 64-bit id.

    Call it directly on a scan: the id then depends only on the input files
    and their split, so a recomputed partition gets the same ids.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def fact_sales(src: DataFrame, id_offset: Column | int = 0) -> DataFrame:
    """One fact per qualifying typed row; repeated rows give repeated facts.

    Quantity and money are copied, never recomputed; ``unit_price`` is the
    row's product price and may be NULL.  ``id`` is the row id plus
    ``id_offset``, which lets a later batch append ids above existing ones.
    """
    src = with_row_ids(src)
    rows = src.where(qualifies_for_fact()).withColumn("_city_id", store_city_id())
    return rows.select(
        *per_batch(src),
        (F.col(ROW_ID) + id_offset).cast("bigint").alias("id"),
        parse_us_date("sale_date").alias("sale_date"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        store_id("store_name", "store_location", "_city_id").alias("store_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        F.col("product_price").alias("unit_price"),
    )


def number_by_content(facts: DataFrame, buckets: int = 4096) -> DataFrame:
    """``facts`` with ids from 0 that depend on the rows alone, not on their order or the input's splits.

    Rows are spread over buckets by a hash of their content and numbered
    within each; a bucket starts where those before it end.  Equal rows are
    interchangeable, so it doesn't matter which of them gets which id.  Each
    batch is numbered from 0.
    """
    batch = per_batch(facts)
    content = [c for c in facts.columns if c not in ("id", BATCH)]
    rows = facts.select(*batch, *content, F.xxhash64(*content).alias("_hash")).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    ends = rows.groupBy(*batch, "_bucket").count().withColumn("_end", F.sum("count").over(Window.partitionBy(*batch).orderBy("_bucket")))
    nth = F.row_number().over(Window.partitionBy(*batch, "_bucket").orderBy("_hash", *content))
    numbered = rows.withColumn("_nth", nth).join(ends, [*batch, "_bucket"])
    return numbered.withColumn("id", F.col("_end") - F.col("count") + F.col("_nth") - 1).select(*facts.columns)


BUILDERS = {
    "country": dim_country,
    "state": dim_state,
    "city": dim_city,
    "product_category": dim_product_category,
    "product_brand": dim_product_brand,
    "product_material": dim_product_material,
    "product_color": dim_product_color,
    "product_size": dim_product_size,
    "pet_category": dim_pet_category,
    "supplier": dim_supplier,
    "product": dim_product,
    "pet_breed": dim_pet_breed,
    "pet": dim_pet,
    "customer": dim_customer,
    "seller": dim_seller,
    "store": dim_store,
    "fact_sales": fact_sales,
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order the columns of ``df`` as the warehouse declares them."""
    spec = WAREHOUSE[table]
    if [(c, t.replace(" ", "")) for c, t in df.dtypes] == [(c, t.replace(" ", "")) for c, t in spec.columns]:
        return df
    return df.select(*per_batch(df), *[F.col(c).cast(t).alias(c) for c, t in spec.columns])


class WarehouseTables(Mapping):
    """The 17 warehouse tables over typed rows, each planned on first use.

    A report that reads three tables plans only those three; iteration
    follows load order.
    """

    def __init__(self, src: DataFrame):
        self._src = src
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in BUILDERS:
                raise KeyError(name)
            self._tables[name] = conform(BUILDERS[name](self._src), name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def build_warehouse(src: DataFrame) -> WarehouseTables:
    """All 17 warehouse tables from typed rows, lazily, in load order."""
    return WarehouseTables(src)
