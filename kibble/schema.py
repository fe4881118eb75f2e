"""Schemas of the raw export, the warehouse and the reports, declared as data.

Keys, required columns and foreign keys live here so that builders, checks
and writers all read the same declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType

# The 50 columns of a sale export, in the order the shops write them.
RAW_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Typed staging: which raw text columns become numbers.
LONG_COLUMNS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")
INT_COLUMNS = ("customer_age", "product_quantity", "sale_quantity", "product_reviews")
DECIMAL_COLUMNS = {
    "product_price": "decimal(14,2)",
    "sale_total_price": "decimal(14,2)",
    "product_weight": "decimal(12,3)",
    "product_rating": "decimal(4,2)",
}
# Columns where the exporters write '' for "none".
BLANK_AS_NULL = ("store_state", "customer_postal_code", "seller_postal_code")
# Dates stay text in staging and are parsed where they are stored.
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")


def typed_type(column: str) -> str:
    """Spark SQL type of a raw column after typing."""
    if column in LONG_COLUMNS:
        return "bigint"
    if column in INT_COLUMNS:
        return "int"
    return DECIMAL_COLUMNS.get(column, "string")


# Columns that describe each entity inline on every sale row.
CUSTOMER_COLUMNS = tuple(c for c in RAW_COLUMNS if c.startswith("customer_"))
SELLER_COLUMNS = tuple(c for c in RAW_COLUMNS if c.startswith("seller_"))
PRODUCT_COLUMNS = tuple(c for c in RAW_COLUMNS if c.startswith("product_"))
SUPPLIER_COLUMNS = tuple(c for c in RAW_COLUMNS if c.startswith("supplier_"))
STORE_COLUMNS = tuple(c for c in RAW_COLUMNS if c.startswith("store_"))


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns, keys and constraints."""

    name: str
    columns: tuple[tuple[str, str], ...]
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ("id",)
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


def _lookup(name: str) -> TableSpec:
    return TableSpec(name, (("id", "bigint"), ("name", "string")), ("name",), ("id", "name"))


# Warehouse tables in load order: every parent precedes its children.
WAREHOUSE: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec("country", (("id", "bigint"), ("name", "string")), ("name",), ("id", "name")),
        TableSpec(
            "state",
            (("id", "bigint"), ("name", "string"), ("country_id", "bigint")),
            ("name", "country_id"),
            ("id", "name", "country_id"),
            {"country_id": "country"},
        ),
        TableSpec(
            "city",
            (("id", "bigint"), ("name", "string"), ("state_id", "bigint"), ("country_id", "bigint")),
            ("name", "state_id", "country_id"),
            ("id", "name", "country_id"),
            {"state_id": "state", "country_id": "country"},
        ),
        _lookup("product_category"),
        _lookup("product_brand"),
        _lookup("product_material"),
        _lookup("product_color"),
        _lookup("product_size"),
        _lookup("pet_category"),
        TableSpec(
            "supplier",
            (
                ("id", "bigint"),
                ("name", "string"),
                ("contact", "string"),
                ("email", "string"),
                ("phone", "string"),
                ("address", "string"),
                ("city_id", "bigint"),
            ),
            ("name", "email", "phone"),
            ("id", "name"),
            {"city_id": "city"},
        ),
        TableSpec(
            "product",
            (
                ("id", "bigint"),
                ("name", "string"),
                ("pet_category_id", "bigint"),
                ("category_id", "bigint"),
                ("brand_id", "bigint"),
                ("material_id", "bigint"),
                ("color_id", "bigint"),
                ("size_id", "bigint"),
                ("supplier_id", "bigint"),
                ("quantity", "int"),
                ("weight", "decimal(12,3)"),
                ("rating", "decimal(4,2)"),
                ("reviews", "int"),
                ("release_date", "date"),
                ("expiry_date", "date"),
                ("description", "string"),
            ),
            (),
            ("id", "name"),
            {
                "category_id": "product_category",
                "brand_id": "product_brand",
                "material_id": "product_material",
                "color_id": "product_color",
                "size_id": "product_size",
                "pet_category_id": "pet_category",
                "supplier_id": "supplier",
            },
        ),
        TableSpec(
            "pet_breed",
            (("id", "bigint"), ("type_name", "string"), ("breed_name", "string")),
            ("type_name", "breed_name"),
            ("id", "type_name", "breed_name"),
        ),
        TableSpec(
            "pet",
            (("id", "bigint"), ("name", "string"), ("pet_breed_id", "bigint")),
            ("name", "pet_breed_id"),
            ("id",),
            {"pet_breed_id": "pet_breed"},
        ),
        TableSpec(
            "customer",
            (
                ("id", "bigint"),
                ("first_name", "string"),
                ("last_name", "string"),
                ("age", "int"),
                ("email", "string"),
                ("postal_code", "string"),
                ("country_id", "bigint"),
                ("pet_id", "bigint"),
            ),
            (),
            ("id",),
            {"country_id": "country", "pet_id": "pet"},
        ),
        TableSpec(
            "seller",
            (
                ("id", "bigint"),
                ("first_name", "string"),
                ("last_name", "string"),
                ("email", "string"),
                ("postal_code", "string"),
                ("country_id", "bigint"),
            ),
            (),
            ("id",),
            {"country_id": "country"},
        ),
        TableSpec(
            "store",
            (
                ("id", "bigint"),
                ("name", "string"),
                ("location", "string"),
                ("phone", "string"),
                ("email", "string"),
                ("city_id", "bigint"),
                ("state_id", "bigint"),
                ("country_id", "bigint"),
            ),
            ("name", "location", "city_id"),
            ("id",),
            {"city_id": "city", "state_id": "state", "country_id": "country"},
        ),
        TableSpec(
            "fact_sales",
            (
                ("id", "bigint"),
                ("sale_date", "date"),
                ("customer_id", "bigint"),
                ("seller_id", "bigint"),
                ("product_id", "bigint"),
                ("store_id", "bigint"),
                ("quantity", "int"),
                ("total_price", "decimal(14,2)"),
                ("unit_price", "decimal(14,2)"),
            ),
            (),
            ("id", "sale_date", "customer_id", "seller_id", "product_id", "store_id", "quantity", "total_price"),
            {"customer_id": "customer", "seller_id": "seller", "product_id": "product", "store_id": "store"},
        ),
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(WAREHOUSE)

# Dimensions whose rows are only ever added, never overwritten, by a later batch.
INSERT_ONLY = tuple(n for n in TABLE_NAMES if n not in ("product", "customer", "seller", "fact_sales"))
# Dimensions keyed by the source's own ids, overwritten by a later batch.
UPSERTED = ("product", "customer", "seller")
