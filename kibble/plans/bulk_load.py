"""The 16 dimensions and the fact from three passes over the sale rows.

A pass over the source is what costs at scale, and one dimension needs few
of its columns.  So two passes reduce the source to what all dimensions
need, each with a single shuffle: one keeps the distinct names of places,
product attributes and pets, the other the first row of each customer,
seller, product, supplier and store.  The reduced rows have the source's
columns, and the dimensions are built from them as from the source itself.
The third pass reads the facts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.operators.relational import ascending_nulls_last, first_row_per_key
from kibble.plans.warehouse import BUILDERS, FILE_RANK, PRODUCT_EXTRA_TIES, PRODUCT_LOOKUPS, PRODUCT_TIE_COLUMNS, conform, fact_sales, number_by_content, store_city_id
from kibble.schema import CUSTOMER_COLUMNS, SELLER_COLUMNS, STORE_COLUMNS, SUPPLIER_COLUMNS, TABLE_NAMES
from kibble.sources.storage import run_concurrently, write_table, write_tables

#: Columns whose distinct combinations hold every name that a dimension of names can have.
NAME_GROUPS = (
    ("customer_country",),
    ("seller_country",),
    ("store_city", "store_state", "store_country"),
    ("supplier_city", "supplier_country"),
    *((column,) for column in PRODUCT_LOOKUPS.values()),
    ("customer_pet_type", "customer_pet_breed", "customer_pet_name"),
)

#: Each entity's key and the columns that its dimension reads.
ENTITIES = {
    "customer": (("sale_customer_id",), CUSTOMER_COLUMNS),
    "seller": (("sale_seller_id",), SELLER_COLUMNS),
    "product": (("sale_product_id",), (*PRODUCT_TIE_COLUMNS, *PRODUCT_EXTRA_TIES)),
    "supplier": (("supplier_name", "supplier_email", "supplier_phone"), SUPPLIER_COLUMNS),
    "store": (("store_name", "store_location", "_city_id"), STORE_COLUMNS),
}
#: Entities whose first row comes from the newest file; the others keep the oldest one's.
NEWEST_FIRST = ("customer", "seller", "product")

#: Decides which row of an entity is its first.  Columns that an entity doesn't read are NULL in all of its rows.
FIRST_ROW_ORDER = (
    "id", *CUSTOMER_COLUMNS, *SELLER_COLUMNS, *PRODUCT_TIE_COLUMNS, *PRODUCT_EXTRA_TIES,
    "store_phone", "store_email", "store_state", "store_country",
)


def distinct_names(src: DataFrame) -> DataFrame:
    """Each distinct combination of each of the NAME_GROUPS, the other columns NULL."""
    columns = list(dict.fromkeys(c for group in NAME_GROUPS for c in group))
    return src.groupingSets([[F.col(c) for c in group] for group in NAME_GROUPS], *columns).agg(F.count("*").alias("_rows")).drop("_rows")


def first_rows(src: DataFrame) -> DataFrame:
    """The first row of each customer, seller, product, supplier and store, with its ``table_name``."""
    src = src.withColumn("_city_id", store_city_id())
    rank = F.col(FILE_RANK).cast("bigint") if FILE_RANK in src.columns else F.lit(0).cast("bigint")
    columns = list(dict.fromkeys([*FIRST_ROW_ORDER, *(c for key, read in ENTITIES.values() for c in (*key, *read))]))
    types = dict(src.dtypes)

    def entry(table: str) -> Column:
        key, read = ENTITIES[table]
        newest = table in NEWEST_FIRST
        kept = {*key, *read} | ({"id"} if newest else set())
        values = (F.col(c) if c in kept else F.lit(None).cast(types[c]).alias(c) for c in columns)
        return F.struct(F.lit(table).alias("table_name"), F.array(*(F.col(c).cast("string") for c in key)).alias("_key"), (-rank if newest else rank).alias("_file"), *values)

    rows = src.select(F.explode(F.array(*map(entry, ENTITIES))).alias("entry")).select("entry.*").where(F.get("_key", F.lit(0)).isNotNull())
    return first_row_per_key(rows, ("table_name", "_key"), [F.col("_file").asc(), *ascending_nulls_last(FIRST_ROW_ORDER)]).drop("_key", "_file", "_city_id")


def write_warehouse(src: DataFrame, folder: str, parallelism: int = 8) -> None:
    """Store the 17 tables of the typed rows ``src`` in the new folder ``folder``.

    The reduced rows are stored beside them, in ``_names`` and ``_first_rows``.
    """
    spark = src.sparkSession
    facts = conform(fact_sales(src), "fact_sales").drop("id").persist(StorageLevel.DISK_ONLY)
    try:
        run_concurrently(
            [
                facts.count,
                lambda: write_table(distinct_names(src), f"{folder}/_names"),
                lambda: write_table(first_rows(src), f"{folder}/_first_rows", partition_by=("table_name",)),
            ],
            parallelism,
        )
        names, entities = spark.read.parquet(f"{folder}/_names"), spark.read.parquet(f"{folder}/_first_rows")
        tables = {n: conform(BUILDERS[n](entities.where(F.col("table_name") == n) if n in ENTITIES else names), n) for n in TABLE_NAMES if n in BUILDERS and n != "fact_sales"}
        tables["fact_sales"] = conform(number_by_content(facts.withColumn("id", F.lit(0).cast("bigint"))), "fact_sales")
        write_tables(tables, folder, parallelism=parallelism)
    finally:
        facts.unpersist()
