"""Audits of raw sale rows: what the fact load rejects and why, column
profiles, exact repeated rows, and entities whose rows disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.parse import parse_us_date
from kibble.schema import CUSTOMER_COLUMNS, DATE_COLUMNS, RAW_COLUMNS, SELLER_COLUMNS, SUPPLIER_COLUMNS
from kibble.sources.staging import is_typed, typed_column


def rejection_reason() -> Column:
    """The first fact rule a raw row fails, or NULL when it qualifies.

    Checked in order: sale date, the three sale ids, quantity, total, and the
    store's name, city and country (which make the store resolvable).
    """
    return (
        F.when(parse_us_date("sale_date").isNull(), F.lit("bad_date"))
        .when(typed_column("sale_customer_id").isNull(), F.lit("no_customer"))
        .when(typed_column("sale_seller_id").isNull(), F.lit("no_seller"))
        .when(typed_column("sale_product_id").isNull(), F.lit("no_product"))
        .when(typed_column("sale_quantity").isNull(), F.lit("bad_quantity"))
        .when(typed_column("sale_total_price").isNull(), F.lit("bad_total"))
        .when(
            F.col("store_name").isNull() | F.col("store_city").isNull() | F.col("store_country").isNull(),
            F.lit("no_store"),
        )
    )


def rejected_sales_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the fact load drops, unchanged, with its first failing rule."""
    return raw.select(*RAW_COLUMNS, rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def _invalid(column: str) -> Column:
    c = F.col(column)
    present = c.isNotNull() & (c != F.lit(""))
    if column in DATE_COLUMNS:
        return present & parse_us_date(column).isNull()
    if not is_typed(column):
        return F.lit(False)
    return present & typed_column(column).isNull()


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULLs, blanks, values that fail typing, distinct values.

    Counts come from one pass; distinct values come from an unpivot whose
    (column, value) pairs Spark deduplicates before the shuffle.
    """
    counts = raw.agg(
        *[
            F.struct(
                F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"),
                F.count_if(F.col(c) == F.lit("")).cast("bigint").alias("blank_count"),
                F.count_if(_invalid(c)).cast("bigint").alias("invalid_count"),
            ).alias(c)
            for c in RAW_COLUMNS
        ]
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in RAW_COLUMNS])).alias("s")
    ).select("s.column_name", "s.m.null_count", "s.m.blank_count", "s.m.invalid_count")
    distinct = (
        raw.unpivot([], list(RAW_COLUMNS), "column_name", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
    )
    return stacked.join(distinct, "column_name", "left").select(
        "column_name", "null_count", "blank_count", "invalid_count",
        F.coalesce(F.col("distinct_count"), F.lit(0).cast("bigint")).alias("distinct_count"),
    )


def repeated_hashes(raw: DataFrame) -> DataFrame:
    """Hashes (``_hash``) that several rows share; all copies of a row do, and rarely others."""
    return raw.select(F.xxhash64(*RAW_COLUMNS).alias("_hash")).groupBy("_hash").count().where("count > 1").select("_hash")


def duplicate_raw_rows(raw: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Groups of rows identical in all 50 columns (NULL equal to NULL), with their size.

    A large group of copies collapses in the partial aggregation before the
    shuffle, so it costs no more than a unique row.  With the ``hashes`` that
    ``repeated_hashes`` gives, rows of other hashes are left out before it.
    Store them first, so that Spark knows their size when it plans the join.
    """
    if hashes is not None:
        raw = raw.withColumn("_hash", F.xxhash64(*RAW_COLUMNS)).join(hashes, "_hash", "left_semi")
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


PRODUCT_ATTRIBUTE_COLUMNS = (
    *[c for c in RAW_COLUMNS if c.startswith("product_")],
    "pet_category",
    *SUPPLIER_COLUMNS,
)
ENTITY_ATTRIBUTES = {
    "customer": ("sale_customer_id", CUSTOMER_COLUMNS),
    "seller": ("sale_seller_id", SELLER_COLUMNS),
    "product": ("sale_product_id", PRODUCT_ATTRIBUTE_COLUMNS),
}


def conflicting_entity_attributes(raw: DataFrame) -> DataFrame:
    """(entity, id, column) where one entity's rows carry two or more texts.

    NULL counts as a value and text compares exactly.  Each entity's columns
    are unpivoted and deduplicated per (id, column, value) before counting.
    """
    frames = []
    for entity, (id_column, columns) in ENTITY_ATTRIBUTES.items():
        rows = raw.select(typed_column(id_column).alias("entity_id"), *columns).where(F.col("entity_id").isNotNull())
        pairs = rows.unpivot(["entity_id"], list(columns), "column_name", "value").distinct()
        counted = (
            pairs.groupBy("entity_id", "column_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
            .where(F.col("value_count") > 1)
        )
        frames.append(counted.select(F.lit(entity).alias("entity"), "entity_id", "column_name", "value_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: The columns whose texts fill each lookup list of names.
NAME_COLUMNS = {
    "product_category": ("product_category",),
    "product_brand": ("product_brand",),
    "product_material": ("product_material",),
    "product_color": ("product_color",),
    "product_size": ("product_size",),
    "pet_category": ("pet_category",),
    "country": ("customer_country", "seller_country", "store_country", "supplier_country"),
}


def lookup_name_variants(raw: DataFrame) -> DataFrame:
    """Spellings of lookup names that differ only in case or in white space around them.

    Such spellings get ids of their own and split every report by that name.
    The most frequent spelling is preferred; ties go to the smallest text.
    Texts are counted before the shuffle, so a frequent name costs no more
    than a rare one.
    """
    texts = [F.struct(F.lit(t).alias("table_name"), F.col(c).alias("spelling")) for t, columns in NAME_COLUMNS.items() for c in columns]
    spellings = (
        raw.select(F.explode(F.array(*texts)).alias("name")).select("name.*")
        .where(F.col("spelling").isNotNull())
        .groupBy("table_name", "spelling")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("_name", F.lower(F.trim("spelling", F.lit(" \t\r\n"))))
    )
    same = Window.partitionBy("table_name", "_name")
    preferred = F.first("spelling").over(same.orderBy(F.desc("occurrences"), "spelling"))
    return (
        spellings.withColumns({"preferred": preferred, "_spellings": F.count(F.lit(1)).over(same)})
        .where("_spellings > 1")
        .select("table_name", "spelling", "occurrences", "preferred")
    )
