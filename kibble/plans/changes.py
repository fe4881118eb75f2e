"""What a merged batch overwrites in the warehouse, detail by detail.

Dimension ids are no use to a reader of an audit, so each reference is shown
by the texts that it stands for.  These are the natural keys of insert-only
dimensions, which no merge changes: a batch's own dimensions describe its
rows, and stored ones the rows before.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.schema import UPSERTED

Tables = Mapping[str, DataFrame]

#: Reference column: the dimension, and its key columns under the names that the log gives them.
REFERENCES = {
    "country_id": ("country", {"name": "country"}),
    "pet_id": ("pet", {"name": "pet_name", "type_name": "pet_type", "breed_name": "pet_breed"}),
    "pet_category_id": ("pet_category", {"name": "pet_category"}),
    "category_id": ("product_category", {"name": "category"}),
    "brand_id": ("product_brand", {"name": "brand"}),
    "material_id": ("product_material", {"name": "material"}),
    "color_id": ("product_color", {"name": "color"}),
    "size_id": ("product_size", {"name": "size"}),
    "supplier_id": ("supplier", {"name": "supplier_name", "email": "supplier_email", "phone": "supplier_phone"}),
}


def details(rows: DataFrame, w: Tables) -> DataFrame:
    """(id, details) of customers, products or sellers: an array of (column_name, value), references as texts."""
    breeds = w["pet_breed"].withColumnRenamed("id", "pet_breed_id")
    dims = {**w, "pet": w["pet"].join(breeds, "pet_breed_id", "left")}
    for column, (dim, names) in REFERENCES.items():
        if column in rows.columns:
            keys = dims[dim].select(F.col("id").alias(column), *[F.col(c).alias(f"_{n}") for c, n in names.items()])
            rows = rows.join(keys, column, "left").drop(column)
    values = [F.struct(F.lit(c.lstrip("_")).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns if c != "id"]
    return rows.select("id", F.array(*values).alias("details"))


def overwritten_details(current: Tables, batch: Tables) -> DataFrame:
    """(table_name, id, column_name, old_value, new_value) of what merging ``batch`` into ``current`` changes.

    Only customers, products and sellers that both hold can change.  Values
    are texts, compared exactly; NULL equals NULL.
    """

    def changed(name: str) -> DataFrame:
        old = details(current[name].join(batch[name].select("id"), "id", "left_semi"), current)
        new = details(batch[name], batch).withColumnRenamed("details", "new")
        pairs = old.join(new, "id").select("id", F.explode(F.arrays_zip(F.col("details").alias("old"), F.col("new").alias("new"))).alias("d"))
        differs = ~F.col("d.old.value").eqNullSafe(F.col("d.new.value"))
        return pairs.where(differs).select(
            F.lit(name).alias("table_name"), "id", "d.old.column_name", F.col("d.old.value").alias("old_value"), F.col("d.new.value").alias("new_value")
        )

    return reduce(DataFrame.unionByName, map(changed, UPSERTED))
