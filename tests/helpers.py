"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from kibble.schema import RAW_COLUMNS


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, data_dir: str, tables=("sales_wide", "sales_increment")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return sorted((tuple(normalize(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def raw_frame(spark, records: list[dict]):
    """A sales_wide-shaped DataFrame from partial rows; missing columns are NULL."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in records]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))


# A complete, valid sale row; tests change only the fields they are about.
# All values are made up for the tests.
BASE_ROW = {
    "id": "1",
    "customer_first_name": "Ada",
    "customer_last_name": "Stone",
    "customer_age": "30",
    "customer_email": "ada@example.test",
    "customer_country": "Norway",
    "customer_postal_code": "0150",
    "customer_pet_type": "Cat",
    "customer_pet_name": "Miso",
    "customer_pet_breed": "Siamese",
    "seller_first_name": "Bo",
    "seller_last_name": "Lind",
    "seller_email": "bo@sellers.test",
    "seller_country": "Sweden",
    "seller_postal_code": "S-1",
    "product_name": "Fish Flakes",
    "product_category": "Food",
    "product_price": "10.00",
    "product_quantity": "5",
    "sale_date": "1/15/2023",
    "sale_customer_id": "100",
    "sale_seller_id": "200",
    "sale_product_id": "300",
    "sale_quantity": "1",
    "sale_total_price": "10.00",
    "store_name": "Paws #1",
    "store_location": "1 Main St",
    "store_city": "Oslo",
    "store_state": "",
    "store_country": "Norway",
    "store_phone": "555-1",
    "store_email": "paws1@shops.test",
    "pet_category": "Fish",
    "product_weight": "0.250",
    "product_color": "Red",
    "product_size": "Small",
    "product_brand": "Gillworks",
    "product_material": "Paper",
    "product_description": "flakes",
    "product_rating": "4.5",
    "product_reviews": "12",
    "product_release_date": "1/1/2020",
    "product_expiry_date": "1/1/2025",
    "supplier_name": "Aqua Supply",
    "supplier_contact": "Cy",
    "supplier_email": "aqua@sup.test",
    "supplier_phone": "555-9",
    "supplier_address": "9 Dock Rd",
    "supplier_city": "Bergen",
    "supplier_country": "Norway",
}


def row(**changes) -> dict:
    out = dict(BASE_ROW)
    out.update(changes)
    return out
