"""A copy of the sales in which no customer can be recognised."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.text import fill_unknown
from kibble.plans.marts import customer_attributes

TRAITS = ("age_from", "customer_country", "pet_type")
#: Fewest customers that must share their traits for these to be shown.
MIN_CUSTOMERS = 5


def customer_traits(w: Mapping[str, DataFrame]) -> DataFrame:
    """(customer_id, age_from, customer_country, pet_type): age in steps of 10 years, the country as in reports, the kind of pet."""
    breeds = w["pet_breed"].select(F.col("id").alias("pet_breed_id"), F.col("type_name").alias("pet_type"))
    pets = w["pet"].join(breeds, "pet_breed_id", "left").select(F.col("id").alias("pet_id"), "pet_type")
    ages = w["customer"].select(F.col("id").alias("customer_id"), (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"), "pet_id")
    countries = customer_attributes(w).select("customer_id", fill_unknown("customer_country").alias("customer_country"))
    return ages.join(pets, "pet_id", "left").join(countries, "customer_id").select("customer_id", *TRAITS)


def anonymous_sales(w: Mapping[str, DataFrame], min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """One row per sale with a key in place of the customer, who is shown only by traits that enough others share.

    A customer's key is a digest of the id and a random secret.  The secret
    is new for each copy and not kept, so keys can't be computed from a list
    of ids, and two copies can't be joined.  Spark's own event log shows the
    secret as part of the query: don't hand it out with the copy.
    """
    secret = F.lit(secrets.token_hex(32))
    customers = customer_traits(w).join(w["fact_sales"].select("customer_id").distinct(), "customer_id")
    traits = F.struct(*TRAITS)
    common = customers.groupBy(traits.alias("_traits")).count().where(F.col("count") >= min_customers).select("_traits")
    shown = customers.select("customer_id", traits.alias("_traits")).join(common.withColumn("_shown", F.lit(True)), "_traits", "left")
    keyed = shown.select(
        "customer_id",
        F.sha2(F.concat_ws(":", secret, F.col("customer_id").cast("string")), 256).alias("customer_key"),
        *(F.when(F.col("_shown"), F.col(f"_traits.{t}")).alias(t) for t in TRAITS),
    )
    return w["fact_sales"].join(keyed, "customer_id").select(
        "customer_key",
        *TRAITS,
        F.year("sale_date").cast("int").alias("sales_year"),
        F.month("sale_date").cast("int").alias("sales_month"),
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("total_price").cast("decimal(14,2)").alias("total_price"),
    )


def assert_anonymous(copy: DataFrame, min_customers: int = MIN_CUSTOMERS) -> None:
    """Raise ``ValueError`` if fewer customers than that share the traits shown of one."""
    customers = copy.where(" OR ".join(f"{t} IS NOT NULL" for t in TRAITS)).select("customer_key", *TRAITS).distinct()
    rare = customers.groupBy(*TRAITS).count().where(F.col("count") < min_customers).count()
    if rare:
        raise ValueError(f"{rare} combinations of traits belong to fewer than {min_customers} customers")
