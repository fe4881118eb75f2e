"""Forecasts of the units that each product will sell in the months to come.

A forecast is the product's average month of the last two years, or of the
time since its first sale if that is shorter, times a factor for the
calendar month.  Single products sell too little for a season of their own,
so all of them share the factors.  A factor counts only as far as it stands
out from chance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that are forecast, and months of sales that a forecast looks back on.
AHEAD = 3
BACK = 24


def monthly_units(facts: DataFrame) -> DataFrame:
    """(product_id, month, units, squares): units sold and the sum of their squares; months are numbered from year 0."""
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    units = F.col("quantity").cast("double")
    return facts.groupBy("product_id", month).agg(F.sum("quantity").cast("bigint").alias("units"), F.sum(units * units).alias("squares"))


def season(history: DataFrame) -> DataFrame:
    """(origin, of_year, factor) for each calendar month of histories that span two whole years.

    The factor is the month's share of all units, times 12.  Its distance
    from 1 is cut by the part of it that chance explains: the variance of a
    sum of sales is about the sum of their squares.
    """
    recent = history.where(F.col("month") > F.col("origin") - BACK)
    whole = history.groupBy("origin").agg(F.min("month").alias("_first")).where(F.col("_first") <= F.col("origin") - BACK + 1)
    months = recent.groupBy("origin", (F.col("month") % 12).alias("of_year")).agg(F.sum("units").alias("units"), F.sum("squares").alias("squares"))
    mean = months.groupBy("origin").agg((F.sum("units") / 12).alias("mean")).where("mean > 0")
    apart = F.col("units") - F.col("mean")
    real = F.when(apart != 0, F.greatest(F.lit(0.0), 1 - F.col("squares") / (apart * apart))).otherwise(0.0)
    return months.join(mean, "origin").join(whole, "origin").select("origin", "of_year", (1 + real * apart / F.col("mean")).alias("factor"))


def product_demand(w: Mapping[str, DataFrame]) -> DataFrame:
    """Forecast units per product for the three months after the latest sale, and for the three up to it.

    The second three are forecast from earlier sales only and show what was
    sold, so they tell how good the forecasts are.  A product has forecasts
    only if it sold before them; ``units_sold`` is NULL for months to come.
    """
    monthly = monthly_units(w["fact_sales"])
    latest = w["fact_sales"].select(F.max(F.year("sale_date") * 12 + F.month("sale_date") - 1)).scalar()

    def each(*values: Column) -> Column:
        return F.explode(F.array(*values))

    history = monthly.withColumn("latest", latest).withColumn("origin", each(F.col("latest"), F.col("latest") - AHEAD)).where("month <= origin")
    recent = F.when(F.col("month") > F.col("origin") - BACK, F.col("units")).otherwise(0)
    level = F.sum(recent) / F.least(F.lit(BACK), F.first("origin") - F.min("month") + 1)
    products = history.groupBy("origin", "product_id").agg(level.alias("level"), F.first("latest").alias("latest"))
    months = products.withColumn("month", each(*(F.col("origin") + n for n in range(1, AHEAD + 1)))).withColumn("of_year", F.col("month") % 12)
    forecast = F.greatest(F.lit(0.0), F.col("level") * F.coalesce("factor", F.lit(1.0)))
    sold = F.when(F.col("month") <= F.col("latest"), F.coalesce("units", F.lit(0)))
    return (
        months.join(season(history), ["origin", "of_year"], "left")
        .join(monthly.select("product_id", "month", "units"), ["product_id", "month"], "left")
        .select(
            "product_id",
            F.floor(F.col("month") / 12).cast("int").alias("sales_year"),
            (F.col("of_year") + 1).cast("int").alias("sales_month"),
            sold.cast("bigint").alias("units_sold"),
            forecast.alias("units_forecast"),
        )
    )
