"""Generic operators on small made-up frames."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from kibble.functions.keys import assign_keys
from kibble.functions.money import round_money
from kibble.operators import relational as rel
from kibble.sources.staging import cast_columns, parse_dates, stage_raw
from tests.helpers import raw_frame, row


def test_first_row_per_key_groups_nulls_together(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), (1, 5, "x")], "k int, o int, v string")
    out = rel.first_row_per_key(df, ["k"], rel.ascending_nulls_last(["o"]))
    assert {r.k: r.v for r in out.collect()} == {1: "x", None: "a"}


def test_lookups(spark):
    facts = spark.createDataFrame([("a", None), ("b", "x"), ("z", None)], "name string, loc string")
    dim = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id long, name string, loc string")
    required = rel.lookup_required(facts, dim, [("name", "name")], "dim_id")
    assert sorted(r.dim_id for r in required.collect()) == [1, 2]
    null_safe = rel.lookup_optional(facts, dim, [("name", "name"), ("loc", "loc")], "dim_id", null_safe=["loc"])
    assert sorted((r.name, r.dim_id) for r in null_safe.collect()) == [("a", 1), ("b", 2), ("z", None)]
    filtered = rel.lookup_optional(facts, dim, [("name", "name")], "dim_id", dim_filter=F.col("loc").isNull())
    assert sorted((r.name, r.dim_id) for r in filtered.collect()) == [("a", 1), ("b", None), ("z", None)]


def test_union_columns_and_distinct(spark):
    df = spark.createDataFrame([("a", "b"), ("b", None), (None, "c")], "x string, y string")
    assert sorted(r.v for r in rel.union_columns(df, ["x", "y"], "v").collect()) == ["a", "b", "c"]
    assert rel.union_distinct(df, df).count() == 3


def test_casts_dates_periods_and_money(spark):
    df = spark.createDataFrame([(" 7 ", "1.005", "2/29/2024"), ("7.0", "x", "2/30/2023")], "q string, m string, d string")
    out = parse_dates(cast_columns(df, {"q": "int", "m": "decimal(14,2)"}), ["d"]).collect()
    assert (out[0].q, out[0].m, str(out[0].d)) == (7, Decimal("1.01"), "2024-02-29")
    assert (out[1].q, out[1].m, out[1].d) == (None, None, None)
    period = rel.with_period(spark.sql("SELECT DATE'2023-04-05' AS sale_date")).first()
    assert (period.sales_year, period.sales_month, period.sales_period) == (2023, 4, 202304)
    assert spark.range(1).select(round_money(F.lit(Decimal("2.345")))).first()[0] == Decimal("2.34")


def test_keys_and_roles(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x string, y string")
    ids = assign_keys(df, "t", ["x", "y"]).select("id").collect()
    assert ids[0].id == ids[1].id != ids[2].id
    dim = spark.createDataFrame([(1, "Oslo"), (2, "Bergen")], "id long, name string")
    facts = spark.createDataFrame([(1, 2)], "home long, work long")
    out = rel.join_dimension_roles(facts, dim, {"home": ("id", {"name": "home_city"}), "work": ("id", {"name": "work_city"})})
    assert (out.first().home_city, out.first().work_city) == ("Oslo", "Bergen")


def test_stage_raw_round_trip(spark, scratch):
    raw = raw_frame(spark, [row(), row(product_description='a "quoted", multi\\nline')])
    stage_raw(raw, f"{scratch}/raw")
    assert sorted(spark.read.parquet(f"{scratch}/raw").collect()) == sorted(raw.collect())


def test_correlation_and_extremes(spark):
    df = spark.createDataFrame([(1.0, 2), (2.0, 4), (3.0, 7)], "x double, y long")
    r = rel.correlation(df, "x", "y", "c").first().c
    assert abs(r - 0.9933992677987828) < 1e-12
    ext = rel.extreme_rows(df, [F.col("x").desc()], [F.col("x").asc()])
    assert sorted(r.x for r in ext.collect()) == [1.0, 3.0]
