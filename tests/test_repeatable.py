"""Results that must not depend on how the input is stored, split or ordered."""

import shutil
from decimal import Decimal

import pytest

from kibble.jobs.stream import stream_landing_files, stream_monthly_revenue
from kibble.operators.relational import correlation
from kibble.plans.warehouse import number_by_content
from kibble.schema import RAW_COLUMNS


def test_streams_read_a_folder_of_part_files(spark, small, scratch):
    one, many = f"{scratch}/one", f"{scratch}/many"
    landing = spark.read.parquet(f"{small}/landing_files.parquet")
    landing.repartition(3).write.parquet(f"{many}/landing_files.parquet")
    spark.range(3).write.parquet(f"{many}/other.parquet")
    shutil.copytree(small, one, ignore=lambda _, names: [n for n in names if not n.startswith("landing")])
    for job in (stream_monthly_revenue, stream_landing_files):
        results = [sorted(map(tuple, job(spark, folder).collect())) for folder in (one, many)]
        assert results[0] == results[1] and len(results[0]) > 0 and any(r[-1] for r in results[0])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_equal_ratings_have_no_correlation(spark, partitions):
    """3.9 isn't exact in binary, so sums in another order leave a tiny variance."""
    rows = spark.createDataFrame([(3.9, float(i)) for i in range(50)], "x double, y double").repartition(partitions)
    assert correlation(rows, "x", "y", "r").first().r is None and correlation(rows, "y", "x", "r").first().r is None


def test_fact_ids_depend_on_content_only(spark):
    rows = [(i, i % 50, Decimal(i % 7)) for i in range(2000)]
    facts = spark.createDataFrame(rows, "id long, product_id long, total_price decimal(10,2)")
    found = [sorted(map(tuple, number_by_content(df, 16).collect())) for df in (facts.repartition(2), facts.orderBy("total_price"), facts.coalesce(1))]
    assert found[0] == found[1] == found[2] and [r[0] for r in found[0]] == list(range(2000))


HEADER = ",".join(RAW_COLUMNS)
LINE = ",".join(["1"] * (len(RAW_COLUMNS) - 1))
