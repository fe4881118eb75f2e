"""Streaming jobs over ``landing_files``, run until the available files are done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.store import WarehouseStore
from kibble.sources.storage import job_folder
from kibble.streaming.landing_stream import monthly_revenue_stream, warehouse_stream


def landing_source(data_dir: str) -> str:
    """The landing table as a streaming source, stored as one file or as a folder of part files.

    A stream lists the children of a plain path; as a pattern, the braces
    make the table itself what is listed.
    """
    return f"{data_dir}/{{landing_files.parquet}}"


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into a warehouse; return its row counts per table."""
    folder = job_folder(spark, "stream_warehouse", data_dir, "landing_files")
    query = warehouse_stream(spark, landing_source(data_dir), folder)
    query.awaitTermination()
    tables = WarehouseStore(spark, folder).tables()
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into monthly revenue; return the current totals."""
    folder = job_folder(spark, "stream_revenue", data_dir, "landing_files")
    query = monthly_revenue_stream(spark, landing_source(data_dir), folder)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/monthly_revenue")
