"""Where jobs keep their tables, and how they write them.

Outputs live under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session, never a machine-local
temporary folder), one subfolder per job and input.  Writers replace a
table as a whole, and reports are clustered by their sort key so that
range scans on the stored files stay cheap.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of ``job`` over ``inputs``; a rerun replaces it."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/kibble/{job}/{digest}"


def new_run_folder(base: str) -> str:
    """A fresh folder under ``base`` that no earlier run has used."""
    return f"{base}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Store one table as Parquet, replacing what was there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_concurrently(actions: Sequence[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent Spark actions from several threads.

    Each action is its own Spark job; submitting them together lets the
    scheduler fill idle executors with small tables' tasks instead of
    running one small job after another.  The first failure is re-raised.
    """
    if len(actions) <= 1 or parallelism <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def write_tables(tables: Mapping[str, DataFrame], folder: str, mode: str = "overwrite", parallelism: int = 8) -> None:
    """Store several tables as ``<folder>/<name>``, concurrently."""
    run_concurrently(
        [lambda n=name, d=df: write_table(d, f"{folder}/{n}", mode) for name, df in tables.items()], parallelism
    )


def refresh_tables(tables: Mapping[str, DataFrame], folder: str, parallelism: int = 8) -> None:
    """Full refresh: each table replaces its previous contents under ``folder``."""
    write_tables(tables, folder, "overwrite", parallelism)


def read_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder}/{n}") for n in names}


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], mode: str = "overwrite") -> None:
    """Store a report clustered by ``sort_key``: range-partitioned, sorted within files."""
    if sort_key:
        df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    df.write.mode(mode).parquet(path)


def row_counts(spark: SparkSession, folder: str, names: Sequence[str], label: str = "table_name") -> DataFrame:
    """(name, row_count) of stored tables, counted from the files themselves."""
    frames = [
        spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(n).alias(label), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
