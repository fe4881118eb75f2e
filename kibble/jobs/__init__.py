"""Runnable jobs.  Each takes a ``SparkSession`` and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs
that store tables write under the shared folder of ``spark.checkpoint.dir``."""
