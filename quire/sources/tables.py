"""Reading the typed input tables that jobs start from.

Tables live as ``<folder>/<name>.parquet``. Readers return lazy DataFrames, so column pruning and
filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
