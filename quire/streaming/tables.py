"""Result tables of streaming jobs: plain Parquet folders that every micro-batch appends to.

Rows carry the number of their batch. A batch that runs again after a failure writes the same rows
under the same number, and readers take each key of a batch once. Retries therefore change
nothing, and nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)


def _rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(table)


def latest_values(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """Per ``key`` the row of its latest batch, where batches write the new value of all they change."""
    rows = _rows(spark, table, schema)
    values = [c for c in rows.columns if c not in (key, "batch_id")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select(key, *(F.col("row")[c].alias(c) for c in values))


def summed_values(spark: SparkSession, table: str, key: str, schema: str, sums: Sequence[str]) -> DataFrame:
    """Per ``key`` the sums over all batches, where batches write what they add to each key."""
    once = _rows(spark, table, schema).groupBy(key, "batch_id").agg(*(F.max(c).alias(c) for c in sums))
    return once.groupBy(key).agg(*(F.sum(c).alias(c) for c in sums))


def append_counted(df: DataFrame, table: str, batch_id: int) -> None:
    """Appends rows that may repeat: each once, with the number of its copies."""
    append_batch(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")), table, batch_id)


def counted_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows that :func:`append_counted` wrote, with their repeats."""
    once = _rows(spark, table, f"{schema}, copies bigint").distinct()
    return once.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies", "batch_id")
