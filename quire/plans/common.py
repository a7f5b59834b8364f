"""Shared pieces of the jobs: table access and the cleaned views most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def valid_edges(citations: DataFrame) -> DataFrame:
    """Citation rows with both ends known."""
    return citations.where(F.col("citing").isNotNull() & F.col("cited").isNotNull())
