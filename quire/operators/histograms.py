"""Histograms: exact value frequencies and equal-width bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequency_histogram(df: DataFrame, col: str, value_name: str | None = None, count_name: str = "n") -> DataFrame:
    """How often each non-NULL value occurs: one row per value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(value_name or col))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def binned_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over the range of ``col``: rows ``(bin, lo, hi, n)``, empty bins included.

    Bin b covers [lo + b*w, lo + (b+1)*w); the last bin also holds the maximum. A zero range is
    widened by 0.5 each way. The range is one two-number aggregate fetched first; the bin counts
    are then a partial aggregate with the range as literals, and the empty bins come from a
    ``bins``-row range, so nothing but the scans grows with the input.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = df.sparkSession
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    mn, mx = values.agg(F.min("x"), F.max("x")).first()
    if mn is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    w = (hi - lo) / float(bins)
    counts = (
        values.select(F.least(F.lit(bins - 1), F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int")).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("lo"),
        F.when(F.col("id") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("hi"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
