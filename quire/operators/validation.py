"""Validation: split rows into kept and quarantined, find repeated rows, keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.sources.sinks import write_delimited_text


def split_by(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``valid`` is true, all other rows, NULL counting as false)."""
    ok = F.coalesce(valid, F.lit(False))
    return df.where(ok), df.where(~ok)


def write_quarantine(rejected: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Writes rejected rows unchanged to a new folder (parquet keeps NULL and text exactly)."""
    if fmt == "text":
        return write_delimited_text(rejected, path)
    rejected.write.mode("errorifexists").format(fmt).save(path)
    return path


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, NULL equal to NULL, with their number of copies."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)


def versions_per_key(df: DataFrame, key: str, pick: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: ``n_rows``, ``n_versions`` (distinct whole rows, NULL equal to
    NULL) and the ``pick`` columns all taken from one of its rows (the smallest whole row).

    Distinct rows are found with a partial-aggregated group-by on all columns first, so a key with
    many identical copies sends one row per version through the second shuffle.
    """
    cols = df.columns
    versions = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    return versions.groupBy(key).agg(
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct(*[F.col(c) for c in pick])).alias("__pick"),
    ).select(key, "n_rows", "n_versions", *[F.col("__pick")[c].alias(c) for c in pick])
