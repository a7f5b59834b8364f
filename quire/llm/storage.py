"""Cutting lineage: intermediate tables written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new folder every executor can reach and returns it read back.

    Later steps then neither repeat the work behind ``df`` nor depend on the executor that did it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
