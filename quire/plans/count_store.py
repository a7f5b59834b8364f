"""A stored per-patent citation count table that separate batches are merged into.

Each merge writes the batch's own counts to a new folder and then records the batch in a ledger;
reading sums the folders of all recorded batches. Merges therefore never touch each other's work and
may run at the same time. A crash before the ledger entry leaves the batch unmerged, and a retry
writes a new folder. A batch recorded twice, by two merges that overlapped, still counts once. Nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quire.plans.citations import cite_count

LEDGER_SCHEMA = "batch string, folder string"
STORE_SCHEMA = "cited bigint, n bigint"


def _merged(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each merged batch; one row per merge reaches the driver."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{store}/ledger")
    except AnalysisException:
        return {}
    return {r["batch"]: r["folder"] for r in ledger.groupBy("batch").agg(F.min("folder").alias("folder")).collect()}


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current per-cited counts (empty before the first merge)."""
    folders = [f"{store}/counts/{folder}" for folder in _merged(spark, store).values()]
    if not folders:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(*folders).groupBy("cited").agg(F.sum("n").alias("n"))


def merge_batch(spark: SparkSession, batch: DataFrame, store: str, name: str) -> bool:
    """Merges one batch of citation rows into the store; returns False if ``name`` was merged before."""
    if name in _merged(spark, store):
        return False
    folder = uuid.uuid4().hex
    cite_count(batch).write.mode("errorifexists").parquet(f"{store}/counts/{folder}")
    spark.createDataFrame([(name, folder)], LEDGER_SCHEMA).write.mode("errorifexists").parquet(f"{store}/ledger/{name}-{folder}")
    return True
