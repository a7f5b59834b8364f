"""Ordering, limits, top-k and comparisons against a first row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir
from pyspark.sql.window import Window


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order`` when given (a top-n sort, not a global sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Total order by the keys' own types (numbers as numbers, text as text)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, col: Column | str, k: int, tiebreak: Sequence[Column | str] = (),
          rank: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the largest non-NULL ``col``; ties broken by ``tiebreak`` ascending.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a merge of k rows per
    partition (``TakeOrderedAndProject``): no global sort, no shuffle of the input. The rank is
    numbered over the k survivors only.
    """
    c = F.col(col) if isinstance(col, str) else col
    order = [c.desc(), *[F.col(t).asc() if isinstance(t, str) else t for t in tiebreak]]
    best = df.where(c.isNotNull()).orderBy(*order).limit(k)
    if not rank:
        return best
    # The window runs over at most k rows in a single partition.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def percent_change_from_first(df: DataFrame, order: str, col: str, name: str = "growth", scale: int = 3) -> DataFrame:
    """Appends ``round((x - first) / first * 100, scale)`` (ties to even); NULL when first is 0.

    The base is the value of the row with the smallest ``order``, found by a one-row aggregate
    (partial per task, then merged) and fetched as a single number, so the input is never
    funnelled through one task.
    """
    base = df.agg(F.min_by(F.col(col), F.col(order))).first()[0]
    if base is None or base == 0:
        return df.withColumn(name, F.lit(None).cast("double"))
    change = (F.col(col) - F.lit(base)) * F.lit(100.0) / F.lit(base)
    return df.withColumn(name, F.bround(change, scale))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Numbers rows 1, 2, ... in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted; each row's number is its position inside its
    partition plus the row count of all earlier partitions. Only the per-partition counts (one row
    per partition) meet in a single task, and they come back as a broadcast of that bounded size.
    The sorted rows are checkpointed: a second sort could cut the partitions at other places.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ).checkpoint()
    counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__c"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    pos = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    numbered = ordered.join(F.broadcast(offsets), "__pid").withColumn(name, F.col("__off") + pos + 1)
    return numbered.drop("__pid", "__mid", "__off")
