"""Approximate aggregates for very large inputs.

* ``approx_distinct``  – HyperLogLog++ (``approx_count_distinct``): fixed-size mergeable state per
  group, so the shuffle carries sketches, not values.
* ``approx_quantiles`` – Greenwald-Khanna summaries (``percentile_approx``) with a rank-error bound.
* ``heavy_hitters``    – a frequent-items sketch (``approx_top_k``): one pass over all rows, with a
  fixed-size mergeable state that never misses a value above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, key: Sequence[str] = (), rsd: float = 0.01,
                    name: str = "n_distinct") -> DataFrame:
    agg = F.approx_count_distinct(F.col(col), rsd).cast("bigint").alias(name)
    return df.groupBy(*key).agg(agg) if key else df.agg(agg)


def approx_quantiles(df: DataFrame, key: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group the exact row count ``n`` and approximate quantiles (rank error <= 1/accuracy)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    staged = df.where(F.col(col).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return staged.select(*key, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, fraction: float, name: str = "n_est") -> DataFrame:
    """Values holding at least ``fraction`` of the non-NULL rows, with their estimated counts.

    The sketch tracks 80 times as many values as can reach the threshold, and its estimates are never
    too low; values slightly below the threshold may be reported too.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    most = math.ceil(1 / fraction)
    found = df.agg(
        F.call_function("approx_top_k", F.col(col), F.lit(4 * most), F.lit(80 * most)).alias("top"), F.count(col).alias("total")
    )
    rows = found.select("total", F.explode("top").alias("x")).where(F.col("x.count") >= F.col("total") * F.lit(fraction))
    return rows.select(F.col("x.item").alias(col), F.col("x.count").alias(name))
