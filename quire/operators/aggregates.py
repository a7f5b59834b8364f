"""Grouped and global aggregates.

Everything here is algebraic (sum, count, min, max, mean as sum and count) so Spark plans a partial
aggregate before the shuffle and a final one after it: a hot key is combined on the map side and
never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Counts every row, all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, key: Keys, col: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` per key; a NULL key is its own group."""
    return df.groupBy(*_keys(key)).agg(F.count(F.col(col)).alias(name))


def count_by_attribute(df: DataFrame, key: Keys, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def attribute_max(df: DataFrame, col: str, name: str = "max") -> DataFrame:
    """Global maximum; NULL when there are no values."""
    return df.agg(F.max(col).alias(name))


def attribute_max_per_shard(df: DataFrame, col: str, shard: str, name: str = "max") -> DataFrame:
    """One maximum per shard (a data column such as the source file); their max is the global one."""
    return df.groupBy(shard).agg(F.max(col).alias(name))


def average_by_attribute(df: DataFrame, key: Keys, col: str, name: str = "mean") -> DataFrame:
    """Mean of the non-NULL values per key, carried as (sum, count) through the shuffle."""
    return df.where(F.col(col).isNotNull()).groupBy(*_keys(key)).agg(F.avg(col).alias(name))


def average_partials(df: DataFrame, key: Keys, col: str, shard: str) -> DataFrame:
    """Mergeable per-shard state: ``total``, ``n`` and the local ``mean`` per (shard, key)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(shard, *_keys(key))
        .agg(F.sum(F.col(col).cast("double")).alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.try_divide(F.col("total"), F.col("n")))
    )


def average_merge(partials: DataFrame, key: Keys, total: str = "total", n: str = "n", name: str = "mean") -> DataFrame:
    """Exact mean from (sum, count) partials: sum of totals over sum of counts, never a mean of means."""
    return partials.groupBy(*_keys(key)).agg(
        F.try_divide(F.sum(F.col(total)), F.sum(F.col(n)).cast("double")).alias(name)
    )


def grouped_stats(df: DataFrame, key: Keys, col: str) -> DataFrame:
    """Sum, mean and count of the non-NULL values per key, in one pass."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*_keys(key))
        .agg(
            F.sum(F.col(col).cast("double")).alias("total"),
            F.avg(F.col(col)).alias("mean"),
            F.count(F.lit(1)).alias("n"),
        )
    )


# Named aggregators, as a key/value aggregation service offers them: each name maps a value column
# to one aggregate expression.
AGGREGATORS: dict[str, Callable[[Column], Column]] = {
    "DoubleValueSum": lambda c: F.sum(c.cast("double")),
    "LongValueSum": lambda c: F.sum(c.cast("bigint")),
    "LongValueMax": lambda c: F.max(c.cast("bigint")),
    "LongValueMin": lambda c: F.min(c.cast("bigint")),
    "StringValueMax": lambda c: F.max(c.cast("string")),
    "StringValueMin": lambda c: F.min(c.cast("string")),
    "UniqValueCount": lambda c: F.count_distinct(c),
    "RowCount": lambda c: F.count(F.lit(1)),
}


def aggregator(name: str) -> Callable[[Column], Column]:
    try:
        return AGGREGATORS[name]
    except KeyError:
        raise ValueError(f"unknown aggregator {name!r}; known: {sorted(AGGREGATORS)}") from None


def aggregate_by_name(df: DataFrame, key: Keys, outputs: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """One ``groupBy(key).agg`` with each output column chosen by aggregator name.

    ``outputs`` maps an output name to ``(aggregator name, value column)``. Unknown names fail
    before any work starts.
    """
    exprs = []
    for out, (agg_name, col) in outputs.items():
        fn = aggregator(agg_name)
        exprs.append(fn(F.col(col) if col else F.lit(1)).alias(out))
    return df.groupBy(*_keys(key)).agg(*exprs)


def value_histogram(df: DataFrame, key: Keys, col: str) -> DataFrame:
    """Statistics of the frequencies of each value within a key.

    First each (key, value) gets its frequency c (a partial-aggregated count), then per key:
    ``n_unique`` values, ``min_count``, the upper ``median_count`` (element ``m // 2`` of the m
    ascending frequencies), ``max_count``, ``mean_count`` and the population ``stddev_count``.
    """
    keys = _keys(key)
    freq = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__c"))
    return freq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.min("__c").alias("min_count"),
        # The upper median: percentile_disc over descending counts lands on sorted[m // 2].
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __c DESC)").cast("bigint").alias("median_count"),
        F.max("__c").alias("max_count"),
        F.avg("__c").alias("mean_count"),
        F.stddev_pop("__c").alias("stddev_count"),
    )
