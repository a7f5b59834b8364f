"""Equi-joins: inner and left outer, with an optional strategy hint.

By default Spark chooses the strategy: it broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides (sort-merge), and
adaptive execution can still switch to a broadcast or split skewed partitions at run time. A
``strategy`` hint forces a choice: ``"merge"`` (repartition join, both sides shuffled and sorted),
``"shuffle_hash"`` or ``"broadcast"`` (only for a right side whose size the caller has bounded).
NULL keys never match.

Tables of a few numbers a row compress so well that Spark, which sizes tasks by compressed bytes, can give a
task tens of millions of rows. :func:`parts_for` and :func:`look_up` size tasks by rows instead, so
the memory of a task does not grow with the tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
ROWS_PER_PART = 500_000


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner",
              strategy: str | None = None) -> DataFrame:
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("only inner and left outer joins are offered")
    if strategy is not None:
        if strategy not in STRATEGIES:
            raise ValueError(f"unknown join strategy {strategy!r}")
        right = right.hint(strategy)
    return left.join(right, on if isinstance(on, str) else list(on), how)


def join_repartition(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner join with both sides shuffled on the key (a sort-merge join)."""
    return equi_join(left, right, on, "inner", "merge")


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return equi_join(left, right, on, "inner")


def join_left_outer(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return equi_join(left, right, on, "left")


def parts_for(*tables: DataFrame) -> int:
    """How many parts leave about ``ROWS_PER_PART`` rows of the largest table in each, and every core with one.

    Counting the rows of a stored table reads its metadata only.
    """
    rows = max(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_PART))


def look_up(rows: DataFrame, facts: DataFrame, key: str | Sequence[str], parts: int, how: str = "inner") -> DataFrame:
    """Adds to ``rows`` what ``facts`` has for ``key`` (one column or several), where each key is one row.

    A task holds its part of ``facts`` in memory while its rows stream past, unsorted. A key with very
    many rows therefore takes time but no memory. ``facts`` that are dealt to ``parts`` by key already stay in place.
    """
    keys = [key] if isinstance(key, str) else key
    return equi_join(rows.repartition(parts, *keys), facts, keys, how, "shuffle_hash")
