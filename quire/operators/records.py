"""Row-level operators: projections, re-keying, filters and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.fields import field, split_fields
from quire.functions.numbers import is_decimal, is_digits, is_int32
from quire.functions.text import is_blank


def project_fields(df: DataFrame, fields: Mapping[str, int], col: str = "value", sep: str = ",",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Picks fields of a raw line by position and names them; NULL when the line is too short."""
    parts = split_fields(col, sep)
    staged = df.select(*keep, parts.alias("__parts"))
    return staged.select(*keep, *[field(F.col("__parts"), i).alias(name) for name, i in fields.items()])


def swap_key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Reverses each pair: the value column comes first, the key second."""
    return df.select(F.col(value), F.col(key))


def rekey_by_measure(df: DataFrame, key: str, total: str, n: str) -> DataFrame:
    """Makes the sum the key and labels the row ``key:sum,count``."""
    t = F.col(total).cast("bigint")
    label = F.concat(F.col(key), F.lit(":"), t.cast("string"), F.lit(","), F.col(n).cast("string"))
    return df.select(t.alias(total), label.alias("label"))


NUMERIC_RULES = {"digits": is_digits, "integer": is_int32, "decimal": is_decimal}


def numeric_rule(rule: str):
    try:
        return NUMERIC_RULES[rule]
    except KeyError:
        raise ValueError(f"unknown numeric rule {rule!r}; choose one of {sorted(NUMERIC_RULES)}") from None


def filter_valid_numeric(df: DataFrame, col: str, rule: str = "digits") -> DataFrame:
    """Keeps rows whose text ``col`` passes the numeric rule (digits, integer or decimal)."""
    return df.where(numeric_rule(rule)(col))


def well_formed(col: str = "value", min_fields: int = 9, sep: str = ",") -> Column:
    """A line holding a non-blank character and at least ``min_fields`` fields."""
    c = F.col(col)
    return c.isNotNull() & ~is_blank(c) & (F.size(split_fields(c, sep)) >= min_fields)


def filter_well_formed(df: DataFrame, col: str = "value", min_fields: int = 9, sep: str = ",") -> DataFrame:
    return df.where(well_formed(col, min_fields, sep))


def filter_in_list(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range filter."""
    return df.where(F.col(col).between(lo, hi))


def filter_threshold(df: DataFrame, col: str, above) -> DataFrame:
    """Strictly greater than ``above``."""
    return df.where(F.col(col) > above)


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sample_percent(df: DataFrame, percent: float, seed: int | None, key: Sequence[str] | None = None) -> DataFrame:
    """Keeps each row independently with probability ``percent / 100``; a seed is required.

    Without ``key`` this is Spark's Bernoulli sampler, reproducible for a fixed input layout.
    With ``key`` the decision is a hash of the seed and the key columns, so it is reproducible
    whatever the partitioning, and equal keys are kept or dropped together.
    """
    if seed is None:
        raise ValueError("sampling needs an explicit seed")
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    if key:
        h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
        return df.where(F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(percent * 10_000))))
    return df.sample(withReplacement=False, fraction=percent / 100.0, seed=int(seed))
