"""Numeric rules for text fields.

Three rules decide whether a text field holds a usable number:

* digits  – non-empty and only ASCII digits (no sign, dot, quote or space);
* integer – an optional minus sign, then ASCII digits;
* decimal – an optional minus sign, ASCII digits, optionally a dot and more digits.

Patterns are anchored with ``\\A``/``\\z`` because ``$`` would also match before a final newline.
Conversions use ``try_cast`` so out-of-range values become NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_digits(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(DIGITS), F.lit(False))


def is_signed_digits(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(SIGNED_DIGITS), F.lit(False))


def is_int32(col: Column | str) -> Column:
    """Signed digits whose value fits a 32-bit signed integer."""
    return is_signed_digits(col) & _c(col).try_cast("int").isNotNull()


def is_decimal(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(DECIMAL), F.lit(False))


def to_bigint(col: Column | str) -> Column:
    """Signed digits as BIGINT, NULL when not matching or out of range."""
    return F.when(is_signed_digits(col), _c(col).try_cast("bigint"))


def to_int(col: Column | str) -> Column:
    return F.when(is_signed_digits(col), _c(col).try_cast("int"))


def to_double(col: Column | str) -> Column:
    """A decimal number as DOUBLE, NULL for anything else."""
    return F.when(is_decimal(col), _c(col).try_cast("double"))
