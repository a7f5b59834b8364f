"""Positional fields of raw delimited lines.

Lines are split on every separator, ignoring quotes, keeping trailing empty fields; field indexes
start at 0. Access past the end gives NULL instead of an error, so dirty lines never fail a job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_fields(col: Column | str, sep: str = ",") -> Column:
    if not sep:
        raise ValueError("the field separator must not be empty")
    return F.split(_c(col), re.escape(sep), -1)


def field_count(col: Column | str, sep: str = ",") -> Column:
    return F.size(split_fields(col, sep))


def field(parts: Column, index: int) -> Column:
    """Field ``index`` of a split array, or NULL when the line is too short."""
    return F.get(parts, index)


def split_key_rest(col: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Key up to the first separator and everything after it; no separator gives (line, "")."""
    if not sep:
        raise ValueError("the key/value separator must not be empty")
    parts = F.split(_c(col), re.escape(sep), 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def unquote(col: Column | str) -> Column:
    """Removes one leading and one trailing double quote when both are present."""
    c = _c(col)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)
