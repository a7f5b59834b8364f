"""Column expressions shared by operators and jobs. All are Spark built-ins (no Python UDFs)."""

from quire.functions.dates import parse_day_month_year, valid_day_month_year
from quire.functions.fields import field, field_count, split_fields, split_key_rest, unquote
from quire.functions.numbers import is_decimal, is_digits, is_int32, is_signed_digits, to_bigint, to_double, to_int
from quire.functions.text import is_blank, line_bytes, lower, strip, tokenize

__all__ = [
    "field",
    "field_count",
    "is_blank",
    "is_decimal",
    "is_digits",
    "is_int32",
    "is_signed_digits",
    "line_bytes",
    "lower",
    "parse_day_month_year",
    "split_fields",
    "split_key_rest",
    "strip",
    "to_bigint",
    "to_double",
    "to_int",
    "tokenize",
    "unquote",
    "valid_day_month_year",
]
