"""Typed tables from delimited text.

``scan_delimited`` wraps Spark's CSV reader with an explicit schema and permissive mode: an
unparsable field becomes NULL and the row is kept. ``parse_patent_lines`` turns raw comma-separated
patent lines, already read as rows, into the 23-column patent table with the same leniency but with
exact control over every field (quotes, blanks and carriage returns in text fields are kept).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.functions.fields import field, split_fields
from quire.functions.numbers import to_bigint, to_double, to_int

# The patent table's columns in file order, with their types.
PATENT_COLUMNS: list[tuple[str, str]] = [
    ("patent", "bigint"), ("gyear", "int"), ("gdate", "int"), ("appyear", "string"),
    ("country", "string"), ("postate", "string"), ("assignee", "int"), ("asscode", "int"),
    ("claims", "double"), ("nclass", "int"), ("cat", "string"), ("subcat", "string"),
    ("cmade", "string"), ("creceive", "string"), ("ratiocit", "string"), ("general", "string"),
    ("original", "string"), ("fwdaplag", "string"), ("bckgtlag", "string"), ("selfctub", "string"),
    ("selfctlb", "string"), ("secdupbd", "string"), ("secdlwb", "string"),
]

PATENT_SCHEMA = ", ".join(f"{n} {t}" for n, t in PATENT_COLUMNS)


def scan_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    sep: str = ",",
    header: bool = False,
    quote: str = '"',
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", quote)
        .option("mode", "PERMISSIVE")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def _typed(part: Column, typ: str) -> Column:
    if typ == "bigint":
        return to_bigint(part)
    if typ == "int":
        return to_int(part)
    if typ == "double":
        return to_double(part)
    return part


def parse_fields(lines: DataFrame, columns: Sequence[tuple[str, str]], col: str = "value", sep: str = ",",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Field ``i`` of each line fills column ``i``; missing fields are NULL, extra ones dropped."""
    parts = split_fields(col, sep)
    tmp = "__parts"
    staged = lines.select(*keep, parts.alias(tmp))
    return staged.select(*keep, *[_typed(field(F.col(tmp), i), t).alias(n) for i, (n, t) in enumerate(columns)])


def parse_patent_lines(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The 23-column patent table, one row per input line (header, blank and junk lines too)."""
    return parse_fields(lines, PATENT_COLUMNS, col, ",", keep)
