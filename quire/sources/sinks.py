"""Writing results: tab-separated text part files and catalog tables.

Text output joins each row's fields with a separator. NULL is written as an empty field so later
fields never shift (``concat_ws`` alone would skip NULLs), and arrays are written comma-joined.
Writers refuse to touch an existing output folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quire.session import work_root


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, ArrayType):
        c = F.array_join(c.cast("array<string>"), ",")
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def to_text_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` column: all fields as text joined by ``sep``."""
    if not sep:
        raise ValueError("the field separator must not be empty")
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_delimited_text(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    num_files: int | None = None,
    sort_by: Sequence[str] | None = None,
) -> str:
    """Writes ``field SEP field ...`` lines to a new folder; fails if the folder exists.

    ``num_files`` fixes the number of part files (hash- or, with ``sort_by``, range-partitioned);
    ``sort_by`` orders the lines, globally across the part files in part order.
    """
    out = df
    if sort_by:
        keys = [F.col(k) for k in sort_by]
        out = out.repartitionByRange(num_files, *keys) if num_files else out.repartitionByRange(*keys)
        out = out.sortWithinPartitions(*keys)
    elif num_files:
        out = out.repartition(num_files)
    to_text_lines(out, sep).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_delimited_text(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], sep: str = "\t") -> DataFrame:
    """Reads lines written by :func:`write_delimited_text` back into typed columns.

    The last field may not contain ``sep``; earlier text fields never do by construction of the
    jobs that use this. Empty fields read back as NULL for non-string columns.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), re.escape(sep), len(columns))
    cols = []
    for i, (name, typ) in enumerate(columns):
        raw = F.get(parts, i)
        if typ == "string":
            cols.append(raw.alias(name))
        elif typ.startswith("array<"):
            inner = typ[len("array<"):-1]
            cols.append(F.when(raw != "", F.split(raw, ",").cast(f"array<{inner}>")).otherwise(F.array().cast(typ)).alias(name))
        else:
            cols.append(F.when(raw != "", raw.try_cast(typ)).alias(name))
    return lines.select(*cols)


def table_location(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/tables/{name}"


def replace_table_contents(
    df: DataFrame,
    name: str,
    columns: Sequence[tuple[str, str]] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Creates table ``name`` if missing, then replaces its whole contents with ``df``.

    Columns match by position, as ``INSERT OVERWRITE TABLE`` does; ``columns`` gives the table's own
    names and types (default: those of ``df``). The table lives under the shared work root unless a
    ``location`` is given.
    """
    spark = df.sparkSession
    cols = columns or [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    ddl = ", ".join(f"`{n}` {t}" for n, t in cols)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    loc = location or table_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{opts} LOCATION '{loc}'")
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)
