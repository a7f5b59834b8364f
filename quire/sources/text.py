"""Line-oriented text inputs.

``scan_text_lines`` reads files as one row per line. ``scan_key_value`` splits each line at the
first separator, as a key/value text input does. ``scan_tagged_inputs`` reads several inputs as one
and tags every line with the file it came from. ``scan_job_output`` reads tab-separated part files
written by another job back into typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.functions.fields import split_key_rest


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = "\n") -> DataFrame:
    """One row ``value`` per line. With ``line_sep="\\n"`` a carriage return stays in the line."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(list(paths) if not isinstance(paths, str) else paths)


def key_value(lines: DataFrame, col: str = "value", sep: str = "\t", key: str = "key", rest: str = "rest") -> DataFrame:
    """Adds ``key`` (text before the first ``sep``) and ``rest`` (everything after it).

    A line without the separator is all key with an empty rest; nothing is trimmed. The other
    columns of ``lines`` are carried through.
    """
    k, r = split_key_rest(col, sep)
    others = [c for c in lines.columns if c != col]
    return lines.select(*others, k.alias(key), r.alias(rest))


def scan_key_value(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t") -> DataFrame:
    return key_value(scan_text_lines(spark, paths), "value", sep).select("key", "rest")


def scan_tagged_inputs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows ``(source, value)``: every line of every input, tagged with its file path."""
    lines = scan_text_lines(spark, paths)
    return lines.select(F.col("_metadata.file_path").alias("source"), "value")


def tag_tables(*tables: DataFrame, file_col: str = "file") -> DataFrame:
    """Union of several line tables ``(file, offset, value)`` as one input tagged by ``source``."""
    out = None
    for t in tables:
        part = t.select(F.col(file_col).alias("source"), "offset", "value")
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("at least one input is needed")
    return out


def scan_job_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reads tab-separated part files back with an explicit schema; empty fields become NULL."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").option("mode", "PERMISSIVE").csv(path)
