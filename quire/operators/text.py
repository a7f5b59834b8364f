"""Text operators: word counts, corpus totals and inverted indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import line_bytes, tokenize
from quire.operators.graph import collect_sorted_lists


def prepare_lines(col: Column, case_sensitive: bool = True, skip_patterns: Sequence[str] = ()) -> Column:
    r"""Optionally lower-cases a line, then deletes every match of each pattern, in order.

    Patterns are compiled with Unicode character classes (``(?U)``), so ``\b``, ``\w`` and ``\d``
    treat accented and Cyrillic letters as word characters, as Perl does, whatever the JVM's
    default for these classes.
    """
    out = col if case_sensitive else F.lower(col)
    for pattern in skip_patterns:
        out = F.regexp_replace(out, F.lit("(?U)" + pattern), F.lit(""))
    return out


def tokens(df: DataFrame, col: str = "value", case_sensitive: bool = True, skip_patterns: Sequence[str] = (),
           keep: Sequence[str] = (), name: str = "word") -> DataFrame:
    """One row per token occurrence."""
    line = prepare_lines(F.col(col), case_sensitive, skip_patterns)
    return df.select(*keep, F.explode(tokenize(line)).alias(name))


def word_count(df: DataFrame, col: str = "value", case_sensitive: bool = True,
               skip_patterns: Sequence[str] = ()) -> DataFrame:
    """Rows ``(word, n)``: occurrences of every whitespace-separated token.

    Counting is a partial aggregate, so frequent words are combined before the shuffle.
    """
    return tokens(df, col, case_sensitive, skip_patterns).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def token_total(df: DataFrame, col: str = "value", case_sensitive: bool = True,
                skip_patterns: Sequence[str] = ()) -> Column:
    """Expression for the total number of tokens (to be used in an aggregate)."""
    line = prepare_lines(F.col(col), case_sensitive, skip_patterns)
    return F.coalesce(F.sum(F.size(tokenize(line))), F.lit(0)).cast("bigint")


def text_stats(df: DataFrame, col: str = "value") -> DataFrame:
    """Lines, words and bytes as a line/word/byte counter reports them.

    A value holding newlines counts one line per newline plus one; bytes are UTF-8 bytes plus one
    newline per row.
    """
    c = F.col(col)
    newlines = F.length(c) - F.length(F.regexp_replace(c, "\n", ""))
    return df.where(c.isNotNull()).agg(
        F.coalesce(F.sum(newlines + 1), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.size(tokenize(c))), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(line_bytes(c)), F.lit(0)).cast("bigint").alias("bytes"),
    )


def inverted_index(df: DataFrame, col: str = "value", file: str = "file", offset: str = "offset",
                   bucket_bits: int = 20) -> DataFrame:
    """Rows ``(word, n_lines, postings)``: the distinct (file, offset) lines holding each word.

    Postings are sorted by file then offset. Postings are collected per (word, file, offset range)
    first, so a word found in a large share of lines is built by many tasks and only concatenated
    at the end.
    """
    occurrences = tokens(df, col, keep=[file, offset]).distinct()
    lists = collect_sorted_lists(
        occurrences,
        "word",
        F.struct(F.col(file).alias("file"), F.col(offset).alias("offset")),
        "postings",
        lambda v: F.struct(v["file"], F.shiftright(v["offset"], bucket_bits)),
    )
    return lists.select("word", F.size("postings").cast("bigint").alias("n_lines"), "postings")
