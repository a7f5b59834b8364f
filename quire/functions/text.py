"""Text expressions: whitespace tokens, case folding, stripping and byte counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Nothing else splits a
# token (vertical tab, no-break space and punctuation stay inside).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters that make a line "blank" when it holds nothing else.
BLANK_PATTERN = r"\A[ \t\r\f]*\z"


def tokenize(col: Column | str) -> Column:
    """Array of maximal runs of non-separator characters; never yields empty tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def lower(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def strip(col: Column | str) -> Column:
    """Removes surrounding space, tab, newline, carriage return, form feed and vertical tab."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\n\r\f\x0b"))


def is_blank(col: Column | str) -> Column:
    """True for an empty line or one holding only space, tab, carriage return or form feed."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(BLANK_PATTERN)


def line_bytes(col: Column | str) -> Column:
    """UTF-8 byte length of a line plus one for its newline."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) + F.lit(1)
