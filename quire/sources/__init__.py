"""Readers and writers for text lines, key/value text, delimited files and catalog tables."""

from quire.sources.delimited import PATENT_COLUMNS, PATENT_SCHEMA, parse_patent_lines, scan_delimited
from quire.sources.sinks import (
    read_delimited_text,
    replace_table_contents,
    write_delimited_text,
)
from quire.sources.tables import read_table
from quire.sources.text import scan_job_output, scan_key_value, scan_tagged_inputs, scan_text_lines

__all__ = [
    "PATENT_COLUMNS",
    "PATENT_SCHEMA",
    "parse_patent_lines",
    "read_delimited_text",
    "read_table",
    "replace_table_contents",
    "scan_delimited",
    "scan_job_output",
    "scan_key_value",
    "scan_tagged_inputs",
    "scan_text_lines",
    "write_delimited_text",
]
