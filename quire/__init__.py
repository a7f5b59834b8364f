"""quire: batch and streaming analytics over patents, citations, orders and plain text on Spark.

The package is organised by role:

* ``quire.functions``  – column expressions (tokenising, field splitting, numeric and date rules).
* ``quire.sources``    – readers and writers: text lines, key/value text, delimited files, tables.
* ``quire.operators``  – reusable ``DataFrame -> DataFrame`` operators (aggregates, joins, graph,
  histograms, ordering, text, sketches, validation, user functions and external commands).
* ``quire.plans``      – the jobs: each reads named tables from a folder and returns a DataFrame.
* ``quire.streaming``  – incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
