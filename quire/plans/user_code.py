"""Jobs that run user-supplied code inside Spark: per-record functions with task setup and flush,
per-key functions, mergeable aggregates and external commands.

Each job here is a worked example over the real tables, pairing the user-code path with the
built-in job that computes the same answer, so the two can be checked against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import custom, ordering
from quire.plans.common import table, valid_edges
from quire.plans.patent_lines import country_claims, f, patent_lines, with_fields
from quire.functions.numbers import is_digits


class TopK:
    """Per-task state of a top-k mapper: the best rows seen so far."""

    def __init__(self, k: int):
        self.k = k
        self.best = pd.DataFrame({"claims": pd.Series([], dtype="int64"), "value": pd.Series([], dtype="object")})

    def add(self, batch: pd.DataFrame) -> None:
        both = pd.concat([self.best, batch], ignore_index=True)
        self.best = both.sort_values(["claims", "value"], ascending=[False, True], kind="mergesort").head(self.k)


def user_record_function(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """A per-record function with task setup and a final flush: each task keeps its own top ``k``
    claims lines and emits them only when its input ends; a final top-k over the flushed rows
    gives the global answer (the same as ``top_k_claims``)."""
    rows = with_fields(patent_lines(spark, folder), keep=("value",))
    cands = rows.where(~F.col("value").rlike(r"\A[ \t\r\f]*\z") & (F.col("nf") > 8) & is_digits(f(8)))
    cands = cands.select(f(8).try_cast("bigint").alias("claims"), "value")

    def per_batch(batch: pd.DataFrame, state: TopK) -> None:
        state.add(batch)
        return None

    flushed = custom.map_records(
        cands, per_batch, "claims bigint, value string", setup=lambda: TopK(k), flush=lambda s: s.best
    )
    return ordering.top_k(flushed, "claims", k, ["value"]).select("rank", "claims", "value")


def _citing_summary(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A user group function: streams a patent's citing numbers and summarises them."""
    n, lo, hi = 0, None, None
    for b in batches:
        if b.num_rows == 0:
            continue
        n += b.num_rows
        ends = pc.min_max(b.column("cited"))
        bmin, bmax = ends["min"].as_py(), ends["max"].as_py()
        lo = bmin if lo is None else min(lo, bmin)
        hi = bmax if hi is None else max(hi, bmax)
    yield pa.RecordBatch.from_pydict(
        {"citing": [key[0].as_py()], "n": [n], "min_cited": [lo], "max_cited": [hi]}, schema=CITING_SUMMARY_SCHEMA
    )


CITING_SUMMARY_SCHEMA = pa.schema(
    [("citing", pa.int64()), ("n", pa.int64()), ("min_cited", pa.int64()), ("max_cited", pa.int64())]
)

CITING_SUMMARY_SQL = """
SELECT citing, count(*)::BIGINT AS n, min(cited) AS min_cited, max(cited) AS max_cited
FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY citing
"""


def user_group_function(spark: SparkSession, folder: str) -> DataFrame:
    """A per-key user function over all patents that each patent cites (count, smallest and largest
    cited number). No patent cites very many others, so no task gets a hot key; groups arrive as
    Arrow batches all the same."""
    edges = valid_edges(table(spark, folder, "citations")).select("citing", "cited")
    return custom.reduce_groups_arrow(
        edges, "citing", _citing_summary, "citing bigint, n bigint, min_cited bigint, max_cited bigint"
    )


def _sum_count(batch: pd.DataFrame) -> pd.DataFrame:
    """Folds (country, total, n) rows into one row per country: same format in and out."""
    g = batch.groupby("country", dropna=False, sort=False)[["total", "n"]].sum().reset_index()
    return g[["country", "total", "n"]]


def _mean(state: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"country": state["country"], "mean_claims": state["total"] / state["n"]})


def user_combine_reduce_function(spark: SparkSession, folder: str, use_combiner: bool = True) -> DataFrame:
    """A user's mergeable aggregate: mean claims per country as (total, n) partial rows folded by a
    combiner in every task and by the reducer per key. Equals ``average_claims_by_country``."""
    rows = country_claims(spark, folder).select(
        "country", F.col("claims").alias("total"), F.lit(1).cast("bigint").alias("n")
    )
    return custom.combine_reduce(
        rows, "country", _sum_count, _mean, "country string, mean_claims double", use_combiner=use_combiner
    )


def _python(code: str) -> list[str]:
    """A command running a short Python script with the interpreter the executors use."""
    return ["python3", "-c", code]


# Prints the second comma-separated field of every input line (field 1 from 0), like cut -f2 -d,.
SECOND_FIELD = (
    "import sys\n"
    "out = sys.stdout.buffer\n"
    "for line in sys.stdin.buffer:\n"
    "    parts = line.rstrip(b'\\n').split(b'\\t', 2)[-1].split(b',')\n"
    "    out.write((parts[1] if len(parts) > 1 else b'') + b'\\n')\n"
)


def external_command_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw patent line (file, offset, value) piped as a tab-separated line through an external
    command that prints its grant-year field; read back as (year string)."""
    lines = patent_lines(spark, folder).select("file", "offset", "value")
    return custom.pipe_map(lines, _python(SECOND_FIELD), "year string")


SECOND_FIELD_SQL = "SELECT coalesce(string_split(value, ',')[2], '') AS year FROM patent_lines"


# Sums the counts of adjacent equal keys in "key TAB count" input; the same script serves as the
# combiner and the reducer because its output has its input's format.
SUM_ADJACENT = (
    "import sys\n"
    "key, total = None, 0\n"
    "for line in sys.stdin:\n"
    "    k, _, v = line.rstrip('\\n').partition('\\t')\n"
    "    if k != key and key is not None:\n"
    "        print(key + '\\t' + str(total))\n"
    "        total = 0\n"
    "    key = k\n"
    "    total += int(v)\n"
    "if key is not None:\n"
    "    print(key + '\\t' + str(total))\n"
)


def external_command_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Citations received per patent by an external reducer over rows clustered by cited, with the
    same script as a combiner in every task first (so the hot patent is pre-summed)."""
    ones = valid_edges(table(spark, folder, "citations")).select("cited", F.lit(1).cast("bigint").alias("one"))
    summed = custom.pipe_reduce(ones, "cited", _python(SUM_ADJACENT), "cited bigint, n bigint",
                                combiner=_python(SUM_ADJACENT))
    return summed


SUM_ADJACENT_SQL = """
SELECT cited, count(*)::BIGINT AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited
"""
