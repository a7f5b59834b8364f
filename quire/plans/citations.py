"""Jobs over the citation edge list (``citations``: citing, cited) and the patent table.

The edge list is the largest input and is skewed: one patent may be cited by a large share of all
rows. Counting jobs therefore rely on partial aggregation, list-building jobs split hot keys, and
joins against the patent table first shrink the patent side to one row per patent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quire.operators import aggregates, graph, histograms, ordering, records, sketches
from quire.operators.joins import look_up, parts_for
from quire.operators.validation import split_by, write_quarantine
from quire.plans.common import table, valid_edges
from quire.session import fresh_dir
from quire.sources.sinks import read_delimited_text, replace_table_contents, write_delimited_text


def citations(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "citations")


def patents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "patents")


# --- loading checks -----------------------------------------------------------------------------

def count_citation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the loaded citation table, all-NULL header rows and repeats included."""
    return aggregates.count_rows(citations(spark, folder))


COUNT_CITATION_ROWS_SQL = "SELECT count(*)::BIGINT AS n FROM citations"


def citation_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by citing then cited, NULLs first (header rows lead)."""
    order = [F.col("citing").asc_nulls_first(), F.col("cited").asc_nulls_first()]
    return ordering.limit_rows(citations(spark, folder), n, order)


CITATION_PREVIEW_SQL = "SELECT citing, cited FROM citations ORDER BY citing NULLS FIRST, cited NULLS FIRST LIMIT 20"


def distinct_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Every patent cited at least once, listed once."""
    return aggregates.distinct_values(citations(spark, folder), "cited")


DISTINCT_CITED_PATENTS_SQL = "SELECT DISTINCT cited FROM citations WHERE cited IS NOT NULL"


def reverse_citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge swapped: cited first, citing second (a map-only job, no shuffle)."""
    return records.swap_key_value(citations(spark, folder), "citing", "cited")


REVERSE_CITATION_EDGES_SQL = "SELECT cited, citing FROM citations"


# --- in-degree and histograms -------------------------------------------------------------------

def cite_count(citations_df: DataFrame) -> DataFrame:
    """In-degree per distinct cited value (NULL its own group): rows with non-NULL citing."""
    return graph.in_degree(citations_df, "citing", "cited", "n")


CITE_COUNT_SQL = "SELECT cited, count(citing)::BIGINT AS n FROM citations GROUP BY cited"


def cite_count_table(spark: SparkSession, folder: str, name: str = "cite_count") -> DataFrame:
    """Stores the in-degree of every cited patent in table ``name`` (cited, n), replacing its contents."""
    counts = cite_count(citations(spark, folder))
    return replace_table_contents(counts, name, [("cited", "bigint"), ("n", "bigint")])


CITE_COUNT_TABLE_SQL = CITE_COUNT_SQL


def cited_more_than_ten(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Patents cited more than ``threshold`` times, read from the stored per-patent counts."""
    stored = cite_count_table(spark, folder)
    return records.filter_threshold(stored, "n", threshold)


CITED_MORE_THAN_TEN_SQL = f"SELECT * FROM ({CITE_COUNT_SQL}) WHERE n > 10"


def citation_histogram(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many patents were cited exactly k times; written as ``k TAB patents`` text, read back."""
    degrees = graph.in_degree(valid_edges(citations(spark, folder)), "citing", "cited", "k")
    hist = histograms.frequency_histogram(degrees, "k", "citations", "patents")
    path = write_delimited_text(hist, out or fresh_dir(spark, "citation_histogram"))
    return read_delimited_text(spark, path, [("citations", "bigint"), ("patents", "bigint")])


CITATION_HISTOGRAM_SQL = """
SELECT k AS citations, count(*)::BIGINT AS patents
FROM (SELECT cited, count(*) AS k FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
GROUP BY k
"""


def citations_made_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many patents made exactly k citations."""
    degrees = aggregates.count_by_attribute(valid_edges(citations(spark, folder)), "citing", "k")
    return histograms.frequency_histogram(degrees, "k", "made", "patents")


CITATIONS_MADE_HISTOGRAM_SQL = """
SELECT k AS made, count(*)::BIGINT AS patents
FROM (SELECT citing, count(*) AS k FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY citing)
GROUP BY k
"""


def binned_citation_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins over the in-degrees of the cited patents."""
    degrees = graph.in_degree(valid_edges(citations(spark, folder)), "citing", "cited", "k")
    return histograms.binned_histogram(degrees, "k", bins)


BINNED_CITATION_HISTOGRAM_SQL = """
WITH k AS (
  SELECT cited, count(*)::DOUBLE AS k FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited
), r AS (
  SELECT CASE WHEN min(k) = max(k) THEN min(k) - 0.5 ELSE min(k) END AS lo,
         CASE WHEN min(k) = max(k) THEN max(k) + 0.5 ELSE max(k) END AS hi FROM k
), b AS (
  SELECT least(9, floor((k - lo) / ((hi - lo) / 10.0)))::INT AS bin, count(*) AS n FROM k, r GROUP BY 1
)
SELECT g.bin::INT AS bin, lo + g.bin * ((hi - lo) / 10.0) AS lo,
       CASE WHEN g.bin = 9 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 10.0) END AS hi,
       coalesce(b.n, 0)::BIGINT AS n
FROM r, range(10) AS g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE r.lo IS NOT NULL
"""


def running_citation_count(spark: SparkSession, folder: str) -> DataFrame:
    """For a patent cited n times, rows (cited, 1) ... (cited, n), generated without a hot task."""
    edges = valid_edges(citations(spark, folder))
    return graph.running_count_by_key(edges, "cited", "running")


RUNNING_CITATION_COUNT_SQL = """
SELECT cited, unnest(range(1, n + 1))::BIGINT AS running
FROM (SELECT cited, count(*) AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
"""


def invert_citations(spark: SparkSession, folder: str, out: str | None = None, sep: str = "\t") -> DataFrame:
    """For every cited patent, the sorted list of all citing patents (repeats kept).

    Written as ``cited SEP comma-joined list`` text to a new folder and read back. An empty
    separator is rejected before any work starts; read and write errors fail the job.
    """
    if not sep:
        raise ValueError("the field separator must not be empty")
    lists = graph.invert_index(citations(spark, folder), "citing", "cited", "citing_list")
    path = write_delimited_text(lists, out or fresh_dir(spark, "invert_citations"), sep=sep)
    return read_delimited_text(spark, path, [("cited", "bigint"), ("citing_list", "array<bigint>")], sep=sep)


INVERT_CITATIONS_SQL = """
SELECT cited, list_sort(list(citing)) AS citing_list
FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited
"""


# --- sampling and export ------------------------------------------------------------------------

def random_sample_citations(spark: SparkSession, folder: str, seed: int = 42, percent: float = 10.0,
                            out: str | None = None, num_files: int | None = None) -> DataFrame:
    """Keeps each citation row independently with probability ``percent / 100`` (seed required).

    A row is known by its file and its place there, so the same seed keeps the same rows however the
    files are split between tasks. The kept rows are written as ``citing TAB cited`` text (NULL as an empty field) and read back.
    ``num_files`` fixes the number of output files; by default every task writes its own.
    """
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    rows = citations(spark, folder).select("citing", "cited", *place)
    kept = records.sample_percent(rows, percent, seed, key=["file", "row"]).drop("file", "row")
    path = write_delimited_text(kept, out or fresh_dir(spark, "random_sample_citations"), num_files=num_files)
    return read_delimited_text(spark, path, [("citing", "bigint"), ("cited", "bigint")])


def sorted_key_value_output(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-patent citation counts as one text file sorted numerically by cited; read back with
    ``line_no`` from 1 in file order."""
    counts = cite_count(valid_edges(citations(spark, folder)))
    path = write_delimited_text(counts, out or fresh_dir(spark, "sorted_key_value_output"), num_files=1,
                                sort_by=["cited"])
    back = read_delimited_text(spark, path, [("cited", "bigint"), ("n", "bigint")])
    # The file is sorted by cited, so file order is cited order.
    return ordering.number_rows(back, ["cited"], "line_no").select("line_no", "cited", "n")


SORTED_KEY_VALUE_OUTPUT_SQL = """
SELECT row_number() OVER (ORDER BY cited)::BIGINT AS line_no, cited, n
FROM (SELECT cited, count(*)::BIGINT AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited)
"""


# --- validation ---------------------------------------------------------------------------------

def clean_citations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the distinct valid edges and quarantines NULL and self-citing rows with their reason.

    Counts of kept, duplicate and quarantined rows (kept + duplicates + quarantined = input rows)
    are observed while the two outputs are written, with no extra pass, and stored as a one-row
    ``report`` beside them. Returns the clean edges.
    """
    base = out or fresh_dir(spark, "clean_citations")
    rows = citations(spark, folder)
    reason = (
        F.when(F.col("citing").isNull() | F.col("cited").isNull(), F.lit("null_field"))
        .when(F.col("citing") == F.col("cited"), F.lit("self_citation"))
    )
    tagged = rows.withColumn("reason", reason)
    good, bad = split_by(tagged, F.col("reason").isNull())
    seen_bad, seen_good = Observation("quarantined"), Observation("valid")
    write_quarantine(bad.observe(seen_bad, F.count(F.lit(1)).alias("n")), f"{base}/quarantine")
    # Counted behind the shuffle: tasks before it run again when an executor is lost, and would count twice.
    pairs = (
        good.groupBy("citing", "cited")
        .agg(F.count(F.lit(1)).alias("copies"))
        .observe(seen_good, F.count(F.lit(1)).alias("kept"), F.coalesce(F.sum("copies"), F.lit(0)).alias("valid"))
        .select("citing", "cited")
    )
    pairs.write.mode("errorifexists").parquet(f"{base}/edges")
    kept, valid, quarantined = seen_good.get["kept"], seen_good.get["valid"], seen_bad.get["n"]
    spark.createDataFrame([(kept, valid - kept, quarantined)], "kept bigint, duplicates bigint, quarantined bigint") \
        .write.mode("errorifexists").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/edges")


CLEAN_CITATIONS_SQL = """
SELECT DISTINCT citing, cited FROM citations
WHERE citing IS NOT NULL AND cited IS NOT NULL AND citing <> cited
"""


def unknown_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Cited numbers absent from the patent table, with how often each is cited.

    Counts are partial-aggregated first; only the distinct cited values meet the patent numbers in
    an anti-join.
    """
    known = patents(spark, folder).where(F.col("patent").isNotNull()).select(F.col("patent").alias("cited")).distinct()
    counts = aggregates.count_by_attribute(citations(spark, folder).where(F.col("cited").isNotNull()), "cited", "n")
    return counts.join(known, "cited", "left_anti")


UNKNOWN_CITED_PATENTS_SQL = """
SELECT cited, count(*)::BIGINT AS n FROM citations
WHERE cited IS NOT NULL AND cited NOT IN (SELECT patent FROM patents WHERE patent IS NOT NULL)
GROUP BY cited
"""


# --- joins with the patent table ----------------------------------------------------------------

def citation_degree_balance(spark: SparkSession, folder: str) -> DataFrame:
    """For every patent: citations made and received (0 and 0 without edges)."""
    rows = citations(spark, folder)
    made = rows.where(F.col("cited").isNotNull()).groupBy(F.col("citing").alias("patent")).agg(
        F.count(F.lit(1)).alias("made"))
    received = rows.where(F.col("citing").isNotNull()).groupBy(F.col("cited").alias("patent")).agg(
        F.count(F.lit(1)).alias("received"))
    ids = patents(spark, folder).where(F.col("patent").isNotNull()).select("patent").distinct()
    return (
        ids.join(made, "patent", "left")
        .join(received, "patent", "left")
        .select("patent", F.coalesce("made", F.lit(0)).alias("made"), F.coalesce("received", F.lit(0)).alias("received"))
    )


CITATION_DEGREE_BALANCE_SQL = """
SELECT p.patent,
       coalesce(m.made, 0)::BIGINT AS made, coalesce(r.received, 0)::BIGINT AS received
FROM (SELECT DISTINCT patent FROM patents WHERE patent IS NOT NULL) p
LEFT JOIN (SELECT citing, count(*) AS made FROM citations WHERE cited IS NOT NULL GROUP BY citing) m ON m.citing = p.patent
LEFT JOIN (SELECT cited, count(*) AS received FROM citations WHERE citing IS NOT NULL GROUP BY cited) r ON r.cited = p.patent
"""


def citations_received_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Citations received by each country's patents, and how many distinct cited patents that is.

    The edges are first reduced to (cited, k) counts with a partial aggregate, so the hot patent is
    one row before it meets the (patent, country) pairs.
    """
    per_cited = aggregates.count_by_attribute(valid_edges(citations(spark, folder)), "cited", "k")
    owners = (
        patents(spark, folder)
        .where(F.col("patent").isNotNull() & F.col("country").isNotNull())
        .select(F.col("patent").alias("cited"), "country")
        .distinct()
    )
    return per_cited.join(owners, "cited").groupBy("country").agg(
        F.sum("k").cast("bigint").alias("n_citations"), F.count(F.lit(1)).alias("n_cited")
    )


CITATIONS_RECEIVED_BY_COUNTRY_SQL = """
SELECT o.country, sum(k)::BIGINT AS n_citations, count(*)::BIGINT AS n_cited
FROM (SELECT cited, count(*) AS k FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited) c
JOIN (SELECT DISTINCT patent, country FROM patents WHERE patent IS NOT NULL AND country IS NOT NULL) o
  ON o.patent = c.cited
GROUP BY o.country
"""


def top_cited_patents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most-cited patents (ties by number) with their earliest grant year and smallest country."""
    counts = graph.in_degree(valid_edges(citations(spark, folder)), "citing", "cited", "n")
    top = ordering.top_k(counts, "n", k, ["cited"])
    facts = (
        patents(spark, folder)
        .join(F.broadcast(top.select(F.col("cited").alias("patent"))), "patent", "left_semi")  # k rows
        .groupBy(F.col("patent").alias("cited"))
        .agg(F.min("gyear").alias("gyear"), F.min("country").alias("country"))
    )
    return top.join(facts, "cited", "left").select("rank", "cited", "n", "gyear", "country")


TOP_CITED_PATENTS_SQL = """
WITH c AS (SELECT cited, count(*)::BIGINT AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
t AS (SELECT row_number() OVER (ORDER BY n DESC, cited)::INT AS rank, cited, n FROM c ORDER BY n DESC, cited LIMIT 10),
f AS (SELECT patent, min(gyear) AS gyear, min(country) AS country FROM patents WHERE patent IS NOT NULL GROUP BY patent)
SELECT t.rank, t.cited, t.n, f.gyear, f.country FROM t LEFT JOIN f ON f.patent = t.cited
"""


def _smallest(patents_df: DataFrame, column: str, name: str, parts: int) -> DataFrame:
    """(patent, ``name``): the smallest non-NULL value of ``column`` of each patent, dealt to ``parts`` by patent."""
    known = patents_df.where(F.col("patent").isNotNull() & F.col(column).isNotNull()).select("patent", column)
    return known.repartition(parts, "patent").groupBy("patent").agg(F.min(column).alias(name))


def _edges_between(spark: SparkSession, folder: str, column: str, unknown: str = "inner") -> DataFrame:
    """(citing_<column>, cited_<column>, c): valid edges by the smallest ``column`` of the patents at both ends.

    Edges are counted per value of the citing side and cited patent before the cited side is joined, so a
    hot cited patent is one row per value by then. With ``unknown="left"``, ends without a value stay, as NULL.
    A row can come for each cited patent; callers add up ``c``.
    """
    rows, owners = citations(spark, folder), patents(spark, folder)
    parts = parts_for(rows, owners)
    known = _smallest(owners, column, "value", parts)
    citing, cited = (known.select(F.col("patent").alias(end), F.col("value").alias(f"{end}_{column}")) for end in ("citing", "cited"))
    made = look_up(valid_edges(rows), citing, "citing", parts, unknown).select(f"citing_{column}", "cited")
    counted = made.repartition(parts, f"citing_{column}", "cited").groupBy(f"citing_{column}", "cited").agg(F.count(F.lit(1)).alias("c"))
    return look_up(counted, cited, "cited", parts, unknown).select(f"citing_{column}", f"cited_{column}", "c")


def citation_lag_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per citing grant year: count, mean and maximum of (citing year - cited year)."""
    lagged = _edges_between(spark, folder, "gyear").select(
        F.col("citing_gyear").alias("gyear"), (F.col("citing_gyear") - F.col("cited_gyear")).alias("lag"), "c"
    )
    return lagged.groupBy("gyear").agg(
        F.sum("c").cast("bigint").alias("n"),
        (F.sum(F.col("c") * F.col("lag")) / F.sum("c")).cast("double").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )


CITATION_LAG_BY_YEAR_SQL = """
WITH y AS (SELECT patent, min(gyear) AS year FROM patents WHERE patent IS NOT NULL AND gyear IS NOT NULL GROUP BY patent)
SELECT a.year AS gyear, count(*)::BIGINT AS n, avg(a.year - b.year)::DOUBLE AS mean_lag, max(a.year - b.year)::INT AS max_lag
FROM citations c JOIN y a ON a.patent = c.citing JOIN y b ON b.patent = c.cited
GROUP BY a.year
"""


def citation_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per grant year of the cited patents, how many citations arrive 0, 1, 2, ... years later.

    Years are the smallest known ones; citations of later patents give negative ages.
    """
    return (
        _edges_between(spark, folder, "gyear")
        .groupBy(F.col("cited_gyear").alias("cited_year"), (F.col("citing_gyear") - F.col("cited_gyear")).alias("age"))
        .agg(F.sum("c").alias("n"))
    )


CITATION_AGE_PROFILE_SQL = """
WITH y AS (SELECT patent, min(gyear) AS year FROM patents WHERE patent IS NOT NULL AND gyear IS NOT NULL GROUP BY patent)
SELECT b.year AS cited_year, (a.year - b.year)::INT AS age, count(*)::BIGINT AS n
FROM citations c JOIN y a ON a.patent = c.citing JOIN y b ON b.patent = c.cited GROUP BY 1, 2
"""


def load_citation_text(spark: SparkSession, folder: str, table_name: str = "citation_edges") -> DataFrame:
    """Loads raw ``citing,cited`` lines into a table, replacing its contents; every line stays a row.

    Fields that are not whole 64-bit numbers become NULL, so header and junk lines are rows of NULLs.
    """
    fields = F.split("value", ",")
    whole = [F.get(fields, i) for i in range(2)]
    rows = table(spark, folder, "citation_lines").select(
        *[F.when(x.rlike(r"\A-?[0-9]+\z"), x.try_cast("bigint")).alias(n) for x, n in zip(whole, ("citing", "cited"))]
    )
    return replace_table_contents(rows, table_name)


LOAD_CITATION_TEXT_SQL = """
SELECT CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN try_cast(a AS BIGINT) END AS citing,
       CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN try_cast(b AS BIGINT) END AS cited
FROM (SELECT string_split(value, ',')[1] AS a, string_split(value, ',')[2] AS b FROM citation_lines)
"""


# --- approximate --------------------------------------------------------------------------------

def approx_distinct_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cited patents (HyperLogLog++, about 1% standard error)."""
    return sketches.approx_distinct(citations(spark, folder), "cited")


def approx_top_cited(spark: SparkSession, folder: str, fraction: float = 0.004) -> DataFrame:
    """Cited patents receiving at least ``fraction`` of all citations, with their counts."""
    edges = valid_edges(citations(spark, folder))
    return sketches.heavy_hitters(edges, "cited", fraction)


# --- citation structure between years and assignees ----------------------------------------------

def citation_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Citation rows per (citing grant year, cited grant year), both years known."""
    return (
        _edges_between(spark, folder, "gyear")
        .groupBy(F.col("citing_gyear").alias("citing_year"), F.col("cited_gyear").alias("cited_year"))
        .agg(F.sum("c").cast("bigint").alias("n"))
    )


CITATION_YEAR_MATRIX_SQL = """
WITH y AS (SELECT patent, min(gyear) AS year FROM patents WHERE patent IS NOT NULL AND gyear IS NOT NULL GROUP BY patent)
SELECT a.year AS citing_year, b.year AS cited_year, count(*)::BIGINT AS n
FROM citations c JOIN y a ON a.patent = c.citing JOIN y b ON b.patent = c.cited
GROUP BY 1, 2
"""


def assignee_self_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Per assignee: citations made by its patents, how many cite a patent of the same assignee,
    and that share in percent. A patent's assignee is its smallest non-NULL assignee id."""
    made = _edges_between(spark, folder, "assignee", "left").where(F.col("citing_assignee").isNotNull())
    return made.groupBy(F.col("citing_assignee").alias("assignee")).agg(
        F.sum("c").cast("bigint").alias("n_made"),
        F.coalesce(F.sum(F.when(F.col("cited_assignee") == F.col("citing_assignee"), F.col("c"))), F.lit(0))
        .cast("bigint").alias("n_self"),
    ).withColumn("self_share", F.lit(100.0) * F.col("n_self") / F.col("n_made"))


ASSIGNEE_SELF_CITATIONS_SQL = """
WITH o AS (SELECT patent, min(assignee) AS assignee FROM patents
           WHERE patent IS NOT NULL AND assignee IS NOT NULL GROUP BY patent)
SELECT a.assignee, count(*)::BIGINT AS n_made,
       count(*) FILTER (WHERE b.assignee = a.assignee)::BIGINT AS n_self,
       100.0 * count(*) FILTER (WHERE b.assignee = a.assignee) / count(*) AS self_share
FROM citations c JOIN o a ON a.patent = c.citing LEFT JOIN o b ON b.patent = c.cited
WHERE c.cited IS NOT NULL
GROUP BY a.assignee
"""


def citations_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per main patent class: citations made by its patents, citations received by them, and the
    percentage of made citations whose cited patent has the same class.

    A patent's class is its smallest non-NULL ``nclass``. Each count goes to the class at either end.
    """
    zero, same = F.lit(0).cast("bigint"), F.col("citing_nclass") == F.col("cited_nclass")
    ends = F.array(
        F.struct(F.col("citing_nclass").alias("nclass"), F.col("c").alias("made"), zero.alias("received"), F.when(same, F.col("c")).otherwise(zero).alias("within")),
        F.struct(F.col("cited_nclass").alias("nclass"), zero.alias("made"), F.col("c").alias("received"), zero.alias("within")),
    )
    rows = _edges_between(spark, folder, "nclass", "left").select(F.explode(ends).alias("e")).select("e.*").where(F.col("nclass").isNotNull())
    return rows.groupBy("nclass").agg(*(F.sum(c).alias(f"n_{c}") for c in ("made", "received", "within"))).withColumn(
        "within_share", F.when(F.col("n_made") > 0, F.lit(100.0) * F.col("n_within") / F.col("n_made"))
    )


CITATIONS_BY_CLASS_SQL = """
WITH k AS (SELECT patent, min(nclass) AS nclass FROM patents WHERE patent IS NOT NULL AND nclass IS NOT NULL GROUP BY patent),
e AS (SELECT citing, cited FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL),
m AS (SELECT a.nclass, count(*) AS n_made, count(*) FILTER (WHERE b.nclass = a.nclass) AS n_within
      FROM e JOIN k a ON a.patent = e.citing LEFT JOIN k b ON b.patent = e.cited GROUP BY a.nclass),
r AS (SELECT b.nclass, count(*) AS n_received FROM e JOIN k b ON b.patent = e.cited GROUP BY b.nclass)
SELECT coalesce(m.nclass, r.nclass) AS nclass, coalesce(m.n_made, 0)::BIGINT AS n_made,
       coalesce(r.n_received, 0)::BIGINT AS n_received, coalesce(m.n_within, 0)::BIGINT AS n_within,
       CASE WHEN m.n_made > 0 THEN 100.0 * m.n_within / m.n_made END AS within_share
FROM m FULL OUTER JOIN r ON m.nclass = r.nclass
"""
