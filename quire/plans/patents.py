"""Jobs over the typed 23-column patent table (``patents``).

The table is loaded leniently from text, so it holds header rows (numeric columns NULL), repeated
rows and late corrections. Country codes keep their double quotes as stored. All aggregates here are
algebraic and partial-aggregated, so the dominant country never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.fields import unquote
from quire.operators import aggregates, ordering, sketches
from quire.operators.validation import versions_per_key
from quire.plans.common import table
from quire.session import fresh_dir
from quire.sources.sinks import replace_table_contents, write_delimited_text
from quire.sources.text import scan_job_output


def patents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "patents")


def yearly_stats(patents_df: DataFrame) -> DataFrame:
    """Sum, mean and count of the non-NULL claims per grant year (NULL year its own group)."""
    return aggregates.grouped_stats(patents_df, "gyear", "claims")


YEARLY_CLAIM_STATS_SQL = """
SELECT gyear, sum(claims)::DOUBLE AS total, avg(claims)::DOUBLE AS mean, count(*)::BIGINT AS n
FROM patents WHERE claims IS NOT NULL GROUP BY gyear
"""

APAT_STAT_COLUMNS = [("year", "int"), ("sum", "double"), ("mean", "double"), ("count", "bigint")]


def yearly_claim_stats(spark: SparkSession, folder: str, name: str = "apat_stat") -> DataFrame:
    """Stores the yearly claim statistics in the tab-separated text table ``name`` (year, sum, mean,
    count), replacing its contents, and returns the stored rows."""
    stats = yearly_stats(patents(spark, folder))
    stored = replace_table_contents(stats, name, APAT_STAT_COLUMNS, fmt="csv", options={"sep": "\t"})
    return stored.select(
        F.col("year").alias("gyear"), F.col("sum").alias("total"), F.col("mean"), F.col("count").alias("n")
    )


def claims_growth_from_first_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly claim statistics plus the percent change of total claims against the earliest year."""
    stats = yearly_stats(patents(spark, folder)).where(F.col("gyear").isNotNull())
    return ordering.percent_change_from_first(stats, "gyear", "total", "growth", 3)


CLAIMS_GROWTH_FROM_FIRST_YEAR_SQL = f"""
WITH s AS ({YEARLY_CLAIM_STATS_SQL}), b AS (SELECT total AS base FROM s WHERE gyear IS NOT NULL ORDER BY gyear LIMIT 1)
SELECT gyear, total, mean, n,
       CASE WHEN base = 0 THEN NULL ELSE round_even((total - base) * 100.0 / base, 3) END AS growth
FROM s, b WHERE gyear IS NOT NULL
"""


def export_yearly_stats_text(spark: SparkSession, folder: str, out: str | None = None, num_files: int = 2) -> DataFrame:
    """Writes the yearly statistics as tab-separated part files sorted by year and reads them back
    with the schema (gyear int, total double, mean double, n bigint)."""
    stats = yearly_stats(patents(spark, folder))
    path = write_delimited_text(stats, out or fresh_dir(spark, "yearly_stats_text"), num_files=num_files,
                                sort_by=["gyear"])
    return scan_job_output(spark, path, "gyear int, total double, mean double, n bigint")


EXPORT_YEARLY_STATS_TEXT_SQL = YEARLY_CLAIM_STATS_SQL


def claims_stats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, mean and count of claims per country as stored (quotes kept, NULL its own group)."""
    return aggregates.grouped_stats(patents(spark, folder), "country", "claims")


CLAIMS_STATS_BY_COUNTRY_SQL = """
SELECT country, sum(claims)::DOUBLE AS total, avg(claims)::DOUBLE AS mean, count(*)::BIGINT AS n
FROM patents WHERE claims IS NOT NULL GROUP BY country
"""


def patent_rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patent rows per grant year."""
    rows = patents(spark, folder).where(F.col("gyear").isNotNull())
    return aggregates.count_by_attribute(rows, "gyear", "n")


PATENT_ROWS_PER_YEAR_SQL = "SELECT gyear, count(*)::BIGINT AS n FROM patents WHERE gyear IS NOT NULL GROUP BY gyear"

# The aggregators requested per grant year, by name: output column -> (aggregator, value column).
NAMED_YEARLY_AGGREGATES = {
    "n_rows": ("RowCount", None),
    "sum_double": ("DoubleValueSum", "claims"),
    "sum_long": ("LongValueSum", "claims"),
    "max_claims": ("LongValueMax", "claims"),
    "min_claims": ("LongValueMin", "claims"),
    "max_country": ("StringValueMax", "country"),
    "min_country": ("StringValueMin", "country"),
}


def named_aggregates_by_year(spark: SparkSession, folder: str, outputs: dict | None = None) -> DataFrame:
    """Several aggregators chosen by name, computed in one grouped pass per grant year."""
    rows = patents(spark, folder).where(F.col("gyear").isNotNull())
    return aggregates.aggregate_by_name(rows, "gyear", outputs or NAMED_YEARLY_AGGREGATES)


NAMED_AGGREGATES_BY_YEAR_SQL = """
SELECT gyear, count(*)::BIGINT AS n_rows, sum(claims)::DOUBLE AS sum_double,
       sum(trunc(claims))::BIGINT AS sum_long, max(trunc(claims))::BIGINT AS max_claims,
       min(trunc(claims))::BIGINT AS min_claims, max(country) AS max_country,
       min(country) AS min_country
FROM patents WHERE gyear IS NOT NULL GROUP BY gyear
"""


def us_patents_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """US patents per state (quotes removed) and grant year."""
    rows = patents(spark, folder).where((F.col("country") == '"US"') & F.col("gyear").isNotNull())
    return rows.groupBy(unquote("postate").alias("state"), "gyear").agg(F.count(F.lit(1)).alias("n"))


US_PATENTS_BY_STATE_SQL = """
SELECT CASE WHEN length(postate) >= 2 AND starts_with(postate, '"') AND ends_with(postate, '"')
            THEN substr(postate, 2, length(postate) - 2) ELSE postate END AS state,
       gyear, count(*)::BIGINT AS n
FROM patents WHERE country = '"US"' AND gyear IS NOT NULL GROUP BY 1, 2
"""


def assignee_patent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patents, mean claims and first and last grant year per assignee."""
    rows = patents(spark, folder).where(F.col("assignee").isNotNull())
    return rows.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("claims").alias("mean_claims"),
        F.min("gyear").alias("first_year"),
        F.max("gyear").alias("last_year"),
    )


ASSIGNEE_PATENT_COUNTS_SQL = """
SELECT assignee, count(*)::BIGINT AS n, avg(claims)::DOUBLE AS mean_claims, min(gyear) AS first_year, max(gyear) AS last_year
FROM patents WHERE assignee IS NOT NULL GROUP BY assignee
"""


def country_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's percentage of the patents granted in each year.

    Counts per (year, country) are partial-aggregated; the yearly totals come from those counts,
    so the window sees one row per country and year, never raw patents.
    """
    from pyspark.sql.window import Window

    rows = patents(spark, folder).where(F.col("gyear").isNotNull() & F.col("country").isNotNull())
    counts = rows.groupBy("gyear", "country").agg(F.count(F.lit(1)).alias("n"))
    year_total = F.sum("n").over(Window.partitionBy("gyear"))
    return counts.select("gyear", "country", "n", (F.lit(100.0) * F.col("n") / year_total).alias("share"))


COUNTRY_SHARE_BY_YEAR_SQL = """
SELECT gyear, country, n, 100.0 * n / sum(n) OVER (PARTITION BY gyear) AS share
FROM (SELECT gyear, country, count(*)::BIGINT AS n FROM patents WHERE gyear IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
"""

# Technology categories reported as their own columns.
CATEGORIES = ["1", "2", "3", "4", "5", "6"]


def category_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Patents per grant year, one column per technology category plus ``other_cat``.

    Conditional counts in one grouped pass (a pivot with fixed values, no extra pass to find them).
    """
    rows = patents(spark, folder).where(F.col("gyear").isNotNull())
    cat = F.col("cat")
    cols = [F.count(F.when(cat == c, 1)).alias(f"cat_{c}") for c in CATEGORIES]
    other = F.count(F.when(cat.isNull() | ~cat.isin(CATEGORIES), 1)).alias("other_cat")
    return rows.groupBy("gyear").agg(*cols, other)


CATEGORY_YEAR_COUNTS_SQL = """
SELECT gyear,
  count(*) FILTER (WHERE cat = '1')::BIGINT AS cat_1, count(*) FILTER (WHERE cat = '2')::BIGINT AS cat_2,
  count(*) FILTER (WHERE cat = '3')::BIGINT AS cat_3, count(*) FILTER (WHERE cat = '4')::BIGINT AS cat_4,
  count(*) FILTER (WHERE cat = '5')::BIGINT AS cat_5, count(*) FILTER (WHERE cat = '6')::BIGINT AS cat_6,
  count(*) FILTER (WHERE cat IS NULL OR cat NOT IN ('1','2','3','4','5','6'))::BIGINT AS other_cat
FROM patents WHERE gyear IS NOT NULL GROUP BY gyear
"""


def current_patents(spark: SparkSession, folder: str, name: str = "current_patents") -> DataFrame:
    """One row per patent: its number of rows and distinct versions, and gyear, country and claims
    from one of its rows. Stored in table ``name``, replacing the table's previous contents."""
    rows = patents(spark, folder)
    current = versions_per_key(rows, "patent", ["gyear", "country", "claims"])
    return replace_table_contents(current, name)


CURRENT_PATENT_VERSION_COUNTS_SQL = """
SELECT patent, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT patent, gyear, gdate, appyear, country, postate, assignee, asscode, claims, nclass, cat, subcat, cmade,
             creceive, ratiocit, general, original, fwdaplag, bckgtlag, selfctub, selfctlb, secdupbd, secdlwb,
             count(*) AS c
      FROM patents WHERE patent IS NOT NULL GROUP BY ALL)
GROUP BY patent
"""


def grant_lag_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per grant year, count, mean and maximum of grant year minus a four-digit application year."""
    rows = patents(spark, folder).where(F.col("gyear").isNotNull() & F.col("appyear").rlike(r"\A[0-9]{4}\z"))
    lagged = rows.select("gyear", (F.col("gyear") - F.col("appyear").cast("int")).alias("lag"))
    return lagged.groupBy("gyear").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag"), F.max("lag").cast("int").alias("max_lag")
    )


GRANT_LAG_BY_YEAR_SQL = """
SELECT gyear, count(*)::BIGINT AS n, avg(gyear - appyear::INT)::DOUBLE AS mean_lag, max(gyear - appyear::INT)::INT AS max_lag
FROM patents WHERE gyear IS NOT NULL AND regexp_full_match(appyear, '[0-9]{4}') GROUP BY gyear
"""


def approx_claims_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per grant year: exact row count and approximate median, 90th and 99th percentile of claims."""
    rows = patents(spark, folder).where(F.col("gyear").isNotNull())
    return sketches.approx_quantiles(rows, ["gyear"], "claims", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])
