"""Jobs over raw comma-separated patent lines (``patent_lines``: file, offset, value).

Lines are split on every comma, ignoring quotes, with fields counted from 0 in the patent column
order (1 = grant year, 4 = country, 8 = claims). Header, blank, short and junk lines are expected;
every rule below decides explicitly what happens to them, and no dirty line can fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.fields import field, split_fields, unquote
from quire.functions.numbers import is_decimal, is_digits, is_int32
from quire.operators import aggregates, custom, ordering, records
from quire.operators.validation import split_by, write_quarantine
from quire.plans.common import table
from quire.session import fresh_dir
from quire.sources.delimited import PATENT_COLUMNS, parse_patent_lines
from quire.sources.sinks import read_delimited_text, replace_table_contents, write_delimited_text
from quire.sources.text import key_value


def patent_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "patent_lines")


def with_fields(lines: DataFrame, keep: tuple[str, ...] = ("file", "offset", "value")) -> DataFrame:
    """Adds ``parts`` (the split line) and ``nf`` (its number of fields)."""
    parts = split_fields("value")
    return lines.select(*keep, parts.alias("parts")).withColumn("nf", F.size("parts"))


def f(i: int) -> Column:
    return field(F.col("parts"), i)


def country_claims(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(country, claims) of every line with at least 9 fields and a decimal claims field."""
    rows = with_fields(patent_lines(spark, folder), keep=("value", *keep))
    kept = rows.where((F.col("nf") >= 9) & is_decimal(f(8)))
    return kept.select(*keep, unquote(f(4)).alias("country"), f(8).cast("double").alias("claims"))


_UNQ = """CASE WHEN length({c}) >= 2 AND starts_with({c}, '"') AND ends_with({c}, '"') THEN substr({c}, 2, length({c}) - 2) ELSE {c} END"""
_FIELDS = "(SELECT *, string_split(value, ',') AS p, len(string_split(value, ',')) AS nf FROM patent_lines)"
_COUNTRY_CLAIMS = (
    f"SELECT file, {_UNQ.format(c='p[5]')} AS country, p[9]::DOUBLE AS claims FROM {_FIELDS} "
    "WHERE nf >= 9 AND regexp_full_match(p[9], '-?[0-9]+(\\.[0-9]+)?')"
)


def average_claims_by_country(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean claims per country from raw lines, merged from (sum, count) partials.

    Spark's ``avg`` carries exactly that (sum, count) state through its partial aggregate, so each
    task combines its lines before the shuffle and the mean is taken once at the end. Written as
    ``country TAB mean`` text and read back.
    """
    means = aggregates.average_by_attribute(country_claims(spark, folder), "country", "claims", "mean_claims")
    path = write_delimited_text(means, out or fresh_dir(spark, "average_claims_by_country"))
    lines = spark.read.option("lineSep", "\n").text(path)
    # The mean is the last field; a country may hold any character but a line feed.
    m = F.regexp_extract("value", r"(?s)\A(.*)\t([^\t]*)\z", 2)
    k = F.regexp_extract("value", r"(?s)\A(.*)\t([^\t]*)\z", 1)
    return lines.select(k.alias("country"), m.cast("double").alias("mean_claims"))


AVERAGE_CLAIMS_BY_COUNTRY_SQL = f"SELECT country, avg(claims)::DOUBLE AS mean_claims FROM ({_COUNTRY_CLAIMS}) GROUP BY country"


def average_partials_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per (file, country): total claims, kept lines and their local mean (mergeable state)."""
    rows = country_claims(spark, folder, keep=("file",))
    return aggregates.average_partials(rows, "country", "claims", "file").select("file", "country", "total", "n", "mean")


AVERAGE_PARTIALS_PER_FILE_SQL = f"""
SELECT file, country, sum(claims)::DOUBLE AS total, count(*)::BIGINT AS n, (sum(claims) / count(*))::DOUBLE AS mean
FROM ({_COUNTRY_CLAIMS}) GROUP BY file, country
"""


def average_merge_from_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean claims per country from the per-file (total, n) partials only."""
    partials = average_partials_per_file(spark, folder).select("country", "total", "n")
    return aggregates.average_merge(partials, "country", "total", "n", "mean_claims")


AVERAGE_MERGE_FROM_PARTIALS_SQL = f"""
SELECT country, (sum(total) / sum(n))::DOUBLE AS mean_claims
FROM (SELECT file, country, sum(claims) AS total, count(*) AS n FROM ({_COUNTRY_CLAIMS}) GROUP BY file, country)
GROUP BY country
"""

# Countries and grant-year range kept by the chained job.
CHAIN_COUNTRIES = ["US", "RU", "FR", "GB"]
CHAIN_YEARS = (1980, 2000)


def chain_country_claims(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One chained job: country filter, year filter, per-country claim sum and count, re-keyed by sum.

    The steps run as one plan: both filters and the projection fuse into the scan stage, the
    aggregate is partial before its single shuffle, and the re-keying runs after it. Written as
    ``total TAB label`` text and read back.
    """
    lines = with_fields(patent_lines(spark, folder), keep=("value",)).where(F.col("nf") >= 9)
    staged = lines.select(
        unquote(f(4)).alias("country"),
        F.when(is_digits(f(1)), f(1).try_cast("bigint")).alias("year"),
        F.when(is_digits(f(8)), f(8).try_cast("bigint")).alias("claims"),
    )
    result = custom.chain(
        staged,
        lambda d: records.filter_in_list(d, "country", CHAIN_COUNTRIES),
        lambda d: records.filter_range(d, "year", *CHAIN_YEARS),
        lambda d: d.groupBy("country").agg(
            F.coalesce(F.sum("claims"), F.lit(0)).alias("total"), F.count("claims").alias("n")
        ),
        lambda d: records.rekey_by_measure(d, "country", "total", "n"),
    )
    path = write_delimited_text(result, out or fresh_dir(spark, "chain_country_claims"))
    return read_delimited_text(spark, path, [("total", "bigint"), ("label", "string")])


CHAIN_COUNTRY_CLAIMS_SQL = f"""
SELECT total, country || ':' || total::VARCHAR || ',' || n::VARCHAR AS label
FROM (
  SELECT country, coalesce(sum(claims), 0)::BIGINT AS total, count(claims)::BIGINT AS n
  FROM (SELECT {_UNQ.format(c='p[5]')} AS country,
               CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN try_cast(p[2] AS BIGINT) END AS year,
               CASE WHEN regexp_full_match(p[9], '[0-9]+') THEN try_cast(p[9] AS BIGINT) END AS claims
        FROM {_FIELDS} WHERE nf >= 9)
  WHERE country IN ('US', 'RU', 'FR', 'GB') AND year BETWEEN 1980 AND 2000
  GROUP BY country)
"""


def digit_claims(spark: SparkSession, folder: str) -> DataFrame:
    """(file, claims) for lines with at least 9 fields whose claims field is plain digits."""
    rows = with_fields(patent_lines(spark, folder), keep=("file", "value"))
    return rows.where((F.col("nf") >= 9) & is_digits(f(8))).select("file", f(8).try_cast("bigint").alias("claims"))


_DIGIT_CLAIMS = f"SELECT file, value, try_cast(p[9] AS BIGINT) AS claims FROM {_FIELDS} WHERE nf >= 9 AND regexp_full_match(p[9], '[0-9]+')"


def attribute_max_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Largest plain-digit claims value over all lines; NULL when none counts."""
    return aggregates.attribute_max(digit_claims(spark, folder), "claims", "max_claims")


ATTRIBUTE_MAX_CLAIMS_SQL = f"SELECT max(claims)::BIGINT AS max_claims FROM ({_DIGIT_CLAIMS})"


def claims_max_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Largest plain-digit claims value within each input file (the per-split maxima)."""
    return aggregates.attribute_max_per_shard(digit_claims(spark, folder), "claims", "file", "max_claims")


CLAIMS_MAX_PER_FILE_SQL = f"SELECT file, max(claims)::BIGINT AS max_claims FROM ({_DIGIT_CLAIMS}) GROUP BY file"


def top_k_claims(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` lines with the largest claims compared as numbers; ties by line text."""
    rows = with_fields(patent_lines(spark, folder), keep=("value",))
    cands = rows.where(~F.col("value").rlike(r"\A[ \t\r\f]*\z") & (F.col("nf") > 8) & is_digits(f(8)))
    cands = cands.select(f(8).try_cast("bigint").alias("claims"), "value")
    return ordering.top_k(cands, "claims", k, ["value"]).select("rank", "claims", "value")


TOP_K_CLAIMS_SQL = f"""
SELECT row_number() OVER (ORDER BY claims DESC, value)::INT AS rank, claims, value
FROM ({_DIGIT_CLAIMS}) WHERE NOT regexp_full_match(value, '[ \\t\\r\\f]*')
ORDER BY claims DESC, value LIMIT 5
"""


def year_lines(spark: SparkSession, folder: str, min_fields: int) -> DataFrame:
    rows = with_fields(patent_lines(spark, folder), keep=("value",))
    return rows.where((F.col("nf") >= min_fields) & is_digits(f(1)))


def patents_per_year(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lines per grant year, summed by a named long-sum aggregator; written as ``year TAB n``."""
    ones = year_lines(spark, folder, 2).select(f(1).try_cast("int").alias("gyear"), F.lit(1).alias("one"))
    counts = aggregates.aggregate_by_name(ones, "gyear", {"n": ("LongValueSum", "one")})
    path = write_delimited_text(counts, out or fresh_dir(spark, "patents_per_year"))
    return read_delimited_text(spark, path, [("gyear", "int"), ("n", "bigint")])


PATENTS_PER_YEAR_SQL = f"""
SELECT try_cast(p[2] AS INT) AS gyear, count(*)::BIGINT AS n FROM {_FIELDS}
WHERE nf >= 2 AND regexp_full_match(p[2], '[0-9]+') GROUP BY 1
"""


def countries_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries per grant year (quotes removed), by the unique-value-count aggregator."""
    rows = year_lines(spark, folder, 5).select(f(1).try_cast("int").alias("gyear"), unquote(f(4)).alias("country"))
    return aggregates.aggregate_by_name(rows, "gyear", {"n_countries": ("UniqValueCount", "country")})


COUNTRIES_PER_YEAR_SQL = f"""
SELECT try_cast(p[2] AS INT) AS gyear, count(DISTINCT {_UNQ.format(c='p[5]')})::BIGINT AS n_countries FROM {_FIELDS}
WHERE nf >= 5 AND regexp_full_match(p[2], '[0-9]+') GROUP BY 1
"""


def country_histogram_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per grant year, statistics of the per-country line counts (the value-histogram aggregator)."""
    rows = year_lines(spark, folder, 5).select(f(1).try_cast("int").alias("gyear"), unquote(f(4)).alias("country"))
    return aggregates.value_histogram(rows, "gyear", "country")


COUNTRY_HISTOGRAM_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT try_cast(p[2] AS INT) AS gyear, {_UNQ.format(c='p[5]')} AS country, count(*) AS c FROM {_FIELDS}
  WHERE nf >= 5 AND regexp_full_match(p[2], '[0-9]+') GROUP BY 1, 2
)
SELECT gyear, count(*)::BIGINT AS n_unique, min(c)::BIGINT AS min_count,
       list_sort(list(c))[(count(*) // 2) + 1]::BIGINT AS median_count, max(c)::BIGINT AS max_count,
       avg(c)::DOUBLE AS mean_count, stddev_pop(c)::DOUBLE AS stddev_count
FROM c GROUP BY gyear
"""


def project_patent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Patent number, grant year, country and claims picked by position, as exact text."""
    return records.project_fields(
        patent_lines(spark, folder), {"patent": 0, "gyear": 1, "country": 4, "claims": 8}, keep=("file", "offset")
    )


PROJECT_PATENT_FIELDS_SQL = f"SELECT file, \"offset\", p[1] AS patent, p[2] AS gyear, p[5] AS country, p[9] AS claims FROM {_FIELDS}"


def claims_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines exist, have a claims field, and pass each numeric rule on it."""
    rows = with_fields(patent_lines(spark, folder), keep=("value",))
    has = F.col("nf") >= 9
    return rows.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(has, 1)).alias("with_field"),
        F.count(F.when(has & is_digits(f(8)), 1)).alias("n_digits"),
        F.count(F.when(has & is_int32(f(8)), 1)).alias("n_integer"),
        F.count(F.when(has & is_decimal(f(8)), 1)).alias("n_decimal"),
    )


CLAIMS_VALIDITY_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE nf >= 9)::BIGINT AS with_field,
  count(*) FILTER (WHERE nf >= 9 AND regexp_full_match(p[9], '[0-9]+'))::BIGINT AS n_digits,
  count(*) FILTER (WHERE nf >= 9 AND regexp_full_match(p[9], '-?[0-9]+') AND try_cast(p[9] AS INTEGER) IS NOT NULL)::BIGINT AS n_integer,
  count(*) FILTER (WHERE nf >= 9 AND regexp_full_match(p[9], '-?[0-9]+(\\.[0-9]+)?'))::BIGINT AS n_decimal
FROM {_FIELDS}
"""


def well_formed_patent_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keeps lines holding a full record (non-blank, at least 9 fields); the rest, with file and
    offset, go to a quarantine folder. Both outputs are written; the kept rows are returned."""
    base = out or fresh_dir(spark, "well_formed_patent_lines")
    lines = patent_lines(spark, folder)
    good, bad = split_by(lines, records.well_formed("value", 9))
    write_quarantine(bad, f"{base}/quarantine")
    good.write.mode("errorifexists").parquet(f"{base}/kept")
    return spark.read.parquet(f"{base}/kept")


WELL_FORMED_PATENT_LINES_SQL = f"""
SELECT file, "offset", value FROM {_FIELDS}
WHERE NOT regexp_full_match(value, '[ \\t\\r\\f]*') AND nf >= 9
"""


def split_key_value_lines(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """Each line split at the first separator into key and rest (no separator: rest is empty)."""
    return key_value(patent_lines(spark, folder), "value", sep, "key", "rest").select("file", "offset", "key", "rest")


SPLIT_KEY_VALUE_LINES_SQL = """
SELECT file, "offset",
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) ELSE value END AS key,
  CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) ELSE '' END AS rest
FROM patent_lines
"""


def load_patent_table(spark: SparkSession, folder: str, name: str = "patent_table") -> DataFrame:
    """Defines the 23-column patent table ``name`` if missing and replaces its contents with every
    raw line parsed leniently (bad numbers NULL, text exact, missing fields NULL). The source is
    only read, never moved."""
    parsed = parse_patent_lines(patent_lines(spark, folder))
    return replace_table_contents(parsed, name, PATENT_COLUMNS)


def _sql_typed(i: int, name: str, typ: str) -> str:
    p = f"p[{i + 1}]"
    if typ == "bigint":
        return f"CASE WHEN regexp_full_match({p}, '-?[0-9]+') THEN try_cast({p} AS BIGINT) END AS {name}"
    if typ == "int":
        return f"CASE WHEN regexp_full_match({p}, '-?[0-9]+') THEN try_cast({p} AS INTEGER) END AS {name}"
    if typ == "double":
        return f"CASE WHEN regexp_full_match({p}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({p} AS DOUBLE) END AS {name}"
    return f"{p} AS {name}"


LOAD_PATENT_TABLE_SQL = (
    "SELECT " + ", ".join(_sql_typed(i, n, t) for i, (n, t) in enumerate(PATENT_COLUMNS))
    + " FROM (SELECT string_split(value, ',') AS p FROM patent_lines)"
)



# The rows a complete incremental load must hold, with the source file of each row.
INCREMENTAL_PATENT_LOAD_SQL = (
    "SELECT file AS source, "
    + ", ".join(_sql_typed(i, n, t) for i, (n, t) in enumerate(PATENT_COLUMNS) if n in ("patent", "gyear", "country", "claims"))
    + " FROM (SELECT file, string_split(value, ',') AS p FROM patent_lines)"
)
