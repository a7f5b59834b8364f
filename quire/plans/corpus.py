"""Jobs over the plain-text corpus (``text_lines``: file, offset, value) and skip patterns.

A token is a maximal run of characters other than space, tab, line feed, carriage return and form
feed. Counting is partial-aggregated, so frequent words are combined inside each task; whole lines
are always processed, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import is_blank, line_bytes, lower, tokenize
from quire.operators import ordering, sketches, text
from quire.plans.common import table
from quire.session import fresh_dir
from quire.sources.sinks import read_delimited_text, write_delimited_text
from quire.sources.text import tag_tables


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "text_lines")


def skip_patterns(spark: SparkSession, folder: str) -> list[str]:
    """The skip patterns as plan literals (side data shipped to every task with the plan).

    The pattern table is small by nature (a handful of expressions), and it is read in table order.
    """
    rows = table(spark, folder, "skip_patterns").select("pattern").collect()
    return [r["pattern"] for r in rows if r["pattern"] is not None]


_TOKENS = "regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')"


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Occurrences of every token (case and punctuation kept), written as ``word TAB n`` text to a new
    folder and read back."""
    counts = text.word_count(text_lines(spark, folder), "value")
    path = write_delimited_text(counts, out or fresh_dir(spark, "word_count"))
    return read_delimited_text(spark, path, [("word", "string"), ("n", "bigint")])


WORD_COUNT_SQL = f"SELECT w AS word, count(*)::BIGINT AS n FROM (SELECT unnest({_TOKENS}) AS w FROM text_lines) GROUP BY w"


def word_count_case_insensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts after lower-casing every line."""
    return text.word_count(text_lines(spark, folder), "value", case_sensitive=False)


WORD_COUNT_CASE_INSENSITIVE_SQL = (
    "SELECT w AS word, count(*)::BIGINT AS n FROM "
    "(SELECT unnest(regexp_extract_all(lower(value), '[^ \\t\\n\\r\\f]+')) AS w FROM text_lines) GROUP BY w"
)


def word_count_skip_patterns(spark: SparkSession, folder: str, out: str | None = None,
                             patterns: list[str] | None = None) -> DataFrame:
    """Lower-cased token counts after deleting every match of each skip pattern, in table order.

    The total number of tokens counted is reported as an observed metric of the write and stored
    beside the counts (``<out>/total``); it equals the sum of n.
    """
    pats = skip_patterns(spark, folder) if patterns is None else patterns
    lines = text_lines(spark, folder)
    counts = text.word_count(lines, "value", case_sensitive=False, skip_patterns=pats)
    observed = Observation("input_words")
    counts = counts.observe(observed, F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_words"))
    base = out or fresh_dir(spark, "word_count_skip_patterns")
    write_delimited_text(counts, f"{base}/counts")
    total = observed.get["input_words"]
    spark.createDataFrame([(int(total),)], "input_words bigint").write.mode("errorifexists").parquet(f"{base}/total")
    return read_delimited_text(spark, f"{base}/counts", [("word", "string"), ("n", "bigint")])


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens, ties by the token."""
    counts = text.word_count(text_lines(spark, folder), "value", case_sensitive=False)
    return ordering.top_k(counts, "n", k, ["word"]).select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n
FROM ({WORD_COUNT_CASE_INSENSITIVE_SQL}) ORDER BY n DESC, word LIMIT 20
"""


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words and bytes of the corpus, as a line/word/byte counter reports them."""
    return text.text_stats(text_lines(spark, folder), "value")


TEXT_STATS_SQL = f"""
SELECT coalesce(sum(length(value) - length(replace(value, chr(10), '')) + 1), 0)::BIGINT AS lines,
       coalesce(sum(len({_TOKENS})), 0)::BIGINT AS words,
       coalesce(sum(strlen(value) + 1), 0)::BIGINT AS bytes
FROM text_lines WHERE value IS NOT NULL
"""


def distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, tokens and exact distinct tokens.

    Line and token totals come from one pass over the lines; distinct tokens from a (file, word)
    de-duplication that is partial-aggregated before its shuffle.
    """
    lines = text_lines(spark, folder)
    totals = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.size(tokenize("value"))), F.lit(0)).cast("bigint").alias("words")
    )
    distinct = (
        text.tokens(lines, "value", keep=["file"]).distinct().groupBy("file").agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return totals.join(distinct, "file", "left").select(
        "file", "lines", "words", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")
    )


DISTINCT_WORDS_PER_FILE_SQL = f"""
SELECT file, count(*)::BIGINT AS lines, coalesce(sum(len({_TOKENS})), 0)::BIGINT AS words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest({_TOKENS}) AS w FROM text_lines t2 WHERE t2.file = t.file))::BIGINT
         AS distinct_words
FROM text_lines t GROUP BY file
"""


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens per file (HyperLogLog++); files without tokens give 0."""
    words = text_lines(spark, folder).select("file", F.explode_outer(tokenize("value")).alias("word"))
    return sketches.approx_distinct(words, "word", ["file"], name="distinct_words")


def word_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every token, the sorted distinct (file, offset) lines holding it."""
    return text.inverted_index(text_lines(spark, folder), "value", "file", "offset")


WORD_INVERTED_INDEX_SQL = f"""
SELECT word, count(*)::BIGINT AS n_lines,
       list_sort(list({{'file': file, 'offset': "offset"}})) AS postings
FROM (SELECT DISTINCT w AS word, file, "offset" FROM (SELECT file, "offset", unnest({_TOKENS}) AS w FROM text_lines))
GROUP BY word
"""


def tagged_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Both line tables read as one input tagged by file: per file its lines, blank lines and bytes."""
    tagged = tag_tables(table(spark, folder, "patent_lines"), text_lines(spark, folder))
    return tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank("value"), 1)).alias("blank_lines"),
        F.coalesce(F.sum(line_bytes("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


TAGGED_LINE_COUNTS_SQL = """
SELECT file AS source, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\r\\f]*'))::BIGINT AS blank_lines,
       sum(strlen(value) + 1)::BIGINT AS bytes
FROM (SELECT file, value FROM patent_lines UNION ALL SELECT file, value FROM text_lines) GROUP BY file
"""


# Applies the skip patterns one after another (in table order) with a recursive CTE. A leading or
# trailing \b becomes an explicit Unicode word-boundary group (the engine's own \b is ASCII-only);
# each pattern runs twice so that matches sharing a boundary character are all removed.
WORD_COUNT_SKIP_PATTERNS_SQL = """
WITH RECURSIVE pats AS (
  SELECT row_number() OVER () AS i,
         CASE WHEN starts_with(pattern, '\\b') THEN '(^|[^\\pL\\pN\\pM_])' ELSE '()' END
         || '(?:' || regexp_replace(regexp_replace(pattern, '^\\\\b', ''), '\\\\b$', '') || ')'
         || CASE WHEN ends_with(pattern, '\\b') THEN '([^\\pL\\pN\\pM_]|$)' ELSE '()' END AS p
  FROM skip_patterns),
lines AS (SELECT row_number() OVER () AS id, lower(value) AS line FROM text_lines),
stripped(id, i, line) AS (
  SELECT id, 0, line FROM lines
  UNION ALL
  SELECT s.id, s.i + 1, regexp_replace(regexp_replace(s.line, p.p, '\\1\\2', 'g'), p.p, '\\1\\2', 'g')
  FROM stripped s JOIN pats p ON p.i = s.i + 1
)
SELECT w AS word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS w FROM stripped
      WHERE i = (SELECT count(*) FROM pats))
GROUP BY w
"""


_LOWER_TOKENS = "regexp_extract_all(lower(value), '[^ \\t\\n\\r\\f]+')"


def best_lines_for_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every word, the ``k`` lines that a text search would show first.

    The score (BM25) grows with the word's rarity and its occurrences and falls with the line's length.
    Rarity is the same for all lines of a word. Lines are thus ranked without it, every task passes on its own
    best ``k`` lines of a word, and only those meet the number of lines that hold it.
    """
    lines = text_lines(spark, folder).select("file", "offset", tokenize(lower("value")).alias("words")).withColumn("length", F.size("words"))
    total, mean = lines.where("length > 0").agg(F.count(F.lit(1)), F.avg("length")).first()
    found = lines.select("file", "offset", "length", F.explode("words").alias("word")).groupBy("word", "file", "offset", "length").agg(F.count(F.lit(1)).alias("tf"))
    weight = 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    best = Window.partitionBy("word").orderBy(F.desc("weight"), "file", "offset")
    top = found.withColumn("weight", weight).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return top.join(holding, "word").select("word", "rank", "file", "offset", (rarity * F.col("weight")).alias("score"))


BEST_LINES_FOR_WORDS_SQL = f"""
WITH l AS (SELECT file, "offset", {_LOWER_TOKENS} AS words, len(words) AS length FROM text_lines),
a AS (SELECT count(*) AS n, avg(length) AS mean FROM l WHERE length > 0),
t AS (SELECT word, file, "offset", length, count(*) AS tf FROM (SELECT file, "offset", length, unnest(words) AS word FROM l) GROUP BY ALL),
s AS (
  SELECT *, 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean)) AS weight, count(*) OVER (PARTITION BY word) AS df, n FROM t, a
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY weight DESC, file, "offset")::INT AS rank, file, "offset",
       ln(1 + (n - df + 0.5) / (df + 0.5)) * weight AS score
FROM s QUALIFY rank <= 10
"""


def word_collocations(spark: SparkSession, folder: str, least: float = 10.83) -> DataFrame:
    """Word pairs that stand next to each other more often than chance explains.

    The score is the log-likelihood ratio of the pair against independent words; 10.83 is reached by
    chance once in a thousand. Pairs are counted in the tasks that read them, and words from those counts.
    """
    words = text_lines(spark, folder).select(tokenize(lower("value")).alias("w")).where(F.size("w") > 1)
    pairs = words.select(F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w")).alias("second"))).alias("p"))
    counts = pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n"))
    total = pairs.count()
    firsts = counts.groupBy("first").agg(F.sum("n").alias("r"))
    seconds = counts.groupBy("second").agg(F.sum("n").alias("c"))
    n, r, c = (F.col(x).cast("double") for x in "nrc")

    def term(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (term(n, r * c / total) + term(r - n, r * (total - c) / total) + term(c - n, (total - r) * c / total) + term(total - r - c + n, (total - r) * (total - c) / total))
    met = counts.where("n >= 2").join(firsts, "first").join(seconds, "second")
    scored = met.select("first", "second", "n", (r * c / total).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= least))


WORD_COLLOCATIONS_SQL = f"""
WITH l AS (SELECT {_LOWER_TOKENS} AS w FROM text_lines),
p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM l WHERE len(w) > 1),
k AS (SELECT first, second, count(*)::DOUBLE AS n FROM p GROUP BY ALL),
x AS (SELECT *, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS c, sum(n) OVER () AS t FROM k),
s AS (
  SELECT first, second, n::BIGINT AS n, r * c / t AS expected,
         2 * (n * ln(n / (r * c / t))
              + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (t - c) / t)) ELSE 0 END
              + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((t - r) * c / t)) ELSE 0 END
              + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) / ((t - r) * (t - c) / t)) ELSE 0 END) AS score
  FROM x
)
SELECT first, second, n, expected, score FROM s WHERE n >= 2 AND n > expected AND score >= 10.83
"""
