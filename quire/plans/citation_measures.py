"""Measures computed from citations: of single patents, and of the groups that patents belong to.

A patent's year, class, category and country are the smallest value among its rows in the patent
table. Citations are counted before they meet the patent table wherever only their number
matters, so a patent that receives a large share of them all is one row by then.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.graph import in_degree
from quire.operators.joins import join_repartition, look_up, parts_for
from quire.plans.common import table, valid_edges


def patent_facts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One row per patent number with the smallest value of each column, dealt to :func:`citation_parts` by patent."""
    rows = table(spark, folder, "patents").where(F.col("patent").isNotNull()).select("patent", *columns)
    return rows.repartition(citation_parts(spark, folder), "patent").groupBy("patent").agg(*(F.min(c).alias(c) for c in columns))


def citation_parts(spark: SparkSession, folder: str) -> int:
    return parts_for(table(spark, folder, "citations"), table(spark, folder, "patents"))


def citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return valid_edges(table(spark, folder, "citations")).select("citing", "cited")


def received(spark: SparkSession, folder: str) -> DataFrame:
    """``patent, received``: citations of each cited patent, repeats included."""
    return in_degree(citation_edges(spark, folder), "citing", "cited", "received").withColumnRenamed("cited", "patent")


# --- per patent ---------------------------------------------------------------------------------

def _neighbours(edges: DataFrame, own: str, other: str, facts: DataFrame, parts: int) -> DataFrame:
    """Per patent in ``own``: its edges, those to known patents, the spread of the others' classes, and their years.

    Edges are counted per class first, so a much cited patent is as many rows as there are classes.
    """
    there = facts.select(F.col("patent").alias(other), "gyear", "nclass", F.lit(True).alias("known"))
    per_class = look_up(edges, there, other, parts, "left").repartition(parts, own, "nclass").groupBy(own, "nclass").agg(
        F.count(F.lit(1)).alias("n"), F.count("known").alias("known"), F.count("gyear").alias("dated"), F.sum("gyear").alias("years")
    )
    classed = F.when(F.col("nclass").isNotNull(), F.col("n").cast("double"))
    return per_class.withColumnRenamed(own, "patent").repartition(parts, "patent").groupBy("patent").agg(
        F.sum("n").alias("n"), F.sum("known").alias("known"), F.sum("dated").alias("dated"), F.sum("years").alias("years"),
        (1 - F.sum(classed * classed) / (F.sum(classed) * F.sum(classed))).alias("spread"),
    )


def patent_citation_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, known share, generality, originality and mean lags of every patent, from the citations themselves.

    Generality is 1 less the sum of squared shares that classes have in the citations received, originality
    the same for citations made.
    """
    edges, facts, parts = citation_edges(spark, folder), patent_facts(spark, folder, "gyear", "nclass"), citation_parts(spark, folder)
    made, got = (
        _neighbours(edges, own, other, facts, parts).select("patent", *(F.col(c).alias(f"{own}_{c}") for c in ("n", "known", "dated", "years", "spread")))
        for own, other in (("citing", "cited"), ("cited", "citing"))
    )

    def lag(side: str, sign: int):
        n = F.col(f"{side}_dated")
        return F.when(n > 0, sign * (F.col(f"{side}_years") - n * F.col("gyear")) / n)

    return facts.join(made, "patent", "left").join(got, "patent", "left").select(
        "patent", F.coalesce("citing_n", F.lit(0)).alias("made"), F.coalesce("cited_n", F.lit(0)).alias("received"),
        (F.col("citing_known") / F.col("citing_n")).alias("known_share"),
        F.col("cited_spread").alias("generality"), F.col("citing_spread").alias("originality"),
        lag("cited", 1).alias("forward_lag"), lag("citing", -1).alias("backward_lag"),
    )


PATENT_CITATION_MEASURES_SQL = """
WITH f AS (SELECT patent, min(gyear) AS y, min(nclass) AS k FROM patents WHERE patent IS NOT NULL GROUP BY patent),
e AS (SELECT citing, cited FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL),
m AS (SELECT citing AS patent, count(*) AS n, count(f.patent) AS known, avg(o.y - f.y) AS lag
      FROM e LEFT JOIN f ON f.patent = e.cited LEFT JOIN f o ON o.patent = e.citing GROUP BY citing),
r AS (SELECT cited AS patent, count(*) AS n, avg(f.y - o.y) AS lag
      FROM e LEFT JOIN f ON f.patent = e.citing LEFT JOIN f o ON o.patent = e.cited GROUP BY cited),
g AS (SELECT patent, 1 - sum(n * n) / pow(sum(n), 2) AS spread FROM
      (SELECT cited AS patent, k, count(*) AS n FROM e JOIN f ON f.patent = citing WHERE k IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
o AS (SELECT patent, 1 - sum(n * n) / pow(sum(n), 2) AS spread FROM
      (SELECT citing AS patent, k, count(*) AS n FROM e JOIN f ON f.patent = cited WHERE k IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT f.patent, coalesce(m.n, 0)::BIGINT AS made, coalesce(r.n, 0)::BIGINT AS received, m.known / m.n::DOUBLE AS known_share,
       g.spread AS generality, o.spread AS originality, r.lag AS forward_lag, m.lag AS backward_lag
FROM f LEFT JOIN m USING (patent) LEFT JOIN r USING (patent) LEFT JOIN g USING (patent) LEFT JOIN o USING (patent)
"""


# --- per assignee and country -------------------------------------------------------------------

def h_index(members: DataFrame, values: DataFrame, group: list[str], key: str, value: str) -> DataFrame:
    """Per ``group``: its ``n`` distinct members and the largest ``h`` such that h of them have a value of h or more.

    Members are counted per value, and counts added up from the largest value down; no group is ever
    sorted member by member. Both sides are large, so the join shuffles them on ``key``.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    per_value = join_repartition(members, values, key).groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    above = F.sum("c").over(Window.partitionBy(group).orderBy(F.desc(value)))
    best = per_value.select(*group, F.least(value, above).alias("h")).groupBy(group).agg(F.max("h").alias("h"))
    return sizes.join(best, group, "left").select(*group, "n", F.coalesce("h", F.lit(0)).alias("h"))


def citation_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """The h-index of every assignee and every country: h of its patents were cited at least h times each."""
    owners = F.array(
        F.struct(F.lit("assignee").alias("kind"), F.col("assignee").cast("string").alias("name")),
        F.struct(F.lit("country").alias("kind"), F.col("country").alias("name")),
    )
    rows = table(spark, folder, "patents").where(F.col("patent").isNotNull())
    members = rows.select("patent", F.explode(owners).alias("o")).select("patent", "o.*").where(F.col("name").isNotNull()).distinct()
    return h_index(members, received(spark, folder), ["kind", "name"], "patent", "received").withColumnRenamed("n", "n_patents")


CITATION_H_INDEX_SQL = """
WITH r AS (SELECT cited AS patent, count(*) AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
m AS (
  SELECT DISTINCT 'assignee' AS kind, assignee::VARCHAR AS name, patent FROM patents WHERE patent IS NOT NULL AND assignee IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'country', country, patent FROM patents WHERE patent IS NOT NULL AND country IS NOT NULL
), x AS (
  SELECT kind, name, coalesce(n, 0) AS n, row_number() OVER (PARTITION BY kind, name ORDER BY coalesce(n, 0) DESC) AS place
  FROM m LEFT JOIN r USING (patent)
)
SELECT kind, name, count(*)::BIGINT AS n_patents, count(*) FILTER (WHERE n >= place)::BIGINT AS h FROM x GROUP BY kind, name
"""


def citation_impact_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's mean citations per patent, relative to all patents of the same grant year and category.

    Patents that nobody cites count in the means; patents without year or category are left out.
    """
    facts = patent_facts(spark, folder, "gyear", "cat").where(F.col("gyear").isNotNull() & F.col("cat").isNotNull())
    counted = facts.join(received(spark, folder), "patent", "left").select("patent", "gyear", "cat", F.coalesce("received", F.lit(0)).alias("received"))
    cohorts = counted.groupBy("gyear", "cat").agg(F.avg("received").alias("usual")).where("usual > 0")
    countries = table(spark, folder, "patents").where(F.col("patent").isNotNull() & F.col("country").isNotNull()).select("patent", "country").distinct()
    return (
        counted.join(cohorts, ["gyear", "cat"]).select("patent", (F.col("received") / F.col("usual")).alias("impact"))
        .join(countries, "patent").groupBy("country").agg(F.count(F.lit(1)).alias("n_patents"), F.avg("impact").alias("mean_impact"))
    )


CITATION_IMPACT_BY_COUNTRY_SQL = """
WITH r AS (SELECT cited AS patent, count(*) AS n FROM citations WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY cited),
f AS (SELECT patent, min(gyear) AS y, min(cat) AS k FROM patents WHERE patent IS NOT NULL GROUP BY patent),
i AS (SELECT patent, coalesce(n, 0) / nullif(avg(coalesce(n, 0)) OVER (PARTITION BY y, k), 0) AS impact
      FROM f LEFT JOIN r USING (patent) WHERE y IS NOT NULL AND k IS NOT NULL)
SELECT country, count(*)::BIGINT AS n_patents, avg(impact) AS mean_impact
FROM (SELECT DISTINCT patent, country FROM patents WHERE country IS NOT NULL) JOIN i USING (patent)
WHERE impact IS NOT NULL GROUP BY country
"""


# --- per class and year -------------------------------------------------------------------------

def bursts(gains: list[float], cost: float) -> list[tuple[int, int]]:
    """The separate runs ``(first, last)`` of ``gains`` with the largest sum, each run costing ``cost``.

    Of equally good choices the one with fewer members counts.
    """
    # Best sum, members taken (negative) and runs so far, outside a run and inside one.
    outside, inside = (0.0, 0, ()), (-math.inf, 0, ())
    for i, gain in enumerate(gains):
        start = (outside[0] - cost, outside[1], (*outside[2], (i, i)))
        go_on = (inside[0], inside[1], (*inside[2][:-1], (inside[2][-1][0], i))) if inside[2] else inside
        outside = max(outside, inside, key=lambda x: x[:2])
        total, members, runs = max(start, go_on, key=lambda x: x[:2])
        inside = (total + gain, members - 1, runs)
    return list(max(outside, inside, key=lambda x: x[:2])[2])


def citation_bursts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a class draws far more of all citations than usual, by a model with two states.

    In a burst the odds that a citation goes to the class are twice its usual ones. The bursts of a
    class are the runs of years that this explains best; entering a burst costs the logarithm of the
    number of years. Citations are counted per year and cited patent before classes are looked up.
    """
    facts = patent_facts(spark, folder, "gyear", "nclass")
    years = facts.where(F.col("gyear").isNotNull()).select(F.col("patent").alias("citing"), F.col("gyear").alias("year"))
    classes = facts.where(F.col("nclass").isNotNull()).select(F.col("patent").alias("cited"), "nclass")
    parts = citation_parts(spark, folder)
    dated = look_up(citation_edges(spark, folder), years, "citing", parts).select("year", "cited")
    per_patent = dated.repartition(parts, "year", "cited").groupBy("year", "cited").agg(F.count(F.lit(1)).alias("n"))
    counts = look_up(per_patent, classes, "cited", parts).groupBy("nclass", "year").agg(F.sum("n").alias("n"))
    # One row per grant year.
    totals = {r["year"]: r["n"] for r in counts.groupBy("year").agg(F.sum("n").alias("n")).collect()}
    order = sorted(totals)

    def find(group: pd.DataFrame) -> pd.DataFrame:
        own = dict(zip(group["year"], group["n"]))
        usual = math.log1p(sum(own.values()) / sum(totals.values()))
        gains = [own.get(y, 0) * math.log(2) - totals[y] * usual for y in order]
        rows = [
            (group["nclass"].iat[0], order[a], order[b], sum(own.get(y, 0) for y in order[a : b + 1]), math.fsum(gains[a : b + 1]))
            for a, b in bursts(gains, math.log(len(order)))
        ]
        return pd.DataFrame(rows, columns=["nclass", "first_year", "last_year", "n_citations", "strength"])

    return counts.groupBy("nclass").applyInPandas(find, "nclass int, first_year int, last_year int, n_citations long, strength double")


# --- controls -----------------------------------------------------------------------------------

def nearest_in_class(facts: DataFrame, bits: int = 16, parts: int | None = None) -> DataFrame:
    """``patent, control``: the other patent of the same class with the nearest number, the smaller of two as near.

    Numbers are dealt to ranges, so a class with many patents is spread over tasks. Within a range the
    neighbours are the rows before and after; at its ends they come from the next range in use.
    """
    dealt = facts.select("nclass", F.shiftright("patent", bits).alias("range"), "patent")
    dealt = dealt.repartition(parts or facts.sparkSession.sparkContext.defaultParallelism, "nclass", "range")
    along = Window.partitionBy("nclass").orderBy("range")
    ends = dealt.groupBy("nclass", "range").agg(F.min("patent").alias("low"), F.max("patent").alias("high")).select(
        "nclass", "range", F.lag("high").over(along).alias("before"), F.lead("low").over(along).alias("after")
    )
    within = Window.partitionBy("nclass", "range").orderBy("patent")
    near = dealt.withColumns({"below": F.lag("patent").over(within), "above": F.lead("patent").over(within)}).join(ends, ["nclass", "range"])
    below, above = F.coalesce("below", "before"), F.coalesce("above", "after")
    control = F.when(above.isNull() | (F.col("patent") - below <= above - F.col("patent")), below).otherwise(above)
    return near.select("patent", control.alias("control")).where(F.col("control").isNotNull())


def citation_home_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often patents are cited from their own country than a similar citing patent would suggest.

    Each citing patent is compared with its control, the patent nearest in number within its class.
    """
    facts = patent_facts(spark, folder, "country", "nclass").where(F.col("country").isNotNull() & F.col("nclass").isNotNull())
    places, parts = facts.select("patent", "country"), citation_parts(spark, folder)
    near = look_up(nearest_in_class(facts, parts=parts), places.withColumnRenamed("country", "home"), "patent", parts)
    pairs = (
        look_up(near, places.select(F.col("patent").alias("control"), F.col("country").alias("control_home")), "control", parts)
        .select(F.col("patent").alias("citing"), "home", "control_home").repartition(parts, "citing")
    )
    ends = ["cited", "home", "control_home"]
    per_patent = (
        look_up(citation_edges(spark, folder).where("citing <> cited"), pairs, "citing", parts).select(ends)
        .repartition(parts, *ends).groupBy(ends).agg(F.count(F.lit(1)).alias("n"))
    )
    met = look_up(per_patent, places.withColumnRenamed("patent", "cited"), "cited", parts)

    def share(column: str):
        return F.sum(F.when(F.col(column) == F.col("country"), F.col("n")).otherwise(0)) / F.sum("n")

    found = met.groupBy("country").agg(F.sum("n").alias("n_citations"), share("home").alias("home_share"), share("control_home").alias("control_share"))
    return found.withColumn("excess", F.col("home_share") - F.col("control_share"))


CITATION_HOME_BIAS_SQL = """
WITH f AS (SELECT patent, min(country) AS c, min(nclass) AS k FROM patents WHERE patent IS NOT NULL GROUP BY patent
           HAVING min(country) IS NOT NULL AND min(nclass) IS NOT NULL),
n AS (SELECT patent, c, lag(patent) OVER w AS a, lead(patent) OVER w AS b FROM f WINDOW w AS (PARTITION BY k ORDER BY patent)),
p AS (SELECT patent, c, CASE WHEN b IS NULL OR patent - a <= b - patent THEN a ELSE b END AS control FROM n),
x AS (SELECT d.c AS country, p.c AS home, q.c AS other FROM citations e
      JOIN p ON p.patent = e.citing JOIN f q ON q.patent = p.control JOIN f d ON d.patent = e.cited WHERE citing <> cited)
SELECT country, count(*)::BIGINT AS n_citations, avg((home = country)::INT) AS home_share, avg((other = country)::INT) AS control_share,
       avg((home = country)::INT) - avg((other = country)::INT) AS excess
FROM x GROUP BY country
"""
