"""A stored table of clean citation edges that new deliveries are added to.

The table holds every edge once, with the name of the delivery that brought it. A delivery appends
only edges that the table lacks. As the table is a set, applying a delivery again adds nothing, and a run
that stopped half way is finished by running it again. Deliveries are applied one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.validation import split_by, write_quarantine
from quire.plans.common import table
from quire.session import fresh_dir
from quire.sources.delimited import parse_fields

EDGE = ["citing", "cited"]
STORE_SCHEMA = "citing bigint, cited bigint, delivery string"


def fault() -> Column:
    """Why ``citing, cited`` is no usable edge, NULL if it is one."""
    missing = F.col("citing").isNull() | F.col("cited").isNull()
    return F.when(missing, "null_field").when(F.col("citing") == F.col("cited"), "self_citation")


def read_edges(spark: SparkSession, store: str) -> DataFrame:
    """All edges of the table and the delivery that brought each."""
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def create_store(edges: DataFrame, store: str, name: str = "loaded") -> str:
    """Starts the table in the new folder ``store`` with the distinct usable ones of ``edges``."""
    clean = edges.select(EDGE).where(fault().isNull()).distinct()
    clean.withColumn("delivery", F.lit(name)).write.mode("errorifexists").parquet(store)
    return store


def add_lines(store: str, lines: DataFrame, name: str, out: str) -> DataFrame:
    """Adds raw ``citing,cited`` lines to the table and returns the report, one row ``new, known, unusable``.

    ``lines`` has the columns ``file, offset, value``. Those without a usable edge are written to
    ``out/unusable`` with file, offset and reason, the report to ``out/report``; ``out`` is a new folder. The
    delivered edges are compared with the table once, and the result is kept in ``out/edges``, from
    which the new ones are appended.
    """
    spark = lines.sparkSession
    rows = parse_fields(lines, [(c, "bigint") for c in EDGE], keep=["file", "offset"]).withColumn("reason", fault())
    good, bad = split_by(rows, F.col("reason").isNull())
    write_quarantine(bad.select("file", "offset", "reason"), f"{out}/unusable")
    known = read_edges(spark, store).select(*EDGE, F.lit(True).alias("known"))
    compared = good.select(EDGE).distinct().join(known, EDGE, "left").select(*EDGE, F.col("known").isNull().alias("is_new"))
    compared.write.mode("errorifexists").parquet(f"{out}/edges")
    delivered = spark.read.schema("citing bigint, cited bigint, is_new boolean").parquet(f"{out}/edges")
    delivered.where("is_new").select(*EDGE, F.lit(name).alias("delivery")).write.mode("append").parquet(store)
    unusable = spark.read.schema("reason string").parquet(f"{out}/unusable").agg(F.count(F.lit(1)).alias("unusable"))
    report = delivered.agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("known")).crossJoin(unusable)
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.schema(report.schema).parquet(f"{out}/report")


def add_citation_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Brings the delivered ``citation_lines`` into a table of the clean ``citations``.

    Returns every edge of the table and whether the delivery brought it.
    """
    base = out or fresh_dir(spark, "citation-delivery")
    store = create_store(table(spark, folder, "citations"), f"{base}/table")
    add_lines(store, table(spark, folder, "citation_lines"), "delivered", f"{base}/delivered")
    return read_edges(spark, store).select(*EDGE, (F.col("delivery") == "delivered").alias("is_new"))


ADD_CITATION_DELIVERY_SQL = """
WITH old AS (SELECT DISTINCT citing, cited FROM citations WHERE citing <> cited),
l AS (SELECT string_split(value, ',')[1] AS a, string_split(value, ',')[2] AS b FROM citation_lines),
new AS (
  SELECT DISTINCT try_cast(a AS BIGINT) AS citing, try_cast(b AS BIGINT) AS cited FROM l
  WHERE regexp_full_match(a, '-?[0-9]+') AND regexp_full_match(b, '-?[0-9]+') AND try_cast(a AS BIGINT) <> try_cast(b AS BIGINT)
)
SELECT citing, cited, false AS is_new FROM old
UNION ALL
SELECT citing, cited, true AS is_new FROM new ANTI JOIN old USING (citing, cited)
"""
