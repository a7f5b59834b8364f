"""From raw documents to packed training sequences.

Each stage takes all that the stage before it kept. Every result is written as Parquet and read
back, so a stage can be repeated alone and no later step depends on a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.language import UNKNOWN, fit_languages, identify_languages
from quire.llm.packing import pack_documents
from quire.llm.repeats import remove_repeats
from quire.llm.shingle_join import similar_documents
from quire.llm.storage import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ROW = "row_id"  # another number for every row, as ids can be missing or repeated


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language: texts without letters go, missing language labels are filled in.

    Rows are numbered here; the numbers hold once the result is written.
    """
    found = identify_languages(docs.select(COLUMNS), fit_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS, F.monotonically_increasing_id().alias(ROW))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles: that with the smallest id."""
    groups = similar_documents(docs, words=5, percent=80, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    turn = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)  # documents without id come last
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(turn)[ROW].alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(*COLUMNS, ROW)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that occurred earlier; documents of nothing else go."""
    found = remove_repeats(docs, length=100, as_text=True, row_col=ROW).select(ROW, F.col("kept").alias("text"), (F.size("spans") > 0).alias("cut"))
    found = found.where(~F.col("cut") | F.col("text").rlike(r"\S"))
    rest = docs.select(ROW, "doc_id", "lang", "source")
    return found.join(rest, ROW).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents in sequences of at most 2,048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language identification", identified),
    ("n-gram similarity join", distinct),
    ("repeated passages", without_repeats),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
