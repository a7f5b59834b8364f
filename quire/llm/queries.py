"""The operators of this subpackage applied to whole tables, one function per job.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    attention_lm,
    fingerprints,
    language,
    packing,
    repeats,
    sharding,
    shingle_join,
    url_rules,
    vector_graph,
    vector_links,
)
from quire.sources.tables import read_table

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold per id, the same in every run."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards that hold nearly equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), capacity=2048)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to others of its label at a cosine of 0.98 or more, and the row to keep."""
    return vector_links.linked_vectors(read_table(spark, folder, "embeddings"), similarity=0.98)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share 85 percent of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps after removing runs of 100 bytes that occurred earlier in the corpus."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"), length=100)
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, that of an edited version, their likeness, and the group of its near copies."""
    docs = read_table(spark, folder, "documents")
    groups = fingerprints.fingerprint_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return fingerprints.compare_with_edits(docs).join(groups, "doc_id", "left")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under the attention model and the word model, learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 10) == 0, F.lit(False))
    return attention_lm.score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_graph.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
