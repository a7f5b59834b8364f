"""Streaming jobs: word count, citations received, daily orders and incremental patent loading.

All of them read a folder where new files appear, keep their progress (which files were read, and
any aggregation state) in a checkpoint folder, and update a result table after every micro-batch.
Stopping and restarting a job with the same checkpoint resumes where it stopped: no file is read
twice and no row is lost or counted twice. ``trigger(availableNow=True)`` processes everything that
has arrived in bounded batches and stops, which suits scheduled runs; without it the job keeps
running and picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import parse_day_month_year
from quire.operators import text
from quire.sources.delimited import PATENT_SCHEMA, parse_patent_lines
from quire.streaming.tables import append_batch, append_counted, counted_rows, latest_values, summed_values

LINES_SCHEMA = "file string, offset bigint, value string"
CITATIONS_SCHEMA = "citing bigint, cited bigint"
ORDERS_SCHEMA = "c_id bigint, name string, price double, date_t string"


def _source(spark: SparkSession, folder: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(writer, checkpoint: str, available_now: bool, query_name: str | None = None):
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_word_count(spark: SparkSession, source: str, checkpoint: str, result: str,
                      files_per_batch: int = 1, available_now: bool = True):
    """Token counts over all lines that arrive in ``source``; changed counts are appended to the
    result table after each batch, and the latest one of a word counts. Counting state lives in the checkpoint's state store."""
    lines = _source(spark, source, LINES_SCHEMA, files_per_batch)
    counts = text.word_count(lines, "value")
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, i: append_batch(batch, result, i))
    return _run(writer, checkpoint, available_now)


def word_count_result(spark: SparkSession, result: str) -> DataFrame:
    return latest_values(spark, result, "word", "word string, n bigint")


def stream_cite_count(spark: SparkSession, source: str, checkpoint: str, result: str,
                      files_per_batch: int = 1, available_now: bool = True):
    """Citations received per cited patent over citation rows arriving in any order; rows with a
    NULL cited are not counted, late rows count like any other."""
    rows = _source(spark, source, CITATIONS_SCHEMA, files_per_batch).where(F.col("cited").isNotNull())
    counts = rows.groupBy("cited").agg(F.count(F.col("citing")).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, i: append_batch(batch, result, i))
    return _run(writer, checkpoint, available_now)


def cite_count_result(spark: SparkSession, result: str) -> DataFrame:
    return latest_values(spark, result, "cited", "cited bigint, n bigint")


def stream_orders_per_day(spark: SparkSession, source: str, checkpoint: str, result: str, quarantine: str,
                          files_per_batch: int = 1, available_now: bool = True):
    """Daily order count and revenue over arriving order rows.

    Each batch sets its invalid-date rows aside in the quarantine and appends what it adds to each
    day to the result, so a row dated long before its neighbours still lands in its own
    day and no aggregation state has to be kept or expired.
    """
    rows = _source(spark, source, ORDERS_SCHEMA, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("order_date", parse_day_month_year("date_t"))
        append_counted(dated.where(F.col("order_date").isNull()).drop("order_date"), quarantine, batch_id)
        daily = dated.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
            F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
        )
        append_batch(daily, result, batch_id)

    return _run(rows.writeStream.foreachBatch(per_batch), checkpoint, available_now)


ORDERS_PER_DAY_RESULT = "order_date date, n_orders bigint, revenue double"


def quarantined_orders(spark: SparkSession, quarantine: str) -> DataFrame:
    return counted_rows(spark, quarantine, ORDERS_SCHEMA)


def orders_per_day_result(spark: SparkSession, result: str) -> DataFrame:
    return summed_values(spark, result, "order_date", ORDERS_PER_DAY_RESULT, ["n_orders", "revenue"])


DELIVERY = "source string, delivery string, delivered timestamp"


def incremental_patent_load(spark: SparkSession, source: str, checkpoint: str, table: str,
                            files_per_batch: int = 1, available_now: bool = True):
    """Appends newly delivered raw patent files to the typed patent table.

    ``source`` matches folders, one per delivery. Spark's file source and file sink record what was read
    and written together, so a restart after a stop neither skips nor repeats rows. Each row names its
    source file and delivery, by which :func:`patent_table` tells a file that was delivered again.
    """
    lines = _source(spark, source, LINES_SCHEMA, files_per_batch).select(
        "value", F.col("file").alias("source"), F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("delivery"),
        F.col("_metadata.file_modification_time").alias("delivered"),
    )
    parsed = parse_patent_lines(lines, keep=("source", "delivery", "delivered"))
    return _run(parsed.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def patent_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows. Of a source file that came with several deliveries, the first one counts."""
    rows = spark.read.schema(f"{DELIVERY}, {PATENT_SCHEMA}").parquet(table)
    first = rows.groupBy("source", "delivery").agg(F.min("delivered").alias("delivered")).groupBy("source").agg(
        F.min(F.struct("delivered", "delivery")).alias("first")
    )
    return rows.join(first.select("source", F.col("first.delivery").alias("delivery")), ["source", "delivery"]).drop("delivery", "delivered")
