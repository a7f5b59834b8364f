"""User functions, combiners and external commands agree with their built-in twins."""

import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from quire.operators import custom
from quire.plans import patent_lines as L
from quire.plans import user_code as U


def test_map_records_setup_and_flush(spark):
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("v"))

    def per_batch(batch, state):
        state["n"] += len(batch)
        return pd.DataFrame({"kind": ["row"] * len(batch), "v": batch["v"] * 2})

    out = custom.map_records(df, per_batch, "kind string, v bigint", setup=lambda: {"n": 0},
                             flush=lambda s: pd.DataFrame({"kind": ["count"], "v": [s["n"]]}))
    rows = out.collect()
    assert sorted(r["v"] for r in rows if r["kind"] == "row") == [2 * i for i in range(100)]
    counts = [r["v"] for r in rows if r["kind"] == "count"]
    assert len(counts) == 4 and sum(counts) == 100


def test_map_rows_zero_or_more(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")
    out = custom.map_rows(df, lambda r, s: [(w,) for w in r.line.split()], "word string")
    assert sorted(r["word"] for r in out.collect()) == ["a", "b", "c"]


def test_reduce_groups_streams_batches(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (2, 1)], "k bigint, v bigint")

    def fn(key, batches):
        for b in batches:
            yield pd.DataFrame({"k": [key[0]] * len(b), "v": b["v"].cumsum()})

    got = sorted(tuple(r) for r in custom.reduce_groups(df, "k", fn, "k bigint, v bigint").collect())
    assert got[0][0] == 1 and got[-1] == (2, 1)


def test_combine_reduce_same_with_and_without_combiner(spark, small):
    a = {r["country"]: r["mean_claims"] for r in U.user_combine_reduce_function(spark, small, True).collect()}
    b = {r["country"]: r["mean_claims"] for r in U.user_combine_reduce_function(spark, small, False).collect()}
    want = {r["country"]: r["mean_claims"] for r in L.average_claims_by_country(spark, small).collect()}
    assert set(a) == set(b) == set(want)
    for k in want:
        assert abs(a[k] - want[k]) < 1e-9 and abs(b[k] - want[k]) < 1e-9


def test_user_record_function_equals_top_k(spark, small):
    assert [tuple(r) for r in U.user_record_function(spark, small).collect()] == \
        [tuple(r) for r in L.top_k_claims(spark, small).collect()]


def test_pipe_map_and_reduce(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("b", 1), ("c", None)], "k string, one bigint")
    mapped = custom.pipe_map(df, ["cat"], "k string, one string")
    assert sorted((r["k"], r["one"]) for r in mapped.collect()) == [("a", "1"), ("b", "1"), ("b", "1"), ("c", None)]
    ones = df.where("one is not null")
    summed = custom.pipe_reduce(ones, "k", ["python3", "-c", U.SUM_ADJACENT], "k string, n bigint",
                                combiner=["python3", "-c", U.SUM_ADJACENT])
    assert sorted(tuple(r) for r in summed.collect()) == [("a", 1), ("b", 2)]


def test_external_command_reduce_on_table(spark, small):
    got = {r["cited"]: r["n"] for r in U.external_command_reduce(spark, small).collect()}
    edges = spark.read.parquet(os.path.join(small, "citations.parquet")).where("citing is not null and cited is not null")
    want = {r["cited"]: r["count"] for r in edges.groupBy("cited").count().collect()}
    assert got == want


def test_group_function_in_one_pass(spark):
    """Groups run over batch borders, share their tasks' batches, and keep NULL and NaN keys as groups of their own."""
    rows = [(float(i % 40), i % 3, i) for i in range(3000)] + [(None, 1, 5), (None, 1, 6), (None, None, 7), (float("nan"), 1, 8), (float("nan"), 1, 9)]
    df = spark.createDataFrame(rows, "k double, l int, v bigint")

    def total(key, batches):
        found = [v for b in batches for v in b.column("v").to_pylist()]
        yield pa.RecordBatch.from_pydict({"k": pa.array([str(key[0].as_py())]), "l": pa.array([key[1].as_py()], pa.int32()), "n": [len(found)], "total": [sum(found)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = custom.reduce_groups_arrow(df, ["k", "l"], total, "k string, l int, n bigint, total bigint")
        got = sorted((tuple(r) for r in out.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for k, l, v in rows:
        n, s = want.get((str(k), l), (0, 0))
        want[str(k), l] = n + 1, s + v
    assert got == sorted(((*k, *v) for k, v in want.items()), key=repr)
    assert "MapInArrow" in out._jdf.queryExecution().toString()  # no exchange with Python for each group
