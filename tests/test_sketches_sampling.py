"""Approximate jobs within their stated error against exact answers, and the sampling laws."""

import math
import os

from pyspark.sql import functions as F

from quire.operators import records, sketches
from quire.plans import citations as C
from quire.plans import corpus as T
from quire.plans import patents as P


def test_approx_distinct_cited_within_5_percent(spark, small):
    exact = spark.read.parquet(os.path.join(small, "citations.parquet")).where("cited is not null").select("cited").distinct().count()
    est = C.approx_distinct_cited(spark, small).first()["n_distinct"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_words_per_file(spark, small):
    exact = {r["file"]: r["distinct_words"] for r in T.distinct_words_per_file(spark, small).collect()}
    est = {r["file"]: r["distinct_words"] for r in T.approx_distinct_words_per_file(spark, small).collect()}
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_approx_distinct_empty_file_gives_zero(spark):
    df = spark.createDataFrame([("a", "x y"), ("b", "  "), ("b", None)], "file string, value string")
    words = df.select("file", F.explode_outer(F.regexp_extract_all("value", F.lit(r"[^ \t\n\r\f]+"), 0)).alias("w"))
    got = {r["file"]: r["d"] for r in sketches.approx_distinct(words, "w", ["file"], name="d").collect()}
    assert got == {"a": 2, "b": 0}


def test_quantiles_rank_error(spark, small):
    rows = spark.read.parquet(os.path.join(small, "patents.parquet")).where("gyear is not null and claims is not null")
    values = {}
    for r in rows.select("gyear", "claims").collect():
        values.setdefault(r["gyear"], []).append(r["claims"])
    for r in P.approx_claims_quantiles_by_year(spark, small).collect():
        vs = sorted(values[r["gyear"]])
        n = len(vs)
        assert r["n"] == n
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert q in vs
            lo = sum(1 for v in vs if v < q)
            hi = sum(1 for v in vs if v <= q)
            # Some rank of q among equal values lies within 1% of p*n.
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_heavy_hitters_laws(spark, small):
    edges = spark.read.parquet(os.path.join(small, "citations.parquet")).where("citing is not null and cited is not null")
    n = edges.count()
    exact = {r["cited"]: r["count"] for r in edges.groupBy("cited").count().collect()}
    got = {r["cited"]: r["n_est"] for r in C.approx_top_cited(spark, small).collect()}
    for k, c in exact.items():
        if c >= 0.004 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.001 * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_heavy_hitters_among_more_values_than_tracked(spark):
    other = spark.range(100, 60_100).select(F.col("id").alias("v"))
    hot = spark.range(12_000).select(F.when(F.col("id") < 9000, 1).otherwise(2).cast("long").alias("v"))
    got = {r["v"]: r["n_est"] for r in sketches.heavy_hitters(other.union(hot), "v", 0.04).collect()}
    assert set(got) == {1, 2}
    assert 9000 <= got[1] <= 9200 and 3000 <= got[2] <= 3200


def test_random_sample_laws(spark, small):
    rows = spark.read.parquet(os.path.join(small, "citations.parquet"))
    n = rows.count()
    a = C.random_sample_citations(spark, small, seed=7)
    b = C.random_sample_citations(spark, small, seed=7)
    c = C.random_sample_citations(spark, small, seed=8)
    ka = sorted(map(tuple, a.collect()), key=repr)
    assert ka == sorted(map(tuple, b.collect()), key=repr)
    assert ka != sorted(map(tuple, c.collect()), key=repr)
    assert abs(len(ka) - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    # The output is a sub-multiset of the input.
    pool = {}
    for r in rows.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for t in ka:
        pool[t] -= 1
        assert pool[t] >= 0


def test_random_sample_does_not_depend_on_file_splits(spark, small):
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(tuple, C.random_sample_citations(spark, small, seed=7).collect()), key=repr))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]


def test_keyed_sample_is_reproducible(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = {r["k"] for r in records.sample_percent(df, 10, 42, key=["k"]).collect()}
    b = {r["k"] for r in records.sample_percent(df.repartition(3), 10, 42, key=["k"]).collect()}
    assert a == b and 100 < len(a) < 300
