import math

import pytest
from pyspark.sql import functions as F

from quire.operators import aggregates, custom, graph, histograms, joins, ordering, records, text
from quire.plans import citations


def test_invert_index_keeps_duplicates_and_sorts(spark):
    edges = spark.createDataFrame([(10, 1), (9, 1), (9, 1), (9, 2), (None, 2), (3, None)], "src bigint, dst bigint")
    got = {r["dst"]: r["sources"] for r in graph.invert_index(edges, "src", "dst").collect()}
    assert got == {1: [9, 9, 10], 2: [9]}


def test_invert_index_hot_key_spans_buckets(spark):
    # One key with values spread over many value-range buckets must still come back fully sorted.
    rows = [(v, 7) for v in range(100_000, 0, -997)] + [(5, 8)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    got = {r["dst"]: r["sources"] for r in graph.invert_index(edges, "src", "dst", bucket_bits=8).collect()}
    assert got[7] == sorted(v for v, _ in rows[:-1])
    assert got[8] == [5]


def test_frequency_histogram_and_running_count(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (3,)], "v bigint")
    hist = {(r["v"], r["n"]) for r in histograms.frequency_histogram(df, "v").collect()}
    assert hist == {(1, 3), (3, 1)}
    run = sorted(tuple(r) for r in graph.running_count_by_key(df, "v", chunk_rows=2).collect())
    assert run == [(1, 1), (1, 2), (1, 3), (3, 1)]


def test_running_count_large_key_in_chunks(spark):
    df = spark.range(0, 1000).select(F.lit(42).cast("bigint").alias("k"))
    got = sorted(r["running"] for r in graph.running_count_by_key(df, "k", chunk_rows=64).collect())
    assert got == list(range(1, 1001))


def test_average_partials_merge_is_not_mean_of_means(spark):
    rows = [("a", 1.0, "s1"), ("a", 2.0, "s1"), ("a", 3.0, "s1"), ("a", 10.0, "s2")]
    df = spark.createDataFrame(rows, "k string, v double, shard string")
    partials = aggregates.average_partials(df, "k", "v", "shard")
    merged = aggregates.average_merge(partials, "k").first()["mean"]
    assert merged == 4.0
    mean_of_means = partials.agg(F.avg("mean")).first()[0]
    assert mean_of_means == 6.0
    assert aggregates.average_by_attribute(df, "k", "v").first()["mean"] == 4.0


def test_value_histogram_upper_median(spark):
    rows = [("k", "a")] + [("k", "b")] * 2 + [("k", "c")] * 3 + [("k", "d")] * 10
    df = spark.createDataFrame(rows, "key string, v string")
    r = aggregates.value_histogram(df, "key", "v").first()
    assert (r["n_unique"], r["min_count"], r["median_count"], r["max_count"]) == (4, 1, 3, 10)
    assert r["mean_count"] == 4.0
    assert round(r["stddev_count"], 6) == 3.535534


def test_named_aggregators_and_unknown_name(spark):
    df = spark.createDataFrame([("y", 2.7, "b"), ("y", 1.2, "a"), ("y", None, None)], "k string, v double, s string")
    out = aggregates.aggregate_by_name(
        df, "k", {"ds": ("DoubleValueSum", "v"), "ls": ("LongValueSum", "v"), "mx": ("LongValueMax", "v"),
                  "mn": ("LongValueMin", "v"), "smax": ("StringValueMax", "s"), "smin": ("StringValueMin", "s"),
                  "u": ("UniqValueCount", "s"), "n": ("RowCount", None)}
    ).first()
    assert math.isclose(out["ds"], 3.9)
    assert (out["ls"], out["mx"], out["mn"], out["smax"], out["smin"], out["u"], out["n"]) == (3, 2, 1, "b", "a", 2, 3)
    with pytest.raises(ValueError):
        aggregates.aggregate_by_name(df, "k", {"x": ("NoSuchAggregator", "v")})


def test_top_k_numeric_not_text(spark):
    df = spark.createDataFrame([(100,), (9,), (10,), (50,), (None,)], "v bigint")
    got = [tuple(r) for r in ordering.top_k(df, "v", 3).collect()]
    assert got == [(100, 1), (50, 2), (10, 3)]


def test_max_of_nothing_is_null(spark):
    df = spark.createDataFrame([("x",)], "v string")
    valid = records.filter_valid_numeric(df, "v", "digits").select(F.col("v").cast("bigint").alias("v"))
    assert aggregates.attribute_max(valid, "v").first()[0] is None


def test_range_filter_inclusive(spark):
    df = spark.createDataFrame([(1979,), (1980,), (2000,), (2001,)], "y int")
    assert [r[0] for r in records.filter_range(df, "y", 1980, 2000).collect()] == [1980, 2000]


def test_chain_filters_aggregate_rekey(spark):
    rows = [("US", 1980, 4), ("US", 2000, 6), ("US", 1990, None), ("US", 1979, 9), ("JP", 1990, 7)]
    df = spark.createDataFrame(rows, "country string, year int, claims bigint")
    out = custom.chain(
        df,
        lambda d: records.filter_in_list(d, "country", ["US", "RU", "FR", "GB"]),
        lambda d: records.filter_range(d, "year", 1980, 2000),
        lambda d: d.groupBy("country").agg(F.coalesce(F.sum("claims"), F.lit(0)).alias("total"),
                                           F.count("claims").alias("n")),
        lambda d: records.rekey_by_measure(d, "country", "total", "n"),
    )
    assert [tuple(r) for r in out.collect()] == [(10, "US:10,2")]


def test_word_count_variants_and_total(spark):
    df = spark.createDataFrame([("Red fish, red fish.",)], "value string")
    plain = {r["word"]: r["n"] for r in text.word_count(df).collect()}
    assert plain == {"Red": 1, "fish,": 1, "red": 1, "fish.": 1}
    folded = {r["word"]: r["n"] for r in text.word_count(df, case_sensitive=False, skip_patterns=["[.,]"]).collect()}
    assert folded == {"red": 2, "fish": 2}
    assert df.agg(text.token_total(df)).first()[0] == 4


def test_text_stats(spark):
    df = spark.createDataFrame([("a b",), ("é",)], "value string")
    assert tuple(text.text_stats(df).first()) == (2, 3, 7)


def test_percent_change_zero_base(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0)], "y int, v double")
    assert [r["growth"] for r in ordering.percent_change_from_first(df, "y", "v").collect()] == [None, None]


def test_percent_change_recorded_years(spark):
    rows = [(1975, 638042.0), (1976, 660311.0), (1979, 502582.0), (1998, 2273284.0)]
    df = spark.createDataFrame(rows, "year int, total double")
    got = {r["year"]: r["growth"] for r in ordering.percent_change_from_first(df, "year", "total").collect()}
    assert got == {1975: 0.0, 1976: 3.49, 1979: -21.231, 1998: 256.291}


def test_average_merge_recorded_years(spark):
    rows = [(1975, 638042.0, 71187), (1976, 660311.0, 70186), (1979, 502582.0, 48838), (1998, 2273284.0, 147509)]
    df = spark.createDataFrame(rows, "year int, total double, n bigint")
    got = {r["year"]: r["mean"] for r in aggregates.average_merge(df, "year").collect()}
    assert got == {1975: 8.962900529591076, 1976: 9.408015843615535, 1979: 10.29079814898235,
                   1998: 15.411154573619237}


def test_joins_recorded_result(spark):
    customers = spark.createDataFrame([(i, f"name{i}", f"555-{i}") for i in range(1, 5)], "c_id int, name string, phone string")
    orders = spark.createDataFrame(
        [(3, "A", 12.95, "02-Jun-2009"), (1, "B", 88.25, "20-May-2009"), (2, "C", 32.45, "30-Nov-2008"),
         (3, "D", 25.67, "22-Jan-2010"), (None, "E", 1.0, "01-Jan-2009")],
        "c_id int, order string, price double, date_t string",
    )
    expect = {(1, "B"), (2, "C"), (3, "A"), (3, "D")}
    for strategy in (None, "merge", "broadcast", "shuffle_hash"):
        got = {(r["c_id"], r["order"]) for r in joins.equi_join(customers, orders, "c_id", "inner", strategy).collect()}
        assert got == expect
    left = {(r["c_id"], r["order"], r["price"]) for r in joins.join_left_outer(customers, orders, "c_id").collect()}
    assert (4, None, None) in left and len(left) == 5


def test_repartition_join_plans_sort_merge(spark):
    a = spark.range(10).withColumnRenamed("id", "k")
    b = spark.range(10).withColumnRenamed("id", "k")
    plan = joins.join_repartition(a, b, "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_binned_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (11,)], "k bigint")
    rows = sorted(tuple(r) for r in histograms.binned_histogram(df, "k", 10).collect())
    counts = [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows == [(b, 1.0 + b, 2.0 + b, counts[b]) for b in range(10)]
    same = histograms.binned_histogram(spark.createDataFrame([(5,), (5,)], "k bigint"), "k", 10).collect()
    assert min(r["lo"] for r in same) == 4.5 and max(r["hi"] for r in same) == 5.5
    assert sum(r["n"] for r in same) == 2


def test_sample_requires_seed(spark):
    with pytest.raises(ValueError):
        records.sample_percent(spark.range(5), 10, None)


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7 % 5000).alias("k"))
    rows = ordering.number_rows(df, ["k"], "row_no").collect()
    assert sorted((r["row_no"], r["k"]) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_number_rows_keeps_every_row_over_many_sort_partitions(spark):
    n = 3_000_000
    df = spark.range(0, n, numPartitions=7).select((F.col("id") * 7 % n).alias("k"), F.col("id").alias("v"))
    rows = ordering.number_rows(df, ["k"], "row_no")
    good = F.col("row_no") == F.col("k") + 1
    assert tuple(rows.agg(F.count(F.lit(1)), F.countDistinct("row_no"), F.count(F.when(good, 1))).first()) == (n, n, n)


def test_tasks_are_sized_by_rows(spark, monkeypatch, scratch):
    """However well a table compresses, no task gets a number of keys that grows with it."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    spark.range(5000).select((F.col("id") % 50 * F.col("id") % 9).alias("citing"), "id").select("citing", F.col("id").alias("cited")).write.parquet(f"{scratch}/citations.parquet")
    spark.range(5000).selectExpr("id AS patent", "CAST(id % 30 AS INT) AS gyear").write.parquet(f"{scratch}/patents.parquet")
    rows, facts = (spark.read.parquet(f"{scratch}/{t}.parquet") for t in ("citations", "patents"))
    assert joins.parts_for(rows, facts) == 50
    found = joins.look_up(rows, facts.withColumnRenamed("patent", "citing"), "citing", 50, "left")
    assert found.rdd.getNumPartitions() == 50 and found.where("gyear = citing % 30").count() == 5000
    plan = citations._edges_between(spark, scratch, "gyear")._jdf.queryExecution().toString()
    assert "ENSURE_REQUIREMENTS" not in plan and "REPARTITION_BY_NUM" in plan
