"""Laws that tie jobs together, and the physical plans the jobs are meant to have."""

import os

import pytest
from pyspark.sql import functions as F

from quire.operators import aggregates, graph, joins, ordering, text
from quire.plans import citations as C
from quire.plans import corpus as T
from quire.plans import orders as O
from quire.plans import patent_lines as L
from quire.plans import patents as P


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_of_partials_equals_direct_mean_for_any_sharding(spark, small):
    rows = L.country_claims(spark, small)
    direct = {r["country"]: r["mean"] for r in aggregates.average_by_attribute(rows, "country", "claims").collect()}
    for shards in (1, 3, 17):
        sharded = rows.withColumn("shard", F.pmod(F.xxhash64("country", "claims"), F.lit(shards)))
        partials = aggregates.average_partials(sharded, "country", "claims", "shard")
        merged = {r["country"]: r["mean"] for r in aggregates.average_merge(partials, "country").collect()}
        assert merged.keys() == direct.keys()
        for k, v in direct.items():
            assert abs(merged[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_max_of_per_file_maxima_is_global_max(spark, small):
    per_file = L.claims_max_per_file(spark, small).agg(F.max("max_claims")).first()[0]
    assert per_file == L.attribute_max_claims(spark, small).first()["max_claims"]


def test_word_counts_sum_to_token_total(spark, small):
    lines = spark.read.parquet(os.path.join(small, "text_lines.parquet"))
    total = lines.agg(text.token_total(lines)).first()[0]
    assert text.word_count(lines).agg(F.sum("n")).first()[0] == total
    assert T.word_count_case_insensitive(spark, small).agg(F.sum("n")).first()[0] == total


def test_skip_pattern_total_is_reported(spark, small, scratch):
    out = os.path.join(scratch, "skip")
    counts = T.word_count_skip_patterns(spark, small, out=out)
    reported = spark.read.parquet(os.path.join(out, "total")).first()["input_words"]
    assert reported == counts.agg(F.sum("n")).first()[0]


def test_case_folding_ignores_input_case(spark, small):
    lines = spark.read.parquet(os.path.join(small, "text_lines.parquet"))
    upper = lines.select(F.upper("value").alias("value"))
    a = {tuple(r) for r in text.word_count(lines, case_sensitive=False).collect()}
    b = {tuple(r) for r in text.word_count(upper, case_sensitive=False).collect()}
    assert a == b


def test_list_sizes_equal_in_degrees_and_running_max(spark, small):
    lists = {r["cited"]: len(r["citing_list"]) for r in C.invert_citations(spark, small).collect()}
    degrees = {r["cited"]: r["n"] for r in C.cite_count(C.valid_edges(C.citations(spark, small))).collect()}
    assert lists == degrees
    running = C.running_citation_count(spark, small).groupBy("cited").agg(F.max("running").alias("m"))
    assert {r["cited"]: r["m"] for r in running.collect()} == degrees


def test_histogram_laws(spark, small):
    edges = C.valid_edges(C.citations(spark, small))
    n_rows = edges.count()
    n_cited = edges.select("cited").distinct().count()
    hist = C.citation_histogram(spark, small).collect()
    assert sum(r["patents"] for r in hist) == n_cited
    assert sum(r["citations"] * r["patents"] for r in hist) == n_rows
    made = C.citations_made_histogram(spark, small).collect()
    assert sum(r["made"] * r["patents"] for r in made) == n_rows


def test_country_shares_sum_to_100(spark, small):
    sums = P.country_share_by_year(spark, small).groupBy("gyear").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums)


def test_category_columns_sum_to_rows(spark, small):
    cats = P.category_year_counts(spark, small)
    total = sum(F.col(c) for c in cats.columns if c != "gyear")
    joined = cats.select("gyear", total.alias("t")).join(P.patent_rows_per_year(spark, small), "gyear")
    assert joined.where(F.col("t") != F.col("n")).count() == 0


def test_quarantine_plus_output_is_input(spark, small, scratch):
    out = os.path.join(scratch, "wf")
    kept = L.well_formed_patent_lines(spark, small, out=out).count()
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert kept + rejected == L.patent_lines(spark, small).count()
    out2 = os.path.join(scratch, "dates")
    parsed = O.parse_order_dates(spark, small, out=out2).count()
    bad = spark.read.parquet(os.path.join(out2, "quarantine")).count()
    assert parsed + bad == O.orders(spark, small).count()


def test_repartition_and_broadcast_joins_agree(spark, small):
    a = O.join_customer_orders(spark, small, strategy="merge")
    b = O.join_customer_orders(spark, small, strategy="broadcast")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert "SortMergeJoin" in plan_of(a)
    assert "BroadcastHashJoin" in plan_of(b)


def test_top_k_has_no_global_sort(spark, small):
    plan = plan_of(L.top_k_claims(spark, small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [
    C.citations_received_by_country, C.top_cited_patents, C.running_citation_count, P.country_share_by_year,
    L.country_histogram_per_year, T.distinct_words_per_file, O.customer_spend, T.word_inverted_index,
], ids=lambda j: j.__name__)
def test_no_python_in_built_in_jobs(spark, small, job):
    plan = plan_of(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsIn", "MapInPandas", "MapInArrow"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, small):
    df = P.patent_rows_per_year(spark, small)
    buf = df._jdf.queryExecution().executedPlan().toString()
    assert "gyear" in buf and "claims" not in buf and "country" not in buf


def test_counts_are_partial_aggregated(spark, small):
    plan = plan_of(graph.in_degree(C.citations(spark, small), "citing", "cited"))
    assert "partial_count" in plan


def test_sort_by_key_orders_numbers_as_numbers(spark):
    df = spark.createDataFrame([(10,), (9,), (100,)], "k bigint")
    assert [r["k"] for r in ordering.sort_by_key(df, "k").collect()] == [9, 10, 100]


def test_join_strategy_rejects_unknown(spark):
    a = spark.range(3)
    with pytest.raises(ValueError):
        joins.equi_join(a, a, "id", "inner", "nested_loops_please")
    with pytest.raises(ValueError):
        joins.equi_join(a, a, "id", "full")
