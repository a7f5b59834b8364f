"""Batches merged into a stored count table are counted once each, also when merges overlap."""

import pytest

from quire.operators import graph
from quire.plans import count_store


def test_overlapping_and_repeated_merges(spark, scratch, monkeypatch):
    edges = "citing bigint, cited bigint"
    first, second = (spark.createDataFrame(rows, edges) for rows in ([(1, 9), (2, 9)], [(3, 9), (4, 8), (None, 7)]))
    merged = count_store._merged
    with monkeypatch.context() as m:
        m.setattr(count_store, "_merged", lambda *_: {})  # neither merge sees the other
        assert count_store.merge_batch(spark, first, scratch, "a")
        assert count_store.merge_batch(spark, second, scratch, "b")
        assert count_store.merge_batch(spark, first, scratch, "a")
    assert set(merged(spark, scratch)) == {"a", "b"}
    assert not count_store.merge_batch(spark, second, scratch, "b")
    assert {r["cited"]: r["n"] for r in count_store.read_store(spark, scratch).collect()} == {9: 3, 8: 1, 7: 0}


def test_graph_jobs_report_unfinished_results(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5)], "a bigint, b bigint")
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, "a", "b", max_iter=1)
    with pytest.raises(RuntimeError):
        graph.connected_components(edges, "a", "b", max_iter=1)
