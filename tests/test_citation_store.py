"""Deliveries of raw citation lines, made up for these tests, added to a stored edge table."""

import pytest

from quire.plans import citation_store as store

LINES = "file string, offset bigint, value string"
RAW = ['"CITING","CITED"', "1,2", "1,2", "3,4", "5,5", "6,", "", "7,8,9", "9, 8", "10,11\r", "-3,12", "1" * 30 + ",2", "2,1"]


@pytest.fixture()
def made(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (1, 2), (20, 21), (4, 4), (None, 1), (2, None)], "citing bigint, cited bigint")
    return store.create_store(edges, f"{scratch}/table")


def edges_of(spark, path):
    return sorted(tuple(r) for r in store.read_edges(spark, path).collect())


def test_delivery_is_added_once(spark, scratch, made):
    lines = spark.createDataFrame([("f", i, value) for i, value in enumerate(RAW)], LINES)
    want = sorted([(1, 2, "loaded"), (20, 21, "loaded"), (3, 4, "may"), (7, 8, "may"), (-3, 12, "may"), (2, 1, "may")])
    assert store.add_lines(made, lines, "may", f"{scratch}/first").first().asDict() == {"new": 4, "known": 1, "unusable": 7}
    assert edges_of(spark, made) == want
    unusable = {r["offset"]: r["reason"] for r in spark.read.parquet(f"{scratch}/first/unusable").collect()}
    assert unusable == {0: "null_field", 4: "self_citation"} | dict.fromkeys([5, 6, 8, 9, 11], "null_field")
    again = store.add_lines(made, lines.orderBy("value"), "may again", f"{scratch}/second").first().asDict()
    assert again == {"new": 0, "known": 5, "unusable": 7}
    assert edges_of(spark, made) == want


def test_run_that_stopped_half_way_is_finished(spark, scratch, made):
    spark.createDataFrame([(3, 4, "may")], store.STORE_SCHEMA).write.mode("append").parquet(made)  # all that the first try wrote
    lines = spark.createDataFrame([("f", 0, "3,4"), ("f", 1, "7,8")], LINES)
    store.add_lines(made, lines, "may", f"{scratch}/retry")
    assert edges_of(spark, made) == [(1, 2, "loaded"), (3, 4, "may"), (7, 8, "may"), (20, 21, "loaded")]


def test_empty_delivery_and_empty_table(spark, scratch):
    none = spark.createDataFrame([], LINES)
    path = store.create_store(spark.createDataFrame([], "citing bigint, cited bigint"), f"{scratch}/table")
    assert store.add_lines(path, none, "none", f"{scratch}/none").first().asDict() == {"new": 0, "known": 0, "unusable": 0}
    assert edges_of(spark, path) == []
