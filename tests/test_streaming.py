"""Streaming jobs: files arriving in two waves with a stop in between give the batch answer, and
nothing is read or counted twice."""

import os

from quire.streaming import jobs, tables


def deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_word_count_stream_restart(spark, scratch):
    landing, ck, res = (os.path.join(scratch, x) for x in ("in", "ck", "res"))
    deliver(spark, [("f", 0, "a b a"), ("f", 6, "")], jobs.LINES_SCHEMA, landing, "d1")
    jobs.stream_word_count(spark, f"{landing}/*", ck, res)
    deliver(spark, [("g", 0, "b\tc"), ("g", 4, None)], jobs.LINES_SCHEMA, landing, "d2")
    jobs.stream_word_count(spark, f"{landing}/*", ck, res)
    jobs.stream_word_count(spark, f"{landing}/*", ck, res)
    got = {r["word"]: r["n"] for r in jobs.word_count_result(spark, res).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_cite_count_stream(spark, scratch):
    landing, ck, res = (os.path.join(scratch, x) for x in ("in", "ck", "res"))
    deliver(spark, [(1, 2), (3, 2), (None, 4)], jobs.CITATIONS_SCHEMA, landing, "d1")
    jobs.stream_cite_count(spark, f"{landing}/*", ck, res)
    deliver(spark, [(5, 2), (6, None), (7, 8)], jobs.CITATIONS_SCHEMA, landing, "d2")
    jobs.stream_cite_count(spark, f"{landing}/*", ck, res)
    got = {r["cited"]: r["n"] for r in jobs.cite_count_result(spark, res).collect()}
    assert got == {2: 3, 4: 0, 8: 1}


def test_orders_per_day_late_rows_and_quarantine(spark, scratch):
    landing, ck, res, q = (os.path.join(scratch, x) for x in ("in", "ck", "res", "q"))
    deliver(spark, [(1, "a", 2.0, "05-Mar-2009"), (2, "b", None, "bad")], jobs.ORDERS_SCHEMA, landing, "d1")
    jobs.stream_orders_per_day(spark, f"{landing}/*", ck, res, q)
    # A row dated long before its neighbours arrives late.
    deliver(spark, [(3, "c", 1.5, "05-mar-2009"), (4, "d", 1.0, "01-Jan-2008")], jobs.ORDERS_SCHEMA, landing, "d2")
    jobs.stream_orders_per_day(spark, f"{landing}/*", ck, res, q)
    got = {str(r["order_date"]): (r["n_orders"], r["revenue"]) for r in jobs.orders_per_day_result(spark, res).collect()}
    assert got == {"2009-03-05": (2, 3.5), "2008-01-01": (1, 1.0)}
    assert jobs.quarantined_orders(spark, q).count() == 1


def test_incremental_patent_load_each_file_once(spark, scratch):
    landing, ck, table = (os.path.join(scratch, x) for x in ("in", "ck", "table"))
    deliver(spark, [("a.txt", 0, "1,1990,,,\"US\",,,,5")], jobs.LINES_SCHEMA, landing, "d1")
    jobs.incremental_patent_load(spark, f"{landing}/*", ck, table)
    deliver(spark, [("b.txt", 0, "2,1991,,,\"JP\",,,,x"), ("b.txt", 9, "")], jobs.LINES_SCHEMA, landing, "d2")
    jobs.incremental_patent_load(spark, f"{landing}/*", ck, table)
    jobs.incremental_patent_load(spark, f"{landing}/*", ck, table)
    table_rows = jobs.patent_table(spark, table).collect()
    rows = sorted(((r["source"], r["patent"], r["claims"]) for r in table_rows), key=repr)
    assert rows == sorted([("a.txt", 1, 5.0), ("b.txt", 2, None), ("b.txt", None, None)], key=repr)


def test_file_delivered_twice_counts_once(spark, scratch):
    landing, ck, table = (os.path.join(scratch, x) for x in ("in", "ck", "table"))
    lines = [("a.txt", i, f"{i},1990,,,\"US\",,,,5") for i in range(20)]
    spark.createDataFrame(lines, jobs.LINES_SCHEMA).repartition(3).write.parquet(f"{landing}/d1")
    jobs.incremental_patent_load(spark, f"{landing}/*", ck, table)
    deliver(spark, lines + [("b.txt", 0, "99")], jobs.LINES_SCHEMA, landing, "d2")
    jobs.incremental_patent_load(spark, f"{landing}/*", ck, table)
    assert sorted((r["source"], r["patent"]) for r in jobs.patent_table(spark, table).collect()) == [("a.txt", i) for i in range(20)] + [("b.txt", 99)]


def test_replayed_batch_counts_once(spark, scratch):
    schema = "word string, n bigint"
    values, sums, rows = (os.path.join(scratch, x) for x in ("values", "sums", "rows"))
    first = spark.createDataFrame([("a", 2), ("b", 1)], schema)
    for path in (values, sums):
        tables.append_batch(first.limit(1), path, 0)  # all that a stopped run wrote
        tables.append_batch(first, path, 0)
        tables.append_batch(spark.createDataFrame([("b", 3)], schema), path, 1)
    assert {tuple(r) for r in tables.latest_values(spark, values, "word", schema).collect()} == {("a", 2), ("b", 3)}
    assert {tuple(r) for r in tables.summed_values(spark, sums, "word", schema, ["n"]).collect()} == {("a", 2), ("b", 4)}
    for _ in range(2):
        tables.append_counted(first.union(first.limit(1)), rows, 0)
    assert sorted(tuple(r) for r in tables.counted_rows(spark, rows, schema).collect()) == [("a", 2), ("a", 2), ("b", 1)]
