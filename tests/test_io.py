"""Writers and readers round-trip, refuse existing outputs, and keep fields from shifting."""

import os

import pytest
from pyspark.errors import AnalysisException

from quire.sources import (
    parse_patent_lines,
    read_delimited_text,
    replace_table_contents,
    scan_delimited,
    scan_job_output,
    scan_key_value,
    scan_tagged_inputs,
    scan_text_lines,
    write_delimited_text,
)


def test_text_round_trip_with_nulls_and_arrays(spark, scratch):
    df = spark.createDataFrame([(1, None, [3, 1]), (None, "x y", [])], "a bigint, b string, c array<bigint>")
    path = write_delimited_text(df, os.path.join(scratch, "out"))
    back = read_delimited_text(spark, path, [("a", "bigint"), ("b", "string"), ("c", "array<bigint>")])
    got = sorted(((r["a"], r["b"], r["c"]) for r in back.collect()), key=repr)
    assert got == sorted([(1, "", [3, 1]), (None, "x y", [])], key=repr)
    with pytest.raises(AnalysisException):
        write_delimited_text(df, path)


def test_sorted_single_file_and_job_output(spark, scratch):
    df = spark.createDataFrame([(3, 0.1 + 0.2), (1, 1e-300), (2, None)], "k int, v double")
    path = write_delimited_text(df, os.path.join(scratch, "sorted"), num_files=1, sort_by=["k"])
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert [line.split("\t")[0] for line in fh.read().splitlines()] == ["1", "2", "3"]
    back = {r["k"]: r["v"] for r in scan_job_output(spark, path, "k int, v double").collect()}
    assert back == {1: 1e-300, 2: None, 3: 0.1 + 0.2}


def test_text_lines_keep_carriage_returns(spark, scratch):
    p = os.path.join(scratch, "a.txt")
    with open(p, "w", newline="") as fh:
        fh.write("k1,v1,w\r\n\nnokey\n")
    got = [r["value"] for r in scan_text_lines(spark, p).collect()]
    assert got == ["k1,v1,w\r", "", "nokey"]
    kv = [tuple(r) for r in scan_key_value(spark, p, ",").collect()]
    assert kv == [("k1", "v1,w\r"), ("", ""), ("nokey", "")]
    tagged = scan_tagged_inputs(spark, p).collect()
    assert all(r["source"].endswith("a.txt") for r in tagged) and len(tagged) == 3


def test_scan_delimited_permissive_header(spark, scratch):
    p = os.path.join(scratch, "cite.txt")
    with open(p, "w") as fh:
        fh.write('"CITING","CITED"\n3858241,956203\n3858241,x\n')
    raw = scan_delimited(spark, p, "citing bigint, cited bigint").collect()
    assert [tuple(r) for r in raw] == [(None, None), (3858241, 956203), (3858241, None)]
    assert scan_delimited(spark, p, "citing bigint, cited bigint", header=True).count() == 2


def test_parse_patent_lines_lenient(spark):
    lines = spark.createDataFrame(
        [('"PATENT","GYEAR"',), ("3070801,1963,1096,,\"BE\",\"\",,1,N/A,269,6,69,,1,,0,,,,,,,\r",), ("",),
         ("9,1999,1,x,\"US\",\"CA\",5,2,12.0,3",)], "value string")
    rows = parse_patent_lines(lines).collect()
    assert [r["patent"] for r in rows] == [None, 3070801, None, 9]
    assert rows[1]["claims"] is None and rows[1]["secdlwb"] == "\r" and rows[1]["appyear"] == ""
    assert rows[3]["claims"] == 12.0 and rows[3]["cat"] is None and rows[3]["country"] == '"US"'
    assert rows[2]["country"] is None and rows[2]["appyear"] is None


def test_replace_table_contents(spark):
    name = "quire_test_table"
    first = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    replace_table_contents(first, name)
    second = spark.createDataFrame([(3, 4), (5, 6)], "x bigint, y bigint")
    stored = replace_table_contents(second, name)
    assert sorted(tuple(r) for r in stored.collect()) == [(3, 4), (5, 6)]
    assert stored.columns == ["a", "b"]
    spark.sql(f"DROP TABLE {name}")
