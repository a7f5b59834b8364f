"""Every job with a SQL twin returns exactly the twin's rows, on the small tables and on the
table copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from quire.plans import citations as C
from quire.plans import corpus as T
from quire.plans import patents as P
from twins import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_clean_citations_report_law(spark, small, scratch):
    out = os.path.join(scratch, "clean")
    C.clean_citations(spark, small, out=out)
    report = spark.read.parquet(os.path.join(out, "report")).first()
    total = spark.read.parquet(os.path.join(small, "citations.parquet")).count()
    assert report["kept"] + report["duplicates"] + report["quarantined"] == total
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == report["quarantined"]
    assert {r["reason"] for r in q.select("reason").distinct().collect()} <= {"null_field", "self_citation"}


def test_current_patents_counts_and_picked_row(spark, folder, con):
    current = P.current_patents(spark, folder)
    counts = current.select("patent", "n_rows", "n_versions")
    assert_same(counts, con, P.CURRENT_PATENT_VERSION_COUNTS_SQL)
    picked = {(r["patent"], r["gyear"], r["country"], r["claims"]) for r in current.collect()}
    rows = con.execute("SELECT DISTINCT patent, gyear, country, claims FROM patents WHERE patent IS NOT NULL").fetchall()
    assert picked <= set(rows)
