"""The report of the citation clean-up, with hand-worked rows."""

from quire.plans.citations import clean_citations


def test_report_adds_up(spark, tmp_path):
    rows = [(1, 2), (1, 2), (1, 2), (3, 4), (5, 5), (None, 6), (7, None)]
    spark.createDataFrame(rows, "citing long, cited long").write.parquet(str(tmp_path / "citations.parquet"))
    kept = clean_citations(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, kept.collect())) == [(1, 2), (3, 4)]
    report = spark.read.parquet(str(tmp_path / "out" / "report")).first()
    assert tuple(report) == (2, 2, 3)


def test_report_without_valid_rows(spark, tmp_path):
    spark.createDataFrame([(5, 5)], "citing long, cited long").write.parquet(str(tmp_path / "citations.parquet"))
    assert clean_citations(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert tuple(spark.read.parquet(str(tmp_path / "out" / "report")).first()) == (0, 0, 1)
