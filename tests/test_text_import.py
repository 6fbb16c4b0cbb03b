"""Import of calls from text files. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from callgraph.sources.tables import SchemaMismatch
from callgraph.sources.text_import import import_calls


def test_every_row_lands_in_one_output(spark, tmp_path):
    columns = "transcriptid string, keydevid string, companyid string, headline string, mostimportantdateutc string, mostimportanttimeutc string"
    older = [("1", "7.0", "9007199254740993", "", "2013-01-02", " 9:30"), ("2", "7.5", "NaN", None, None, None)]
    newer = [("3", "8", "x", " a\n", "2020-01-02", "", None), ("3", "8", "x", " a\n", "2020-01-02", "", None), ("4", "9", "5", "t", "2020-01-02", "10:00:00", "N")]
    spark.createDataFrame(older, columns).write.parquet(f"{tmp_path}/older")
    spark.createDataFrame(newer, columns + ", companyname string").write.parquet(f"{tmp_path}/newer")
    found = import_calls(spark, [f"{tmp_path}/older", f"{tmp_path}/newer"], f"{tmp_path}/out")
    day = dt.date(2020, 1, 2)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 7, 9007199254740993, "Unknown company", "", dt.date(2013, 1, 2), " 9:30", None),
        (2, None, None, "Unknown company", None, None, None, "keydevid"),
        (3, 8, None, None, " a\n", day, "", "companyid"), (3, 8, None, None, " a\n", day, "", "companyid"),
        (4, 9, 5, "N", "t", day, "10:00:00", None)]
    accepted, rejected = (spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("accepted", "rejected"))
    assert sorted(r.transcriptid for r in accepted.collect()) == [1, 4]
    assert sorted((r.keydevid, r.companyid, r.reason) for r in rejected.collect()) == [
        ("7.5", "NaN", "keydevid"), ("8", "x", "companyid"), ("8", "x", "companyid")]
    spark.createDataFrame(older, columns).drop("companyid").write.parquet(f"{tmp_path}/bad")
    with pytest.raises(SchemaMismatch):
        import_calls(spark, [f"{tmp_path}/bad"], f"{tmp_path}/out2")
