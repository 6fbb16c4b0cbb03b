"""Shared fixtures: one local Spark session and helpers to compare a query
with its equivalent SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["transcript_detail", "company_symbol", "company_info", "country_geo", "industry_tree",
          "industry_sic", "transcript", "transcript_component", "transcript_person",
          "failed_company_log", "stored_company", "stored_participant"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def source_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("callgraph-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               # A zone far from UTC: results must not depend on it.
               .config("spark.sql.session.timeZone", "America/Los_Angeles")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callgraph-ckpt-"))
    yield session


@pytest.fixture(autouse=True)
def _release_cached_tables(request):
    """Jobs persist shared intermediates; drop them after each test so a long
    test session does not accumulate them."""
    yield
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").catalog.clearCache()


_latest: dict[str, str] = {}


def duck(folder: str, spark=None) -> duckdb.DuckDBPyConnection:
    """The tables of ``folder`` as views; with a session also latest_components."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if spark is not None:
        if folder not in _latest:
            from callgraph import jobs
            _latest[folder] = tempfile.mkdtemp(prefix="callgraph-latest-")
            jobs.latest_components(spark, folder).write.mode("append").parquet(_latest[folder])
        con.execute(f"CREATE VIEW latest_components AS SELECT * FROM read_parquet('{_latest[folder]}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    """Collect with timestamps as UTC-naive values, whatever the session zone."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"


def make_sources(spark, folder, **tables):
    """Write small hand-built tables (lists of tuples in declared column order)
    to ``folder`` and return a Sources over it; tables not given are empty."""
    from callgraph.sources.tables import ALL_SCHEMAS, Sources
    for name, schema in ALL_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
            os.path.join(str(folder), f"{name}.parquet"))
    return Sources(spark, str(folder))
