"""Hand-built inputs for the rules that decide which record wins.

All names, symbols and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callgraph.functions.scalars import coerce_id
from callgraph.operators.merge import insert_if_absent, strict_create
from callgraph.operators.numbering import assign_surrogate_ids
from callgraph.plans import graph as G
from callgraph.plans import masters as M
from callgraph.plans import transcripts as X
from callgraph.plans.build import Build
from conftest import make_sources

D = dt.date
AFTER = D(2015, 6, 1)


def company_rows(cid, city="Town", country_id=1):
    return dict(company_info=[(cid, city, 1, country_id)],
                industry_tree=[(cid, 100)],
                industry_sic=[(100, "1000", "Widgets")],
                country_geo=[(1, "Utopia")])


def merged(*dicts):
    out = {}
    for d in dicts:
        for k, v in d.items():
            out.setdefault(k, [])
            out[k] = out[k] + [r for r in v if r not in out[k]]
    return out


def detail(tid, keydev, cid, date=AFTER, time="10:00:00", name="Acme", headline="Q call"):
    return (tid, keydev, cid, name, headline, date, time)


def test_best_symbol_is_shortest_then_lexical(spark, tmp_path):
    src = make_sources(spark, tmp_path, transcript_detail=[detail(1, 7, 1)],
                       company_symbol=[(1, "ZZ", 1), (1, "AB", 1), (1, "AAA", 1), (1, None, 1),
                                       (1, "A", 0)])
    assert [tuple(r) for r in M.best_symbol(src).collect()] == [(1, "AB", "Acme")]


def test_no_active_symbol_means_no_company(spark, tmp_path):
    src = make_sources(spark, tmp_path, transcript_detail=[detail(1, 7, 1)],
                       company_symbol=[(1, "AB", 0)])
    assert M.best_symbol(src).count() == 0


def test_empty_symbol_wins_and_null_only_when_alone(spark, tmp_path):
    src = make_sources(spark, tmp_path,
                       transcript_detail=[detail(1, 7, 1), detail(2, 8, 2)],
                       company_symbol=[(1, "", 1), (1, "A", 1), (2, None, 1)])
    got = {r.companyid: r.symbol for r in M.best_symbol(src).collect()}
    assert got == {1: "", 2: None}


def test_cutoff_is_strict_for_companies_and_inclusive_for_calls(spark, tmp_path):
    tables = merged(
        dict(transcript_detail=[detail(1, 7, 1, date=D(2014, 1, 1)),
                                detail(2, 8, 2, date=D(2014, 1, 1)),
                                detail(3, 9, 2, date=AFTER)],
             company_symbol=[(1, "A", 1), (2, "B", 1)]),
        company_rows(1), company_rows(2))
    src = make_sources(spark, tmp_path, **tables)
    company = M.company_master(src)
    assert sorted(r.companyid for r in company.collect()) == [2]
    missing = M.calls_without_company(M.distinct_calls(src), company).collect()
    assert [(r.companyid, r.keydevid) for r in missing] == [(1, 7)]
    ecc = M.load_ecc_master(None, M.distinct_calls(src), company)
    assert sorted(r.keydevid for r in ecc.collect()) == [8, 9]


def test_industry_prefers_complete_rows_then_lowest_code(spark, tmp_path):
    src = make_sources(spark, tmp_path, industry_tree=[(1, 1), (1, 2), (1, 3)],
                       industry_sic=[(1, None, "X"), (2, "20", "Y"), (3, "10", "Z")])
    assert [tuple(r) for r in M.best_industry(src).collect()] == [(1, "10", "Z")]


def test_null_city_drops_company(spark, tmp_path):
    tables = merged(dict(transcript_detail=[detail(1, 7, 1)], company_symbol=[(1, "A", 1)]),
                    company_rows(1, city=None))
    assert M.eligible_companies(make_sources(spark, tmp_path, **tables)).count() == 0


def test_quarter_follows_utc_not_the_session_zone(spark, tmp_path):
    src = make_sources(spark, tmp_path, transcript_detail=[
        detail(1, 7, 1, date=D(2020, 3, 31), time="23:30:00"),
        detail(2, 8, 1, date=D(2020, 3, 31), time=None),
        detail(3, 9, 1, date=D(2020, 3, 31), time="9:30"),
        detail(4, 10, 1, date=D(2020, 3, 31), time="25:00:00")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    try:
        rows = {r.keydevid: r for r in M.distinct_calls(src).select(
            "keydevid", "datetime_text", F.unix_micros("datetime_utc").alias("us"), "year",
            "quarter").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = dt.datetime(2020, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    assert rows[7].us == int(utc.timestamp() * 1_000_000)
    assert (rows[7].year, rows[7].quarter, rows[7].datetime_text) == (2020, 1, "2020-03-31T23:30:00Z")
    assert (rows[8].us, rows[8].year, rows[8].quarter, rows[8].datetime_text) == (None, None, None, None)
    assert (rows[9].us, rows[9].datetime_text) == (None, "2020-03-31T9:30Z")
    assert rows[10].us is None


def test_coerce_id(spark):
    df = spark.createDataFrame([("123",), ("123.0",), ("x",), (None,), ("1.5",)], "v STRING")
    assert [r[0] for r in df.select(coerce_id("v")).collect()] == [123, 123, None, None, None]


def transcript_tables():
    """Call 7 of company 1 has transcript 10 (positions 1-3) and a shorter
    revision 11 (positions 1-2, position 1 without a person row)."""
    return merged(
        dict(transcript_detail=[detail(10, 7, 1), detail(11, 7, 1)],
             company_symbol=[(1, "A", 1)],
             transcript=[(10, 7, dt.datetime(2015, 6, 2)), (11, 7, dt.datetime(2015, 6, 3))],
             transcript_component=[(101, 10, 1, 5, "old one"), (102, 10, 2, 6, "old two"),
                                   (103, 10, 3, 5, "old three"), (111, 11, 1, 5, "new one"),
                                   (112, 11, 2, 6, "new two")],
             transcript_person=[(101, 5, "Ann Analyst", "Analysts"),
                                (102, 6, "Ed Exec", "Executives"),
                                (103, 5, "Ann Analyst", "Executives"),
                                (112, 6, "Ed Exec", "Executives")]),
        company_rows(1))


def test_shorter_revision_keeps_older_tail_and_missing_person_falls_back(spark, tmp_path):
    b = Build(make_sources(spark, tmp_path, **transcript_tables()))
    got = sorted((r.c_componentorder, r.transcriptid, r.componenttext)
                 for r in b.latest_components.collect())
    assert got == [(1, 10, "old one"), (2, 11, "new two"), (3, 10, "old three")]


def test_first_role_within_company_wins(spark, tmp_path):
    b = Build(make_sources(spark, tmp_path, **transcript_tables()))
    roles = {r.c_transcriptpersonid: r.speakertypename for r in b.unique_participants.collect()}
    assert roles == {5: "Analysts", 6: "Executives"}


def test_duplicate_components_are_counted_and_kept_once(spark, tmp_path):
    tables = transcript_tables()
    tables["transcript_detail"] = tables["transcript_detail"] + [detail(10, 8, 1)]
    b = Build(make_sources(spark, tmp_path, **tables))
    dup = {r.companyid: r.duplicates for r in X.duplicate_component_count(b.latest_keys).collect()}
    # Call 8 repeats components 101, 102 and 103; call 7 holds 101, 112 and 103.
    assert dup == {1: 2}
    kept = b.statement_keys.filter(F.col("c_transcriptcomponentid") == 101).collect()
    assert [r.keydevid for r in kept] == [7]


def test_highest_company_sets_participant_node(spark):
    rows = [(1, 5, "Ann", "Analysts", 7), (2, 5, "Ann", "Executives", 8)]
    df = spark.createDataFrame(rows, X.PARTICIPATION_SCHEMA)
    assert [tuple(r) for r in G.participant_nodes(df).collect()] == [(5, "Ann", "Executives")]


def test_first_write_wins_in_master_merge(spark):
    schema = "id BIGINT, companyid BIGINT, companyname STRING, symbol STRING, country STRING, industry STRING"
    stored = spark.createDataFrame([(4, 1, "A", "S", "C", "I")], schema)
    incoming = spark.createDataFrame([(1, "B", "S", "C", "I"), (9, "N", "S", "C", "I"),
                                      (3, "M", "S", "C", "I")],
                                     "companyid BIGINT, companyname STRING, symbol STRING, country STRING, industry STRING")
    once = M.load_company_master(stored, incoming)
    got = sorted((r.id, r.companyid, r.companyname) for r in once.collect())
    assert got == [(4, 1, "A"), (5, 3, "M"), (6, 9, "N")]
    twice = M.load_company_master(once, incoming)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_upsert_null_clears_and_stored_only_survives(spark):
    stored = spark.createDataFrame([(1, "A", "Analysts"), (2, "B", "Executives")],
                                   "c_transcriptpersonid BIGINT, name STRING, description STRING")
    incoming = spark.createDataFrame([(1, None, "Executives"), (3, "C", None)], stored.schema)
    once = G.participant_upsert(stored, incoming)
    assert sorted(tuple(r) for r in once.collect()) == [
        (1, None, "Executives"), (2, "B", "Executives"), (3, "C", None)]
    twice = G.participant_upsert(once, incoming)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_strict_create_fails_on_existing_key(spark):
    stored = spark.createDataFrame([(1, "A", "x")], "c_transcriptpersonid BIGINT, name STRING, description STRING")
    incoming = spark.createDataFrame([(1, "B", "y")], stored.schema)
    assert G.strict_create_participants(stored, incoming).collect()[0].stored_name == "A"
    with pytest.raises(ValueError):
        strict_create(stored, incoming, ["c_transcriptpersonid"])
    fresh = spark.createDataFrame([(2, "B", "y")], stored.schema)
    assert strict_create(stored, fresh, ["c_transcriptpersonid"]).count() == 2


def test_cascade_delete_removes_calls_and_is_idempotent(spark):
    company = spark.createDataFrame([(1, 1, "A", "S", "C", "I"), (2, 2, "B", "S", "C", "I")],
                                    "id BIGINT, companyid BIGINT, companyname STRING, symbol STRING, country STRING, industry STRING")
    ecc = spark.createDataFrame([(1, 7, 1, "t", 1, 2020, None), (2, 8, 1, "t", 1, 2020, None),
                                 (3, 9, 2, "t", 1, 2020, None)], M.ECC_SCHEMA)
    info = spark.createDataFrame([(2, "x", 1, 1)], "companyid BIGINT, city STRING, companystatustypeid INT, countryid INT")
    c1, e1 = M.cascade_delete(company, ecc, info)
    assert [r.keydevid for r in e1.collect()] == [9]
    c2, e2 = M.cascade_delete(c1, e1, info)
    assert e2.count() == 1 and c2.count() == 1


def test_surrogate_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k")).repartition(7)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for n in (partitions, "2000"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            rows = sorted((r.k, r.id) for r in assign_surrogate_ids(df, "k", after=100).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert [i for _, i in rows] == list(range(101, 5101))


def test_insert_if_absent_keeps_stored(spark):
    stored = spark.createDataFrame([(1, "a")], "k BIGINT, v STRING")
    incoming = spark.createDataFrame([(1, "b"), (2, "c")], stored.schema)
    out = insert_if_absent(stored, incoming, ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "c")]


def test_nan_to_null_and_default_columns(spark):
    from callgraph.functions.scalars import nan_to_null, with_default_columns
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [1.5, None, None]
    # Made-up labels.
    out = with_default_columns(spark.createDataFrame([(1, None)], "a INT, country STRING"),
                               {"country": "nowhere", "industry": "none stated"})
    assert [tuple(r) for r in out.collect()] == [(1, None, "none stated")]


def test_company_lookup_lists_each_transcript_once(spark, tmp_path):
    from callgraph.plans.loads import companies_after, company_lookup
    src = make_sources(spark, tmp_path, transcript_detail=[
        detail(10, 7, 2), detail(10, 7, 2), detail(11, None, 2), detail(12, 8, 2, date=D(2013, 12, 31)),
        detail(13, 9, 2, date=None), detail(14, 9, 3)])
    company = spark.createDataFrame([(i, i, f"N{i}", "S", "X", "I") for i in (1, 2, 3)],
                                    "id BIGINT, companyid BIGINT, companyname STRING, symbol STRING, "
                                    "country STRING, industry STRING")
    def found(i):
        return sorted((tuple(r) for r in company_lookup(src, company, i).collect()), key=str)
    assert found(2) == [(2, "N2", "X", "I", 7, 10), (2, "N2", "X", "I", None, 11)]
    assert found(1) == [(1, "N1", "X", "I", None, None)] and found(9) == []
    assert [r.companyid for r in companies_after(company, 1).collect()] == [2, 3]


def test_a_shared_call_stays_with_the_lowest_company_that_has_a_title(spark):
    calls = spark.createDataFrame([(1, 7, None), (2, 7, "t"), (3, 7, "t"), (1, 8, None), (2, 8, None), (9, 7, "t"), (2, 6, "t")],
                                  "companyid BIGINT, keydevid BIGINT, title STRING")
    company = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "companyid BIGINT, companyname STRING")
    found = M.constraint_violations(None, M.Masters(company=company, ecc=None, calls=calls)).collect()
    assert sorted((r.companyid, r.keydevid) for r in found if r.rule == "keydevid_shared") == [(1, 7), (1, 8), (2, 8), (3, 7)]
