"""Questions with their answers, and speakers who change roles.

All names and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from callgraph.plans import analytics as A
from conftest import make_sources

KEYS = ("companyid long, keydevid long, transcriptid long, c_componentorder int, c_transcriptcomponentid long, "
        "c_transcriptpersonid long, transcriptpersonname string, speakertypename string")


def test_answers_belong_to_the_question_before_them(spark, tmp_path):
    # (component, order, type, text): a greeting, an early answer, then two questions.
    spoken = [(1, 1, 1, "welcome"), (2, 2, 3, "too early"), (3, 3, 2, "how much?"), (4, 4, 3, "ten"),
              (5, 5, 1, "thanks"), (6, 7, 3, None), (7, 8, 3, "or twelve "), (8, 9, 2, "why?"), (9, 10, 2, "when?"),
              (10, 11, 3, None)]
    src = make_sources(spark, tmp_path, transcript_component=[
        (c, 1, order, None if c == 8 else 50 + c, text) for c, order, _, text in spoken] * 2)
    keys = spark.createDataFrame([(1, 7, 1, order, c, None if c == 8 else 50 + c, "A", "B")
                                  for c, order, _, _ in spoken]
                                 + [(1, 8, 1, 1, 3, 53, "A", "B")], KEYS)  # a call that is not loaded
    kinds = spark.createDataFrame([(c, kind) for c, _, kind, _ in spoken] * 2, "c_transcriptcomponentid long, kind int")
    ecc = spark.createDataFrame([(1, 7)], "companyid long, keydevid long")
    found = A.question_answers(src, keys, ecc, kinds).orderBy("question_id").collect()
    assert [tuple(r) for r in found] == [(7, 3, 53, "how much?", [4, 6, 7], "ten\nor twelve "),
                                         (7, 8, None, "why?", [], None), (7, 9, 59, "when?", [10], None)]


def test_only_analysts_who_later_turn_executive_are_moves(spark):
    day = dt.date(2020, 1, 1)
    calls = [(c, 10 * c + i, day + dt.timedelta(days=i)) for c in (1, 2) for i in range(3)]
    rows = spark.createDataFrame(calls, "companyid long, keydevid long, mostimportantdateutc date")
    said = [(1, 2, 20, "Analysts"), (1, 1, 10, "Analysts"), (1, 2, 22, "Executives"), (1, 1, 12, "Executives"),
            (2, 1, 10, "Executives"), (2, 1, 11, "Analysts"), (3, 1, 10, "Analysts"), (3, 2, 20, "Executives"),
            (4, 1, 10, "Analysts"), (None, 1, 10, "Analysts"), (None, 1, 12, "Executives")]
    keys = spark.createDataFrame([(c, k, 1, 1, i, p, "A", role) for i, (p, c, k, role) in enumerate(said)], KEYS)
    assert [tuple(r) for r in A.analyst_to_executive_moves(keys, rows).collect()] == [
        (1, 1, day, 1, day + dt.timedelta(days=2))]
