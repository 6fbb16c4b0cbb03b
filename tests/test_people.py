"""Recognising people across transcripts. All names below are made up for the tests."""

from __future__ import annotations

import random

from callgraph import jobs
from callgraph.plans.people import speaker_resolution
from callgraph.sources.tables import Sources
from conftest import source_dir

COMPONENT = "transcriptcomponentid long, transcriptid long, transcriptpersonid long"
PERSON = "transcriptcomponentid long, transcriptpersonname string, companyofperson string"


def people(spark, components, records):
    found = speaker_resolution(spark.createDataFrame(components, COMPONENT), spark.createDataFrame(records, PERSON))
    return dict(sorted(map(tuple, found.collect())))


def test_same_name_and_employer_is_the_same_person(spark):
    components = [(10, 1, 5), (11, 1, 5), (12, 1, 6), (20, 2, 5), (21, 2, 7), (30, 3, 8), (40, 4, 9), (41, 4, None),
                  (50, 5, 5), (60, 6, 5), (70, 7, 5), (80, 8, 5), (90, 9, 5), (20, 2, 5)]
    records = [(11, "Ana B. Cruz", "Acme  Inc"), (12, "Bo", "Acme"), (20, "ana cruz ", "ACME INC"),
               (21, "José Li", "Acme"), (30, "JOSÉ Li", "acme\n"), (40, "José Li", None), (41, "Bo", "Acme"),
               (50, "Ana Cruz", " "), (60, "A. Cruz", "Acme Inc"), (70, "Cruz", "Acme Inc"),
               # One speaker under two employers joins the people of both.
               (80, "Bo", "Acme"), (80, "Bo", "Other"), (90, "BO", "other"), (90, "BO", "other")]
    assert people(spark, components, records) == {
        10: 10, 12: 12, 20: 10, 21: 21, 30: 21, 40: 40, 50: 50, 60: 60, 70: 70, 80: 12, 90: 12}


def test_people_equal_repeated_merging(spark):
    rng = random.Random(3)
    components = [(i, i // 4, i % 3) for i in range(240)]
    records = [(i, f"Name {rng.randrange(60)}", rng.choice("ABC")) for i in range(240) if rng.random() < 0.6]
    speaker = {}
    for i, call, who in components:
        speaker.setdefault((call, who), i)
    of = {i: speaker[call, who] for i, call, who in components}
    person, changed = {s: s for s in speaker.values()}, True
    while changed:
        changed, lowest = False, {}
        for i, *pair in records:
            lowest[tuple(pair)] = min(lowest.get(tuple(pair), i), person[of[i]])
        for i, *pair in records:
            if lowest[tuple(pair)] < person[of[i]]:
                person[of[i]], changed = lowest[tuple(pair)], True
    assert people(spark, components, records) == dict(sorted(person.items()))


def test_no_rows(spark):
    assert people(spark, [], []) == {}


def test_every_speaker_of_the_sample_has_one_person(spark):
    folder = source_dir("odd")
    found = {r.speaker_id: r.person_id for r in jobs.speaker_resolution(spark, folder).collect()}
    spoken = Sources(spark, folder).transcript_component.where("transcriptpersonid is not null")
    assert len(found) == spoken.select("transcriptid", "transcriptpersonid").distinct().count()
    assert all(person <= speaker and found[person] == person for speaker, person in found.items())
    assert len(set(found.values())) < len(found)
