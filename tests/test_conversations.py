"""Calls as conversations, texts in chunks, wording and search.

All names and texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter

from callgraph.plans import dialogue as D
from callgraph.plans import wording as W
from callgraph.plans.build import Build
from callgraph.sources.graph_store import GraphStore
from conftest import make_sources
from test_edge_cases import company_rows, detail, merged

NODES = "c_transcriptcomponentid long, text string, name string, order int"
EDGES = "src long, dst long"


def plain_chunks(text, longest):
    out = []
    while text:
        end = len(text) if len(text) <= longest else next(
            (i for i in range(longest, 0, -1) if text[i - 1].isspace()), longest)
        out.append(text[:end])
        text = text[end:]
    return out


def test_chunks_join_to_the_text(spark):
    rng = random.Random(1)
    texts = ["", None, " \n", "short", "x" * 5000, "😀" * 1500 + " end", "a " * 700, " " * 1200 + "b", "é " * 900 + "\n"]
    texts += ["".join(rng.choices(["word", "longer-word", "😀", " ", "\n", " "], k=600)) for _ in range(20)]
    nodes = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], NODES)
    found = {}
    for r in D.text_chunks(nodes).orderBy("c_transcriptcomponentid", "chunk").collect():
        found.setdefault(r.c_transcriptcomponentid, []).append((r.chunk, r.text))
    want = {i: [*enumerate(plain_chunks(t, 1000), 1)] for i, t in enumerate(texts) if t and t.strip()}
    assert found == want


def test_statements_follow_each_other_in_each_call(spark):
    # Statement 3 belongs to both calls; the numbering has gaps and a tie.
    places = spark.createDataFrame([(1, 0), (2, 5), (3, 5), (4, 9), (5, None), (6, 1)], "c_transcriptcomponentid long, order int")
    given = spark.createDataFrame([(1, 70), (3, 70), (2, 70), (4, 70), (5, 70), (3, 80), (4, 80)], EDGES)
    assert sorted(map(tuple, D.next_edges(places, given).collect())) == [(1, 2), (2, 3), (3, 4), (4, 5)]


def revised_call():
    """Call 7 with a transcript on its day, a revision after a week and a late one."""
    call = dt.datetime(2015, 6, 1, 10)
    created = {10: call + dt.timedelta(hours=2), 11: call + dt.timedelta(hours=168), 12: call + dt.timedelta(hours=169)}
    spoken = [(101, 10, 1, 5, "first"), (102, 10, 2, 6, " \n"), (103, 10, 4, 5, " kept "), (111, 11, 1, 5, "second"), (121, 12, 1, 5, "third")]
    return merged(dict(
        transcript_detail=[detail(t, 7, 1) for t in created] + [detail(13, 8, 1)], company_symbol=[(1, "A", 1)],
        transcript=[(t, 7, at) for t, at in created.items()], transcript_component=spoken,
        transcript_person=[(c, p, "Ann" if p == 5 else None, "Analysts") for c, _, _, p, _ in spoken]), company_rows(1))


def test_statements_as_known_a_week_after_the_call(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        b = Build(make_sources(spark, tmp_path, **revised_call()))
        known = {h: sorted((r.c_componentorder, r.componenttext, r.current) for r in D.statements_as_of(b, h).collect())
                 for h in (168, 1, None)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert known[168] == [(1, "second", False), (2, " \n", True), (4, " kept ", True)]
    assert known[1] == [] and known[None] == [(1, "third", True), (2, " \n", True), (4, " kept ", True)]


def test_transcripts_and_conversation_of_a_call(spark, tmp_path):
    b = Build(make_sources(spark, tmp_path / "tables", **revised_call()))
    found = {r.keydevid: (r.companyname, r.statements, r.transcript) for r in D.call_transcripts(b).collect()}
    assert found == {7: ("Acme", 2, "Ann: third\n\nAnn:  kept "), 8: ("Acme", 0, "")}
    store = GraphStore(spark, str(tmp_path / "graph"))
    want = [("next", 102, 103), ("next", 121, 102), ("said", 5, 103), ("said", 5, 121)]
    for _ in range(2):
        assert sorted(map(tuple, D.conversation_graph(b, store).collect())) == want
    assert D.statement_chunk_graph(b, store).count() == 2 == store.count("chunk_of_edges")
    assert store.count("next_chunk_edges") == 0


def plain_words(text):
    strip = lambda w: re.sub("^_+|_+$", "", "".join("_" if unicodedata.category(c)[0] == "P" else c for c in w))
    return [w for w in map(strip, (text or "").lower().split()) if w]


def test_similarity_of_consecutive_calls(spark):
    rng = random.Random(2)
    vocabulary = ["Growth", "growth,", "(margin)", "—", "Ümsatz", "cash"]
    nodes = [(i, " ".join(rng.choices(vocabulary, k=5)), "n", 1) for i in range(40)] + [(90, None, "n", 1), (91, "--", "n", 1)]
    given = [(i, i % 8) for i in range(40)] + [(3, 1), (90, 20), (91, 20)]
    day = lambda k: None if k == 5 else dt.datetime(2020, 1, 1 + k // 2)
    ecc = [(k, 1 + (k == 6), day(k)) for k in [*range(8), 20, 21]]
    found = W.call_language_change(
        spark.createDataFrame(nodes, NODES), spark.createDataFrame(given, EDGES),
        spark.createDataFrame(ecc, "keydevid long, companyid long, datetime_utc timestamp")).collect()
    texts = {i: t for i, t, *_ in nodes}
    bags = {k: Counter(w for s, c in given if c == k for w in plain_words(texts[s])) for k, *_ in ecc}
    norm = lambda bag: math.sqrt(sum(n * n for n in bag.values()))
    order, want = [k for k in (0, 1, 2, 3, 4, 7)], {}
    for before, k in zip(order, order[1:]):
        want[k] = (before, sum(n * bags[before][w] for w, n in bags[k].items()) / norm(bags[k]) / norm(bags[before]))
    assert {r.keydevid: (r.previous_keydevid, round(r.similarity, 9)) for r in found} == {
        k: (b, round(s, 9)) for k, (b, s) in want.items()}


def test_search_ranks_like_a_plain_scan(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Supply", "chain,", "cash", "and", "inventory."], k=rng.randrange(1, 30))) for _ in range(80)]
    texts += [texts[0], "", None, "...", "nothing here"]
    nodes = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], NODES)
    searches = ["supply chain", "Inventory", "absent"]
    found = W.statement_search(W.word_index(nodes), searches, best=7).collect()
    bags = {i: Counter(plain_words(t)) for i, t in enumerate(texts) if plain_words(t)}
    mean = sum(b.total() for b in bags.values()) / len(bags)
    want = []
    for search in searches:
        words, scores = set(plain_words(search)), {}
        for i, bag in bags.items():
            for w in words & bag.keys():
                n = sum(w in b for b in bags.values())
                f = bag[w]
                scores[i] = scores.get(i, 0) + math.log(1 + (len(bags) - n + .5) / (n + .5)) * 2.2 * f / (f + .3 + .9 * bag.total() / mean)
        best = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:7]
        want += [(search, rank, i, round(scores[i], 6)) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_word_index_opens_each_statement_once(spark):
    # Made-up statements; two of them have no words.
    texts = ["Supply chain, supply.", "chain chain", None, " ?! ", "Inventory"]
    nodes = spark.createDataFrame([*enumerate(texts)], "c_transcriptcomponentid long, text string")
    rows = W.word_index(nodes).collect()
    assert sorted(r.c_transcriptcomponentid for r in rows if r.opens) == [0, 1, 4]
    assert {(r.word, r.c_transcriptcomponentid): (r.f, r.length) for r in rows} == {
        ("supply", 0): (2, 3), ("chain", 0): (1, 3), ("chain", 1): (2, 2), ("inventory", 4): (1, 1)}
