"""The growing graph store and the jobs that keep a stored graph right.

All names and texts below are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from callgraph.plans import graph as G
from callgraph.plans import loads as LD
from callgraph.plans import upkeep as U
from callgraph.sources.graph_store import GraphStore
from callgraph.sources.tables import Sources
from conftest import source_dir

NODE = "id long, name string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_later_versions_win_and_nothing_is_rewritten(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    nodes = lambda *pairs: spark.createDataFrame(list(pairs), NODE)
    assert store.read("n") is None
    store.append("n", nodes((1, "a"), (2, "b"), (3, "c")), ["id"], "one")
    store.append("n", nodes((2, None), (4, "d")), ["id"], "two", gone=nodes((3, None)))
    store.append("n", nodes((3, "again"), (1, "z")), ["id"], "three")
    now = [(1, "z"), (2, None), (3, "again"), (4, "d")]
    assert rows(store.read("n")) == now
    assert rows(store.read("n", ["one", "three"])) == [(1, "z"), (2, "b"), (3, "again")]
    assert rows(store.read("n", ["one", "two"])) == [(1, "a"), (2, None), (4, "d")]
    sizes = [store._rows("n", v).count() for v in store.versions("n")]
    assert sizes == [3, 3, 2]
    store.compact("n")
    assert rows(store.read("n")) == now and rows(store.read("n", ["one"])) == [(1, "a"), (2, "b"), (3, "c")]
    store.append("n", nodes((5, "e")), ["id"], new_keys=True)
    store.append("n", nodes((5, "f"), (1, "y")), ["id"])
    assert rows(store.read("n")) == [(1, "y"), (2, None), (3, "again"), (4, "d"), (5, "f")]


def test_difference_turns_one_state_into_the_other(spark, tmp_path):
    rng = random.Random(1)
    draw = lambda: {i: rng.choice(["a", "b", None]) for i in rng.sample(range(40), 25)}
    old, new = draw(), draw()
    frame = lambda state: spark.createDataFrame(list(state.items()), NODE)
    changes = U.difference(frame(old), frame(new), ["id"])
    want = ([(i, v, "add") for i, v in new.items() if i not in old] + [(i, None, "delete") for i in old if i not in new]
            + [(i, v, "change") for i, v in new.items() if i in old and old[i] != v])
    assert rows(changes) == sorted(want, key=str)
    store = GraphStore(spark, str(tmp_path))
    store.append("company_nodes", frame(old).withColumnRenamed("id", "companyid"), ["companyid"])
    for _ in range(2):
        U.apply_difference(store, "company_nodes", changes.withColumnRenamed("id", "companyid"))
        assert rows(store.read("company_nodes")) == sorted(new.items(), key=str)


def plain_first_pass(held):
    """The same rule as a loop over companies."""
    taken, out = set(), {}
    for company in sorted({c for c, _ in held}):
        ids = {i for c, i in held if c == company}
        out[company] = (not ids & taken, len(ids & taken))
        if not ids & taken:
            taken |= ids
    return out


@pytest.mark.parametrize("seed, ids", [(1, 30), (2, 90), (3, 2000)])
def test_first_pass_equals_a_plain_loop(spark, seed, ids):
    rng = random.Random(seed)
    held = sorted({(c, rng.randrange(ids)) for c in range(40) for _ in range(rng.randrange(1, 5))})
    found = U.first_pass_outcomes(spark.createDataFrame(held, "companyid long, id long")).collect()
    assert {r.companyid: (r.created, r.clashes) for r in found} == plain_first_pass(held)


def test_removed_companies_take_what_hung_on_them_alone(spark):
    edges = lambda *pairs: spark.createDataFrame(list(pairs), "src long, dst long")
    named = lambda *pairs: spark.createDataFrame(list(pairs), "src long, dst string")
    ids = lambda name, *keys: spark.createDataFrame([(k,) for k in keys], f"{name} {'string' if name == 'name' else 'long'}")
    sets = {"company_nodes": ids("companyid", 1, 2), "country_nodes": ids("name", "A", "B", "lone"),
            "industry_nodes": ids("name", "I"), "ecc_nodes": ids("keydevid", 10, 20),
            "participant_nodes": ids("c_transcriptpersonid", 5, 6, 7), "statement_nodes": ids("c_transcriptcomponentid", 100, 101, 102),
            "in_country_edges": named((1, "A"), (2, "B")), "in_industry_edges": named((1, "I"), (2, "I")),
            "arranged_edges": edges((1, 10), (2, 20)), "participated_in_edges": edges((5, 10), (6, 10), (6, 20)),
            "was_given_at_edges": edges((100, 10), (101, 10), (101, 20))}
    gone = {k: rows(v) for k, v in U.company_removal(sets, ids("companyid", 1, 9)).items()}
    assert gone == {"company_nodes": [(1,)], "country_nodes": [("A",)], "industry_nodes": [], "ecc_nodes": [(10,)],
                    "participant_nodes": [(5,)], "statement_nodes": [(100,)], "in_country_edges": [(1, "A")],
                    "in_industry_edges": [(1, "I")], "arranged_edges": [(1, 10)],
                    "participated_in_edges": [(5, 10), (6, 10)], "was_given_at_edges": [(100, 10), (101, 10)]}


def test_a_refused_company_does_not_stop_the_others(spark):
    companies, loaded = spark.range(1, 12).withColumnRenamed("id", "companyid"), []

    def load(part):
        ids = [r.companyid for r in part.collect()]
        if set(ids) & {3, 4, 11}:
            raise OSError("the sink refuses a company")
        loaded.extend(ids)

    assert sorted(c for c, _ in LD.load_in_parts(companies, load)) == [3, 4, 11]
    assert sorted(loaded) == [1, 2, 5, 6, 7, 8, 9, 10]
    with pytest.raises(OSError):
        LD.load_in_parts(companies, load, most=1)


def test_a_stopped_load_starts_again_and_a_run_can_be_undone(spark, tmp_path, monkeypatch):
    src, append = Sources(spark, source_dir("sf0.001")), GraphStore.append
    calls = []

    def stopping(self, name, *args, **options):
        calls.append(name)
        if len(calls) in (4, 8):
            raise KeyboardInterrupt
        append(self, name, *args, **options)

    monkeypatch.setattr(GraphStore, "append", stopping)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            LD.lasting_graph_load(src, str(tmp_path))
    report = {(r.run, r["set"]): r for r in LD.lasting_graph_load(src, str(tmp_path)).collect()}
    store = GraphStore(spark, f"{tmp_path}/graph")
    names = G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS
    for name in names:
        assert report[1, name].rows + report[2, name].added == report[2, name].rows == store.count(name)
        assert report[3, name].added == 0
    before = {name: rows(store.read(name, [LD.STORED, "first", "second"])) for name in names}
    U.load_rollback(store, "retry")
    assert {name: rows(store.read(name)) for name in names} == before
    U.load_rollback(store, "second")
    assert U.load_rollback(store, "second").count() == 0
    assert {name: rows(store.read(name)) for name in names} == {
        name: rows(store.read(name, [LD.STORED, "first"])) for name in names}


def test_states_are_compared_by_digests_of_their_properties(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    # Made-up nodes: the second run changes a text, clears another and repeats the third.
    for run, texts in (("first", ["a", "b", "c"]), ("second", ["x", None, "c"])):
        store.append("nodes", spark.createDataFrame([*enumerate(texts)], "id long, text string"), ["id"], run)
    before, after = ({r.id: r.digest for r in store.read("nodes", runs, digests=True).collect()}
                     for runs in (["first"], ["first", "second"]))
    assert [before[i] == after[i] for i in range(3)] == [False, False, True]
    only = spark.createDataFrame([(1,)], "id long")
    assert [tuple(r) for r in store.read("nodes", ["first"], only=only).collect()] == [(1, "b")]
