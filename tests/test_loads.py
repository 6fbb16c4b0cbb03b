"""Staging, failed lists, graph loads and the laws of restart and resume."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from callgraph.plans import loads as LD
from callgraph.plans import transcripts as X
from callgraph.plans.build import Build
from callgraph.sources.graph_store import GraphStore
from callgraph.sources.staging import parse_failed_ids, read_jsonl, write_jsonl
from callgraph.sources.tables import Sources
from callgraph.sources.workspace import write_text
from conftest import source_dir, spark_rows


def rows(df):
    return spark_rows(df)


def test_jsonl_round_trip_keeps_text_and_nulls(spark, tmp_path):
    # Made-up statement texts with the characters a JSON writer can mangle.
    texts = ["Café résumé", "line one\nline two\ttab", 'say "hi" \\ back', "  padded  ",
             "", None, "季度收入 😀", " sep"]
    data = [(1, None if i == 2 else 7, 10, i, 100 + i, None if i == 3 else 5, "Name", None, t)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(data, X.STATEMENT_SCHEMA)
    path = str(tmp_path / "stage")
    write_jsonl(df, path)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                  for f in os.listdir(path) if f.endswith(".json"))
    assert "Café" in raw and "😀" in raw and '"speakertypename":null' in raw
    assert rows(read_jsonl(spark, path, X.STATEMENT_SCHEMA)) == rows(df)


def test_staging_again_overwrites(spark, tmp_path):
    old, new = (spark.createDataFrame([(i, 7, 10, 1, 100, 5, "Name", None, "text")], X.STATEMENT_SCHEMA) for i in (1, 2))
    LD.jsonl_round_trip(old, str(tmp_path / "stage"))
    assert rows(LD.jsonl_round_trip(new, str(tmp_path / "stage"))) == rows(new)


def test_jsonl_read_fails_fast_on_a_bad_line(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.json").write_text('{"companyid": 1}\n{"companyid": \n', encoding="utf-8")
    try:
        read_jsonl(spark, str(path), X.STATEMENT_SCHEMA).collect()
    except Exception as e:
        assert "FAILFAST" in str(e) or "Malformed" in str(e) or "malformed" in str(e).lower()
    else:
        raise AssertionError("a malformed line was accepted")


def test_failed_id_lines(spark):
    # Made-up lines of a failed-company list, including padding and junk.
    lines = ["12", " 7 ", "-3", "x", "", "12", "\t5\r", "123.0", "１２", "٣", "   ", "4 2"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    assert sorted(r.companyid for r in parse_failed_ids(df).collect()) == [3, 5, 7, 12, 12, 12]


def test_base_graph_rerun_adds_nothing(spark, tmp_path):
    b = Build(Sources(spark, source_dir("sf0.001")))
    store = GraphStore(spark, str(tmp_path / "graph"))
    first = rows(LD.load_base_graph(b, store))
    second = rows(LD.load_base_graph(b, store))
    assert first == second
    nodes = store.read("company_nodes")
    assert nodes.groupBy("companyid").count().filter("count > 1").count() == 0
    edges = store.read("arranged_edges")
    assert edges.join(store.read("ecc_nodes").select(F.col("keydevid").alias("dst")), "dst",
                      "left_anti").count() == 0


def test_full_build_restarted_equals_uninterrupted(spark, tmp_path):
    src = Sources(spark, source_dir("sf0.001"))
    whole = rows(LD.full_graph_build(src, str(tmp_path / "whole")))
    stopped = str(tmp_path / "stopped")
    LD.full_graph_build(src, stopped, stop_after="base_graph")
    resumed = rows(LD.full_graph_build(Sources(spark, source_dir("sf0.001")), stopped))
    assert resumed == whole
    again = rows(LD.full_graph_build(src, stopped))
    assert again == whole
    counts = dict(whole)
    assert counts["extract_statements"] == Build(src).statement_keys.count()


def test_resume_after_checkpoint_completes_a_full_load(spark, tmp_path):
    src = Sources(spark, source_dir("sf0.001"))
    full = rows(Build(src).statements)
    ids = sorted(r.companyid for r in Build(src).company.collect())
    c = ids[len(ids) // 2]
    first = Build(src, company_ids=Build(src).company.select("companyid")
                  .filter(F.col("companyid") <= c))
    part1 = rows(first.statements)
    ckpt = str(tmp_path / "checkpoint")
    write_text(spark, ckpt, str(c))
    part2 = rows(LD.resume_load(src, ckpt, str(tmp_path / "run"), str(tmp_path / "graph")))
    assert sorted(part1 + part2, key=repr) == sorted(full, key=repr)
    assert spark.read.text(ckpt).collect()[0].value == str(ids[-1])


def test_retry_loads_listed_master_companies_once(spark, tmp_path):
    src = Sources(spark, source_dir("sf0.001"))
    ids = sorted(r.companyid for r in Build(src).company.collect())
    # Made-up failed list: a master company twice, one padded, an unknown id and junk.
    lines = spark.createDataFrame([(str(ids[0]),), (f" {ids[0]} ",), ("999999999",), ("abc",)],
                                  "line STRING")
    got = LD.retry_failed(src, lines, str(tmp_path / "retry"), str(tmp_path / "graph"))
    assert {r.companyid for r in got.collect()} <= {ids[0]}
    want = rows(Build(src).statements.filter(F.col("companyid") == ids[0]))
    assert rows(got) == want


def test_export_batches_respect_the_limit(spark, tmp_path):
    from callgraph.sources.graph_store import export_sets
    df = spark.range(0, 4500).repartition(2)
    report = export_sets([("n", df)], str(tmp_path / "sink"), batch_rows=1000).collect()[0]
    assert report.rows == 4500 and report.max_rows <= 1000 and report.batches >= 5


def test_graph_consistency_report_is_clean_and_catches_faults(spark):
    from callgraph.plans import graph as G
    b = Build(Sources(spark, source_dir("sf0.001")))
    sets = {n: b.graph_set(n) for n in G.NODE_SETS + G.EDGE_SETS}
    report = G.graph_consistency_report(sets).collect()
    assert len(report) == 2 * len(G.NODE_SETS) + 3 * len(G.EDGE_SETS)
    assert all(r.rows == 0 for r in report)
    # Break the graph on purpose: repeat a company node and add an edge to a missing call.
    node = sets["company_nodes"].limit(1)
    sets["company_nodes"] = sets["company_nodes"].unionByName(node)
    sets["arranged_edges"] = sets["arranged_edges"].unionByName(
        node.select(F.col("companyid").alias("src"), F.lit(-1).cast("bigint").alias("dst")))
    bad = {(r.set, r.check): r.rows for r in G.graph_consistency_report(sets).collect()}
    assert bad[("company_nodes", "repeated_key")] == 1
    assert bad[("arranged_edges", "missing_dst")] == 1


def test_export_covers_every_set_exactly(spark, tmp_path):
    from callgraph.plans import graph as G
    from conftest import duck
    src = Sources(spark, source_dir("sf0.001"))
    report = {r.set: r for r in LD.graph_export_batches(src, str(tmp_path / "run")).collect()}
    sizes = dict(duck(source_dir("sf0.001"), spark).execute(LD.FULL_GRAPH_BUILD_SQL).fetchall())
    assert list(report) == G.NODE_SETS + G.EDGE_SETS
    for name, r in report.items():
        assert r.rows == sizes[name]
        assert r.max_rows <= 2000 and r.batches >= -(-r.rows // 2000)


def test_export_sends_batches_to_a_callback(spark, tmp_path):
    from callgraph.sources.graph_store import export_sets
    sink = str(tmp_path / "sent")
    os.makedirs(sink)

    def send(name, attempt, batch, sink=sink):
        import uuid
        with open(os.path.join(sink, f"{attempt}-{uuid.uuid4().hex}"), "w") as f:
            f.write(f"{name} {batch.num_rows} {sum(batch.column('id').to_pylist())}")

    df = spark.range(0, 2500).repartition(3)
    report = export_sets([("n", df)], str(tmp_path / "report"), batch_rows=400, send=send).collect()[0]
    # What a task sends that is lost half-way and runs again.
    with open(os.path.join(sink, "lost-1"), "w") as f:
        f.write("n 400 79800")
    counted = {r.attempt for r in spark.read.parquet(str(tmp_path / "report" / "n_batches")).collect()}
    sent = [open(os.path.join(sink, f)).read().split() for f in os.listdir(sink) if f.split("-")[0] in counted]
    sizes = [int(rows) for _, rows, _ in sent]
    assert {name for name, _, _ in sent} == {"n"}
    assert sum(int(ids) for _, _, ids in sent) == sum(range(2500))
    assert sum(sizes) == 2500 and max(sizes) <= 400
    assert (report.rows, report.batches, report.max_rows) == (2500, len(sizes), max(sizes))


def test_a_stopped_write_leaves_the_store_usable(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    first = spark.range(3)
    store.append("nodes", first, ["id"])
    # What a write that stopped half-way leaves behind.
    first.write.parquet(f"{store.root}/nodes/attempt-stopped")
    store.append("nodes", spark.range(2, 5), ["id"])
    assert sorted(r.id for r in store.read("nodes").collect()) == [0, 1, 2, 3, 4]


def test_three_runs_into_one_graph(spark):
    from callgraph import jobs
    source = source_dir("sf0.001")
    runs = {(r.run, r["set"]): r for r in jobs.lasting_graph_load(spark, source).collect()}
    whole = {r["set"]: r.rows for r in jobs.transcript_graph(spark, source).collect()}
    assert {name: runs[2, name].rows for name in whole} == whole
    for name in whole:
        assert runs[1, name].rows + runs[2, name].added == runs[2, name].rows
        assert runs[3, name].added == 0
