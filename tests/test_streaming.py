"""Streaming jobs end where the batch jobs do, however the input is split and
when the query is stopped and restarted."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from callgraph.plans import graph as G
from callgraph.plans import masters as M
from callgraph.plans.build import Build
from callgraph.sources.tables import Sources
from callgraph.streaming import jobs as S
from conftest import source_dir, spark_rows

FOLDER = "sf0.001"


def split_table(name, dest, parts, reverse=False):
    """Copy a source table into ``parts`` files, optionally in reverse order, to
    serve as a landing folder that receives them one by one."""
    table = pq.read_table(os.path.join(source_dir(FOLDER), f"{name}.parquet"))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_call_counts_over_many_batches(spark, tmp_path):
    land = str(tmp_path / "land")
    split_table("transcript_detail", land, 4, reverse=True)
    got = S.stream_call_counts(spark, land, str(tmp_path / "out"), max_files_per_trigger=1)
    batch = S.stream_call_counts(spark, S.table_glob(source_dir(FOLDER), "transcript_detail"),
                                 str(tmp_path / "one"))
    assert spark_rows(got) == spark_rows(batch)


def test_latest_components_survive_a_restart(spark, tmp_path):
    land = tmp_path / "land"
    files = split_table("transcript_component", str(tmp_path / "all"), 4, reverse=True)
    land.mkdir()
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.link(f, land / os.path.basename(f))
    S.stream_latest_components(spark, source_dir(FOLDER), str(land), out, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, land / os.path.basename(f))
    got = S.stream_latest_components(spark, source_dir(FOLDER), str(land), out,
                                     max_files_per_trigger=1)
    want = Build(Sources(spark, source_dir(FOLDER))).latest_components
    assert spark_rows(got) == spark_rows(want)


def test_participant_upsert_over_many_batches(spark, tmp_path):
    land = str(tmp_path / "land")
    split_table("transcript_person", land, 3, reverse=True)
    got = S.stream_participant_upsert(spark, source_dir(FOLDER), land, str(tmp_path / "out"),
                                      max_files_per_trigger=1)
    b = Build(Sources(spark, source_dir(FOLDER)))
    want = G.participant_upsert(b.src.stored_participant, b.participant_nodes)
    assert spark_rows(got) == spark_rows(want)


def test_call_master_over_many_batches(spark, tmp_path):
    land = str(tmp_path / "land")
    split_table("transcript_detail", land, 3, reverse=True)
    got = S.stream_ecc_append(spark, source_dir(FOLDER), land, str(tmp_path / "out"),
                              max_files_per_trigger=1)
    want = Build(Sources(spark, source_dir(FOLDER))).ecc
    cols = [c for c in M.ECC_COLUMNS if c != "id"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids))


def test_call_master_restart_keeps_assigned_ids(spark, tmp_path):
    land = tmp_path / "land"
    files = split_table("transcript_detail", str(tmp_path / "all"), 4, reverse=True)
    land.mkdir()
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.link(f, land / os.path.basename(f))
    first = {r.keydevid: r.id for r in S.stream_ecc_append(
        spark, source_dir(FOLDER), str(land), out, max_files_per_trigger=1).collect()}
    for f in files[2:]:
        os.link(f, land / os.path.basename(f))
    final = S.stream_ecc_append(spark, source_dir(FOLDER), str(land), out, max_files_per_trigger=1)
    want = Build(Sources(spark, source_dir(FOLDER))).ecc
    cols = [c for c in M.ECC_COLUMNS if c != "id"]
    assert spark_rows(final.select(*cols)) == spark_rows(want.select(*cols))
    now = {r.keydevid: r.id for r in final.collect()}
    assert len(set(now.values())) == len(now)
    assert all(now[k] == i for k, i in first.items() if k in now)
