"""Graph algorithms and text mining against brute-force versions."""

from __future__ import annotations

import collections

import numpy as np
from pyspark.sql import functions as F

from callgraph.operators.graph_algorithms import (bipartite_components, bipartite_hops,
                                                  undirected_pagerank)
from callgraph.plans.build import Build
from callgraph.sources.tables import Sources
from conftest import source_dir

LINKS = [(100, 1), (100, 2), (101, 2), (101, 3), (102, 5), (103, 6), (103, 7), (104, 7),
         (104, 8), (105, 8), (105, 9), (106, 9), (106, 10)]
VERTICES = list(range(1, 12))


def test_components_match_union_find(spark):
    links = spark.createDataFrame(LINKS, "p BIGINT, v BIGINT")
    verts = spark.createDataFrame([(v,) for v in VERTICES], "v BIGINT")
    got = {r.v: r.component for r in bipartite_components(verts, links, "v", "p").collect()}
    parent = {v: v for v in VERTICES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_p = collections.defaultdict(list)
    for p, v in LINKS:
        by_p[p].append(v)
    for vs in by_p.values():
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in VERTICES:
        groups[find(v)].append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    assert got == want


def test_hops_match_breadth_first_search(spark):
    links = spark.createDataFrame(LINKS, "p BIGINT, v BIGINT")
    verts = spark.createDataFrame([(v,) for v in VERTICES], "v BIGINT")
    source = spark.createDataFrame([(6,)], "v BIGINT")
    got = {r.v: r.hops for r in bipartite_hops(verts, links, "v", "p", source).collect()}
    assert got == {6: 0, 7: 1, 8: 2, 9: 3, 10: 4}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (5, 6), (6, 4), (7, 1)]
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r.vertex: r.rank for r in undirected_pagerank(df).collect()}
    n = 7
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[a - 1, b - 1] = adj[b - 1, a - 1] = 1
    m = adj / adj.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    for v in range(1, n + 1):
        assert abs(got[v] - r[v - 1]) / r[v - 1] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def test_words_end_at_every_white_space_character(spark):
    from callgraph.functions.scalars import WHITE_SPACE_CLASS, words
    chars = spark.range(1, 0x10000).filter("id NOT BETWEEN 55296 AND 57343").select(
        F.udf(lambda i: f"a{chr(i)}b")("id").alias("t"))
    split = chars.select("t", F.size(words("t")).alias("n"), F.col("t").rlike(WHITE_SPACE_CLASS).alias("white"))
    assert split.filter("n = 2").count() == 25
    assert split.filter((F.col("n") == 2) != F.col("white")).count() == 0


def test_approximate_queries_stay_within_bounds(spark):
    from callgraph.plans import analytics as A
    b = Build(Sources(spark, source_dir("sf0.01")))
    st = b.statements
    exact = {r.companyid: r.n for r in st.groupBy("companyid").agg(
        F.count_distinct("c_transcriptpersonid").alias("n")).collect()}
    for r in A.approx_distinct_speakers(st).collect():
        e = exact[r.companyid]
        assert abs(r.speakers - e) <= (1 if e < 20 else 0.05 * e)
    lengths = collections.defaultdict(list)
    for r in st.filter(F.col("componenttext").isNotNull()).select(
            "speakertypename", F.length("componenttext").alias("n")).collect():
        lengths[r.speakertypename].append(r.n)
    for r in A.approx_statement_length_quantiles(b.statement_sizes).collect():
        xs = sorted(lengths[r.speakertypename])
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = int(np.ceil(q * len(xs)))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(xs))
