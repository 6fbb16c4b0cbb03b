"""Iterative graph algorithms as DataFrame joins and aggregations.

Graphs here are bipartite link tables (for example speaker to company). Each
round is a join plus a grouped aggregation, which Spark pre-aggregates inside
each task, so a hub vertex linked to a third of all vertices never collects
its links in one place. Lineage is cut with reliable ``checkpoint()`` into
the shared checkpoint folder, so a lost executor costs one round, not the
whole history. Convergence checks are single-number actions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.sources.workspace import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_components(vertices: DataFrame, links: DataFrame, vertex: str, via: str) -> DataFrame:
    """Connected components of ``vertices`` (column ``vertex``) joined through
    ``links`` (``via``, ``vertex``): two vertices are connected when they share
    a ``via`` value. Returns ``vertex`` and ``component``, the smallest vertex
    of its component (itself when unlinked).

    Minimum-label propagation alternating between the two sides, with a
    pointer-jumping step (a vertex adopts its label's label) that shortens
    long chains.
    """
    links = _cut(links.select(via, vertex).distinct())
    labels = _cut(vertices.select(vertex).distinct().withColumn("component", F.col(vertex)))
    while True:
        via_min = (links.join(labels, vertex).groupBy(via)
                   .agg(F.min("component").alias("via_component")))
        offered = (links.join(via_min, via).groupBy(vertex)
                   .agg(F.min("via_component").alias("offered")))
        step = (labels.join(offered, vertex, "left")
                .select(vertex, F.least("component", F.coalesce("offered", "component"))
                        .alias("component")))
        jumped = (step.alias("s")
                  .join(step.select(F.col(vertex).alias("c"), F.col("component").alias("cc")),
                        F.col("s.component") == F.col("c"), "left")
                  .select(F.col(f"s.{vertex}").alias(vertex),
                          F.least(F.col("s.component"), F.coalesce("cc", F.col("s.component")))
                          .alias("component")))
        nxt = _cut(jumped)
        changed = (nxt.join(labels.withColumnRenamed("component", "old"), vertex)
                   .filter(F.col("component") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            return labels


def bipartite_hops(vertices: DataFrame, links: DataFrame, vertex: str, via: str,
                   source: DataFrame) -> DataFrame:
    """Breadth-first hop distance from ``source`` (one row, column ``vertex``)
    to every vertex reachable through shared ``via`` values. One hop is
    vertex -> via -> vertex. Unreachable vertices are absent."""
    links = _cut(links.select(via, vertex).distinct())
    known = vertices.select(vertex).distinct()
    reached = _cut(source.select(vertex).join(known, vertex, "left_semi")
                   .withColumn("hops", F.lit(0)))
    frontier = reached.select(vertex)
    seen_via = None
    for hop in itertools.count(1):
        vias = links.join(frontier, vertex, "left_semi").select(via).distinct()
        if seen_via is not None:
            vias = vias.join(seen_via, via, "left_anti")
        vias = _cut(vias)
        nxt = (links.join(vias, via, "left_semi").select(vertex).distinct()
               .join(reached.select(vertex), vertex, "left_anti")
               .join(known, vertex, "left_semi"))
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen_via = vias if seen_via is None else _cut(seen_via.unionByName(vias))
        reached = _cut(reached.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
    return reached.select(vertex, F.col("hops").cast("int"))


def undirected_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                        check_every: int = 5) -> DataFrame:
    """PageRank on an undirected graph given as distinct edges (``a``, ``b``)
    between vertex ids (any comparable column type); each edge links both
    ways. Returns ``vertex``, ``rank`` with ranks summing to 1.

    Power iteration: rank(v) = (1 - d) / N + d * sum(rank(u) / deg(u)) over
    neighbours u. Every vertex has an edge, so no rank mass is lost. Stops when
    the largest relative change in a round falls below ``tol``.
    """
    both = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct())
    degree = both.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    out = _cut(both.join(degree, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    n = degree.count()
    base = (1.0 - damping) / n
    ranks = _cut(degree.select(F.col("src").alias("vertex"), F.lit(1.0 / n).alias("rank")))
    for i in itertools.count(1):
        contrib = (out.join(ranks.withColumnRenamed("vertex", "src"), "src")
                   .groupBy(F.col("dst").alias("vertex"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        nxt = contrib.select("vertex", (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        if i % check_every > 1:
            ranks = nxt
            continue
        # Two rounds in a row are kept, so that comparing them repeats neither.
        nxt = _cut(nxt)
        if i % check_every == 1:
            change = (nxt.join(ranks.withColumnRenamed("rank", "old"), "vertex")
                      .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0])
            if change is None or change < tol:
                return nxt
        ranks = nxt
