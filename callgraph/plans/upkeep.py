"""Upkeep of a stored graph: first loads, refreshes, undone runs, removed companies.

Each job works out which nodes and edges must be added, changed or deleted,
writes exactly those to the graph store and returns them as a report: ``set``,
``src``, ``dst`` and ``action``. For nodes ``src`` is the key and ``dst`` is null.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.plans import graph as G
from callgraph.plans.build import Build
from callgraph.plans.loads import STORED, append_sets
from callgraph.sources.graph_store import GraphStore
from callgraph.sources.staging import write_failed_ids
from callgraph.sources.tables import Sources
from callgraph.sources.workspace import saved

TRANSCRIPT_SETS = G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS


# What turns one state of a set into another.
def difference(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks (action ``add``) or has with other
    properties (``change``; null equals null), and the keys only ``old`` has
    (``delete``, without properties)."""
    sides = [side.select(*keys, F.struct(*new.columns).alias(name)) for side, name in ((old, "_old"), (new, "_new"))]
    action = (F.when(F.col("_old").isNull(), "add").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "change"))
    properties = [F.col(f"_new.{c}").alias(c) for c in new.columns if c not in keys]
    return (sides[0].join(sides[1], keys, "full_outer").withColumn("action", action)
            .filter(F.col("action").isNotNull()).select(*keys, *properties, "action"))


def apply_difference(store: GraphStore, name: str, changes: DataFrame, run: str = "", always: bool = False) -> None:
    """Write the rows of ``difference`` to the stored set, without any only if
    ``always``. Doing so twice equals once."""
    if always or not changes.isEmpty():
        deleted = F.col("action") == "delete"
        store.append(name, changes.filter(~deleted).drop("action"), G.set_keys(name), run,
                     gone=changes.filter(deleted))


def change_report(changes: dict[str, DataFrame], key_type: str = "bigint") -> DataFrame:
    """``set``, ``src``, ``dst`` and ``action`` of all changes."""
    def rows(name: str, df: DataFrame) -> DataFrame:
        src, dst = (*G.set_keys(name), None)[:2]
        return df.select(F.lit(name).alias("set"), F.col(src).cast(key_type).alias("src"),
                         (F.col(dst) if dst else F.lit(None)).cast(key_type).alias("dst"), "action")
    return functools.reduce(DataFrame.unionByName, [rows(name, df) for name, df in changes.items()])


# A load after new transcript revisions.
REFRESHED_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def graph_refresh(src: Sources, store: GraphStore, since: dt.datetime = REFRESHED_SINCE) -> DataFrame:
    """Bring the graph from its state before the transcripts created at ``since`` or
    later up to date. Merging alone would leave superseded statements in place.

    An empty ``store`` first receives that earlier state. The stored sets are then
    compared with those of all transcripts, and the differences written.
    """
    build = Build(src)
    if not store.versions("statement_nodes"):
        earlier = Sources(src.spark, src.source_dir)
        earlier.replace("transcript", src.transcript.filter(F.col("transcriptcreationdateutc") < F.lit(since)))
        before = Build(earlier, company=build.company, ecc=build.ecc)
        append_sets(store, {name: before.graph_set(name) for name in TRANSCRIPT_SETS}, new_keys=True)
    changes = {name: saved(difference(store.read(name), build.graph_set(name), G.set_keys(name)), "refresh")
               for name in TRANSCRIPT_SETS}
    for name, rows in changes.items():
        apply_difference(store, name, rows)
    return change_report(changes)


# An undone run.
UNDO = "undo of "


def load_rollback(store: GraphStore, run: str) -> DataFrame:
    """Undo one run of a stored transcript graph: the graph becomes what the
    other runs alone leave. It is worked out from the store, without the sources.

    Reports what is gone (``delete``) and which nodes got earlier properties back
    (``restore``).
    """
    changes = {}
    for name in TRANSCRIPT_SETS:
        runs = {v["run"] for v in store.versions(name)}
        undone = {run} | {r for r in runs if UNDO + r in runs}
        kept, keys = runs - undone - {UNDO + r for r in undone}, G.set_keys(name)
        now, before = store.read(name, digests=True), store.read(name, kept, digests=True)
        found = saved(difference(now, now.limit(0) if before is None else before, keys).drop("digest"), "rollback-keys")
        # Only what comes back needs its properties.
        back, deleted = found.filter("action != 'delete'"), found.filter("action = 'delete'")
        rows = store.read(name, kept, only=back.select(*keys))
        rows = store.read(name).limit(0) if rows is None else rows
        changes[name] = saved(rows.join(back, keys).unionByName(deleted, allowMissingColumns=True), "rollback")
    for name, rows in changes.items():
        # Also an undo without changes leaves its mark, for those that follow.
        apply_difference(store, name, rows, UNDO + run, always=True)
    return change_report(changes).withColumn(
        "action", F.when(F.col("action") == "change", "restore").otherwise(F.col("action")))


# Companies that left the source.
def company_removal(sets: dict[str, DataFrame], companies: DataFrame) -> dict[str, DataFrame]:
    """What leaves the whole graph with ``companies`` (``companyid``): their nodes
    and calls, every edge that loses an end, and then the other nodes that had an
    edge before and have none left. Returns the keys to delete by set."""
    gone = {"company_nodes": sets["company_nodes"].join(companies, "companyid", "left_semi").select("companyid")}
    gone["ecc_nodes"] = saved(
        sets["arranged_edges"].join(gone["company_nodes"].withColumnRenamed("companyid", "src"), "src", "left_semi")
        .select(F.col("dst").alias("keydevid")).distinct(), "removed-calls")
    emptied = {}
    for name, ends in G.EDGE_ENDPOINTS.items():
        edges = sets[name].select("src", "dst")
        for end, (node_set, key) in zip(("src", "dst"), ends):
            lost = gone.get(node_set) if node_set in ("company_nodes", "ecc_nodes") else None
            flag = f"lost_{end}"
            if lost is None:
                edges = edges.withColumn(flag, F.lit(False))
            else:
                edges = (edges.join(lost.select(F.col(key).alias(end), F.lit(True).alias(flag)), end, "left")
                         .withColumn(flag, F.coalesce(flag, F.lit(False))))
        edges = saved(edges.select("src", "dst", (F.col("lost_src") | F.col("lost_dst")).alias("lost")), "edges")
        gone[name] = edges.filter("lost").select("src", "dst")
        for end, (node_set, key) in zip(("src", "dst"), ends):
            if node_set not in ("company_nodes", "ecc_nodes"):
                emptied.setdefault(node_set, []).append(edges.select(F.col(end).alias(key), "lost"))
    for node_set, ends in emptied.items():
        key = G.set_keys(node_set)[0]
        left = functools.reduce(DataFrame.unionByName, ends).groupBy(key).agg(F.every("lost").alias("alone"))
        gone[node_set] = sets[node_set].select(key).join(left.filter("alone"), key, "left_semi")
    return {name: gone[name] for name in G.NODE_SETS + G.EDGE_SETS}


def graph_company_removal(build: Build, store: GraphStore) -> DataFrame:
    """Remove the companies without a ``company_info`` row from the stored graph.
    An empty ``store`` first receives the whole graph."""
    names = G.NODE_SETS + G.EDGE_SETS
    if not store.versions("company_nodes"):
        append_sets(store, {name: build.graph_set(name) for name in names}, new_keys=True)
    left = build.company.select("companyid").join(build.src.company_info, "companyid", "left_anti")
    removed = {name: saved(keys.withColumn("action", F.lit("delete")), "removal")
               for name, keys in company_removal({name: store.read(name) for name in names}, left).items()}
    for name, keys in removed.items():
        if not keys.isEmpty():
            store.append(name, store.read(name).limit(0), G.set_keys(name), gone=keys)
    return change_report(removed, "string").drop("action")


# The first load of an empty graph.
def first_pass_outcomes(held: DataFrame) -> DataFrame:
    """Which companies a first load creates if a company is refused as soon as one
    of its ids is held by a company created before it, in the order of company ids.

    ``held`` has one row per company and id (``companyid``, ``id``). Returns
    ``companyid``, ``created`` and ``clashes`` (ids that were held at its turn).

    Companies are settled side by side: one is created once it comes first
    among the open companies at each of its ids, and refuses the others there. Only
    ids that several companies share take part.
    """
    shared = held.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")
    shared = saved(held.join(shared, "id", "left_semi").select("companyid", "id"), "shared-ids")
    open_rows, holders = shared, None
    while not open_rows.isEmpty():
        first = open_rows.groupBy("id").agg(F.min("companyid").alias("first"))
        created = (open_rows.join(first, "id").groupBy("companyid")
                   .agg(F.every(F.col("companyid") == F.col("first")).alias("leads")).filter("leads").select("companyid"))
        taken = saved(open_rows.join(created, "companyid", "left_semi").select("id", F.col("companyid").alias("holder")),
                      "taken-ids")
        settled = open_rows.join(taken, "id").select("companyid").distinct()
        open_rows = saved(open_rows.join(settled, "companyid", "left_anti"), "open-ids")
        holders = taken if holders is None else holders.unionByName(taken)
    companies = held.select("companyid").distinct()
    if holders is None:
        return companies.select("companyid", F.lit(True).alias("created"), F.lit(0).cast("bigint").alias("clashes"))
    clashes = (shared.join(holders, "id").filter(F.col("holder") < F.col("companyid"))
               .groupBy("companyid").agg(F.count(F.lit(1)).alias("clashes")))
    return (companies.join(clashes, "companyid", "left").na.fill(0, ["clashes"])
            .select("companyid", (F.col("clashes") == 0).alias("created"), "clashes"))


def two_pass_first_load(build: Build, store: GraphStore, failed_path: str) -> DataFrame:
    """Load an empty graph fast: append each company's statements without looking
    for earlier ones, refuse companies with ids that are taken, write those to
    the failed list and merge them in a second pass.

    Returns per master company its ``outcome`` (``created``, ``refused`` or
    ``no_data``), its number of ``statements`` and how many of them clashed.
    """
    rows = build.statement_keys.select("companyid", F.col("c_transcriptcomponentid").alias("id"))
    outcomes = saved(first_pass_outcomes(rows), "outcomes")
    sizes = rows.groupBy("companyid").agg(F.count(F.lit(1)).alias("statements"))
    report = saved(build.company.select("companyid").join(outcomes, "companyid", "left").join(sizes, "companyid", "left")
                   .select("companyid", F.when(F.col("created"), "created").when(~F.col("created"), "refused")
                           .otherwise("no_data").alias("outcome"),
                           F.coalesce("statements", F.lit(0).cast("bigint")).alias("statements"),
                           F.coalesce("clashes", F.lit(0).cast("bigint")).alias("clashes")), "first-load")
    write_failed_ids(report.filter("outcome = 'refused'"), failed_path)
    for outcome, new_keys in (("created", True), ("refused", False)):
        part = report.filter(F.col("outcome") == outcome).select("companyid")
        own = Build(build.src, company_ids=part, company=build.company, ecc=build.ecc)
        append_sets(store, {"participant_nodes": own.participant_nodes}, outcome)
        nodes = build.statement_nodes.join(own.statement_keys.select("c_transcriptcomponentid").distinct(),
                                           "c_transcriptcomponentid", "left_semi")
        append_sets(store, {"statement_nodes": nodes, "participated_in_edges": own.participated_in_edges,
                            "was_given_at_edges": own.was_given_at_edges}, outcome, new_keys)
    return report
