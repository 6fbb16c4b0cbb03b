"""Calls as conversations: who said what and in which order, texts cut for
retrieval, whole transcripts, and what was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgraph.functions.scalars import WHITE_SPACE_CLASS, strip_white_space
from callgraph.operators.dedup import asc
from callgraph.plans import transcripts as X
from callgraph.plans.build import Build
from callgraph.sources.graph_store import GraphStore


def said_edges(statement_keys: DataFrame, participant_nodes: DataFrame) -> DataFrame:
    """Speaker to statement, for speakers that have a node."""
    return (statement_keys.select(F.col("c_transcriptpersonid").alias("src"), F.col("c_transcriptcomponentid").alias("dst"))
            .join(participant_nodes.select(F.col("c_transcriptpersonid").alias("src")), "src", "left_semi").distinct())


def next_edges(statement_places: DataFrame, given_at: DataFrame) -> DataFrame:
    """Statement to the one that follows it in a call, by ``order``, then id. Gaps
    in the numbering don't break the chain; a statement of several calls has a
    place in each. No window holds more than one call."""
    placed = given_at.join(statement_places.select(F.col("c_transcriptcomponentid").alias("src"), "order"), "src")
    call = Window.partitionBy("dst").orderBy(asc("order"), asc("src"))
    return (placed.select("src", F.lead("src").over(call).alias("dst"))
            .filter(F.col("dst").isNotNull()).distinct())


def conversation_graph(build: Build, store: GraphStore) -> DataFrame:
    """Add who said each statement and which statement followed to the stored
    graph, after its nodes. Returns the edges: ``edge`` (``said`` or ``next``),
    ``src``, ``dst``."""
    store.append("participant_nodes", build.participant_nodes, ["c_transcriptpersonid"])
    store.append("statement_nodes", build.statement_nodes, ["c_transcriptcomponentid"])
    edges = {"said": said_edges(build.statement_keys, store.read("participant_nodes")),
             "next": next_edges(store.read("statement_nodes"), build.was_given_at_edges)}
    for name, rows in edges.items():
        store.append(f"{name}_edges", rows, ["src", "dst"])
    said, following = (store.read(f"{name}_edges").select(F.lit(name).alias("edge"), "src", "dst") for name in edges)
    return said.unionByName(following)


def text_chunks(statement_nodes: DataFrame, longest: int = 1000) -> DataFrame:
    """Cut texts into pieces of at most ``longest`` characters: each as long as
    possible, ending with white space or the text; a longer word is cut.
    Joined in order the pieces give the exact text. Blank texts have none.

    One pattern says all of it: the rest of the text if it fits, else as much as
    ends with white space, else as much as is allowed.
    """
    piece = rf"(?s).{{1,{longest}}}\z|.{{0,{longest - 1}}}{WHITE_SPACE_CLASS}|.{{{longest}}}"
    return (statement_nodes.filter(strip_white_space("text") != "")
            .select("c_transcriptcomponentid",
                    F.posexplode(F.regexp_extract_all("text", F.lit(piece), F.lit(0))).alias("place", "text"))
            .select("c_transcriptcomponentid", (F.col("place") + 1).alias("chunk"), "text"))


def statement_chunk_graph(build: Build, store: GraphStore) -> DataFrame:
    """Store the chunks of all statements as nodes, then the edges from each chunk
    to its statement and to the next chunk. Returns the chunk nodes."""
    key = ["c_transcriptcomponentid", "chunk"]
    store.append("chunk_nodes", text_chunks(build.statement_nodes), key)
    chunks = store.read("chunk_nodes")
    ids = chunks.select(*key)
    store.append("chunk_of_edges", ids.withColumn("dst", F.col("c_transcriptcomponentid")), key)
    following = ids.select("c_transcriptcomponentid", (F.col("chunk") - 1).alias("chunk"), F.col("chunk").alias("dst"))
    store.append("next_chunk_edges", following.filter(F.col("chunk") > 0), key)
    return chunks


def call_transcripts(build: Build) -> DataFrame:
    """Each loaded call as one readable document with its company's details:
    speaker and text of every statement that isn't blank, in order."""
    spoken = (build.latest_components.join(build.ecc.select("companyid", "keydevid"), ["companyid", "keydevid"], "left_semi")
              .filter(strip_white_space("componenttext") != ""))
    line = F.concat(F.coalesce(F.concat("transcriptpersonname", F.lit(": ")), F.lit("")), F.col("componenttext"))
    documents = (spoken.groupBy("companyid", "keydevid")
                 .agg(F.count(F.lit(1)).alias("statements"),
                      F.sort_array(F.collect_list(F.struct("c_componentorder", line.alias("line")))).alias("lines"))
                 .select("companyid", "keydevid", "statements", F.array_join("lines.line", "\n\n").alias("transcript")))
    details = build.company.select("companyid", "companyname", "country", "industry")
    return (build.ecc.join(details, "companyid").join(documents, ["companyid", "keydevid"], "left")
            .select("keydevid", "companyid", "companyname", "country", "industry", "title", "datetime_utc",
                    F.coalesce("statements", F.lit(0).cast("bigint")).alias("statements"),
                    F.coalesce("transcript", F.lit("")).alias("transcript")))


def statements_as_of(build: Build, hours: int | None = 168) -> DataFrame:
    """Each loaded call's statements as they were known ``hours`` after it began:
    the latest revision among the transcripts created by then. ``current`` says
    whether the position still holds the same statement today."""
    calls = build.ecc.filter(F.col("datetime_utc").isNotNull()).select("companyid", "keydevid", "datetime_utc")
    created = build.src.transcript.select("transcriptid", "transcriptcreationdateutc")
    known = X.transcript_scope(build.src, build.company).join(calls, ["companyid", "keydevid"]).join(created, "transcriptid")
    if hours is not None:
        known = known.filter(F.col("transcriptcreationdateutc") <= F.col("datetime_utc") + F.make_dt_interval(hours=F.lit(hours)))
    keys = X.latest_component_keys(build.src, build.company, known.select("companyid", "keydevid", "transcriptid"))
    place = ["companyid", "keydevid", "c_componentorder"]
    today = build.latest_keys.select(*place, F.col("c_transcriptcomponentid").alias("today"))
    return (X.with_text(build.src, keys).join(today, place, "left")
            .select("keydevid", "c_componentorder", "transcriptid", "c_transcriptcomponentid", "transcriptpersonname",
                    "speakertypename", "componenttext",
                    F.col("today").eqNullSafe(F.col("c_transcriptcomponentid")).alias("current")))
