"""Load jobs: staging, graph loads, load status, retries, resume and the
restartable end-to-end build.

Every job writes to folders it is given. A stage that finished leaves its
data and a ``_SUCCESS`` marker; a restarted run skips finished stages and
recomputes the rest from what earlier stages wrote, so a stop at any point
followed by a restart gives the same result as an uninterrupted run.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.operators.numbering import with_position
from callgraph.plans import graph as G
from callgraph.plans import transcripts as X
from callgraph.plans.build import Build
from callgraph.plans.masters import COMPANY_COLUMNS, COMPANY_MASTER_SQL, CUTOFF, ECC_MASTER_SQL, ECC_SCHEMA
from callgraph.sources.graph_store import GraphStore, export_sets
from callgraph.sources.staging import (DIGIT_FROM, DIGIT_TO, STRIP_CLASS, parse_failed_ids,
                                       read_failed_lines, read_jsonl, write_failed_ids, write_jsonl)
from callgraph.sources.tables import Sources
from callgraph.sources.workspace import exists, read_text, saved, write_text

COMPANY_SCHEMA = ("id BIGINT, companyid BIGINT, companyname STRING, symbol STRING, country STRING, "
                  "industry STRING")


@dataclass
class Staged:
    statements: DataFrame
    participation: DataFrame
    participants: DataFrame


def stage_statements(build: Build, stage_dir: str) -> Staged:
    """Write statements, participations and participants as JSON Lines, plus
    the duplicate-component and no-data reports, and read the three staged
    datasets back with their declared schemas."""
    write_jsonl(build.statements, f"{stage_dir}/statements")
    write_jsonl(build.participation, f"{stage_dir}/participation")
    write_jsonl(build.unique_participants, f"{stage_dir}/participants")
    X.duplicate_component_count(build.latest_keys).write.mode("error").parquet(
        f"{stage_dir}/reports/duplicate_components")
    X.companies_without_data(build.load_companies, build.latest_keys).write.mode(
        "error").parquet(f"{stage_dir}/reports/companies_without_data")
    return read_staged(build.src.spark, stage_dir)


def read_staged(spark: SparkSession, stage_dir: str) -> Staged:
    return Staged(
        statements=read_jsonl(spark, f"{stage_dir}/statements", X.STATEMENT_SCHEMA),
        participation=read_jsonl(spark, f"{stage_dir}/participation", X.PARTICIPATION_SCHEMA),
        participants=read_jsonl(spark, f"{stage_dir}/participants", X.PARTICIPATION_SCHEMA))


def jsonl_round_trip(statements: DataFrame, path: str) -> DataFrame:
    """Stage rows as JSON Lines and read them back with the declared schema.

    What was staged at ``path`` before is overwritten for every reader: the rows go
    to a new attempt folder, and ``path``/current then names it. Nothing is deleted.
    """
    attempt = f"attempt-{uuid.uuid4().hex}"
    write_jsonl(statements, f"{path}/{attempt}")
    write_text(statements.sparkSession, f"{path}/current", attempt)
    return read_jsonl(statements.sparkSession, f"{path}/{read_text(statements.sparkSession, f'{path}/current')}",
                      X.STATEMENT_SCHEMA)


#: The run that an empty graph's first speaker nodes belong to.
STORED = "stored"


def load_transcript_graph(staged: Staged, ecc: DataFrame, stored_participants: DataFrame,
                          store: GraphStore, run: str = "") -> DataFrame:
    """Load speaker and statement nodes, then participation and
    statement-to-call edges, from staged datasets into ``store``.

    Only the staged rows are written. They take the place of stored rows with
    the same key (nulls included), all else stays. Nodes are written before
    edges, and loading the same staged data twice equals loading it once.
    Returns each set's size after the load.
    """
    start_graph(store, stored_participants)
    append_sets(store, {
        "participant_nodes": G.participant_nodes(staged.participants),
        "statement_nodes": G.statement_nodes(staged.statements),
        "participated_in_edges": G.participated_in_edges(staged.participation, ecc),
        "was_given_at_edges": G.was_given_at_edges(staged.statements, ecc)}, run)
    return set_counts(store, G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS)


def start_graph(store: GraphStore, stored_participants: DataFrame) -> None:
    """Put the speaker nodes of earlier loads into a graph that has none."""
    if not store.versions("participant_nodes"):
        store.append("participant_nodes", stored_participants, G.set_keys("participant_nodes"), STORED)


def append_sets(store: GraphStore, sets: dict[str, DataFrame], run: str = "", new_keys: bool = False) -> None:
    """Append node and edge sets in the given order, which puts nodes first."""
    for name, rows in sets.items():
        store.append(name, rows, G.set_keys(name), run, new_keys=new_keys)


def strict_create_participants(build: Build, store: GraphStore) -> DataFrame:
    """First load of speakers: if any is stored already, nothing is written.
    Otherwise nodes and edges are appended without a merge. Returns the clashes."""
    start_graph(store, build.src.stored_participant)
    clashes = saved(G.strict_create_participants(store.read("participant_nodes"), build.participant_nodes), "clashes")
    if clashes.isEmpty():
        append_sets(store, {name: build.graph_set(name) for name in ("participant_nodes", "participated_in_edges")},
                    new_keys=True)
    return clashes


def load_base_graph(build: Build, store: GraphStore) -> DataFrame:
    """Company, country, industry and call nodes, then the three company
    edge sets, merged into ``store``; a rerun adds nothing."""
    names = G.BASE_NODE_SETS + G.BASE_EDGE_SETS
    append_sets(store, {name: build.graph_set(name) for name in names})
    return set_counts(store, names)


def load_in_parts(companies: DataFrame, load: Callable[[DataFrame], None], most: int = 20) -> list[tuple[int, str]]:
    """Load ``companies`` together; where that fails, load halves apart, until the
    companies at fault stand alone. Returns those with their errors; all others
    are loaded. More than ``most`` failures are a fault of the target, not of
    companies, and raise the last error. ``load`` must bear repetition."""
    failed: list[tuple[int, str]] = []

    def attempt(part: DataFrame) -> None:
        try:
            load(part)
        except AnalysisException:
            raise  # the plan is wrong, whatever the companies
        except Exception as error:
            low, high, middle = part.agg(F.min("companyid"), F.max("companyid"),
                                         F.percentile_approx("companyid", 0.5, 1_000_000)).first()
            if low == high:
                failed.append((low, str(error)))
            if low is None or len(failed) > most:
                raise
            if low < high:
                middle = min(middle, high - 1)
                attempt(part.filter(F.col("companyid") <= middle))
                attempt(part.filter(F.col("companyid") > middle))

    attempt(companies)
    return failed


def load_companies(build: Build, store: GraphStore, run_dir: str, run: str = "") -> DataFrame:
    """Stage the statements of the build's companies and load them into
    ``store``. A company that cannot be written does not stop the others; the
    failed list under ``run_dir`` names it and all companies with invalid
    statements. Returns the staged statements of the loaded companies."""
    spark, staged_parts = build.src.spark, []
    everything = build.load_companies.select("companyid")

    def load(part: DataFrame) -> None:
        own = build if part is everything else Build(build.src, company_ids=part, company=build.company, ecc=build.ecc)
        staged = stage_statements(own, f"{run_dir}/stage/attempt-{uuid.uuid4().hex}")
        load_transcript_graph(staged, own.ecc, own.src.stored_participant, store, run)
        staged_parts.append(staged.statements)

    refused = load_in_parts(everything, load)
    status = X.load_status(build.load_companies, build.latest_keys).filter(F.col("status") == "failed")
    refused = spark.createDataFrame([(companyid,) for companyid, _ in refused], "companyid BIGINT")
    write_failed_ids(status.select("companyid").unionByName(refused), f"{run_dir}/failed/attempt-{uuid.uuid4().hex}")
    empty = spark.createDataFrame([], X.STATEMENT_SCHEMA)
    return functools.reduce(DataFrame.unionByName, staged_parts or [empty])


def counts_report(spark: SparkSession, sets: list[tuple[str, DataFrame | None]]) -> DataFrame:
    """(set, rows) per named dataset, 0 for a missing one, as one lazy union
    of counts: a single action runs all of them, concurrently where the
    planner can."""
    out = None
    for name, df in sets:
        if df is None:
            one = spark.createDataFrame([(name, 0)], "set STRING, rows BIGINT")
        else:
            one = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("set"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def set_counts(store: GraphStore, names: list[str]) -> DataFrame:
    return counts_report(store.spark, [(n, store.read(n)) for n in names])


def company_load_status(build: Build, failed_path: str) -> DataFrame:
    """Classify each master company and write the failed list for a retry."""
    status = X.load_status(build.load_companies, build.latest_keys)
    write_failed_ids(status.filter(F.col("status") == "failed"), failed_path)
    return status


def company_lookup(src: Sources, company: DataFrame, companyid: int) -> DataFrame:
    """One master company with each of its transcripts since the cutoff, or with
    none; an unknown id gives no row. Both tables are filtered while they are read."""
    found = (company.filter(F.col("companyid") == F.lit(companyid))
             .select("companyid", "companyname", "country", "industry"))
    calls = (src.transcript_detail
             .filter((F.col("companyid") == F.lit(companyid)) & (F.col("mostimportantdateutc") >= F.lit(CUTOFF)))
             .select("companyid", "keydevid", "transcriptid").distinct())
    return found.join(calls, "companyid", "left")


def companies_after(company: DataFrame, companyid: int) -> DataFrame:
    """Master companies with an id strictly above ``companyid``, in id order."""
    return (company.filter(F.col("companyid") > F.lit(companyid))
            .select("companyid", "companyname", "country", "industry").orderBy("companyid"))


def middle_company(company: DataFrame) -> int | None:
    """The id half-way through the master, where a stopped load would resume."""
    return company.agg(F.percentile_approx("companyid", 0.5, 1_000_000)).first()[0]


def load_worklist(company: DataFrame, failed_lines: DataFrame, after: int | None) -> DataFrame:
    """The companies of the next load in order: pass ``retry`` for those in the
    failed list, pass ``resume`` for those after the checkpoint (all without one)."""
    columns = ["companyid", "companyname", "country", "industry"]
    retry = company.join(parse_failed_ids(failed_lines), "companyid", "left_semi").select(*columns)
    resume = company.select(*columns) if after is None else companies_after(company, after)
    parts = [with_position(part, ["companyid"]).select(
        F.lit(name).alias("pass"), (F.col("position") + 1).alias("position"), *columns)
        for name, part in (("retry", retry), ("resume", resume))]
    return parts[0].unionByName(parts[1])


def failed_list_round_trip(build: Build, path: str) -> DataFrame:
    """Write the failed list of the load status and read it back as company ids."""
    company_load_status(build, path)
    return parse_failed_ids(read_failed_lines(build.src.spark, path))


LASTING_RUNS = ["first", "second", "retry"]


def lasting_graph_load(src: Sources, run_dir: str) -> DataFrame:
    """Load the transcript graph in three runs into one stored graph: companies
    up to the middle one, those after it, then the failed list. Returns, per run
    and set, the rows ``added``, those ``changed`` and the size after the run.

    Started again on the same ``run_dir``, it skips the runs that finished and
    repeats the one that was stopped, which changes nothing that is already in.
    """
    build = Build(src)
    middle = middle_company(build.company) or 0
    parts = [build.company.filter(F.col("companyid") <= middle), companies_after(build.company, middle),
             retry_companies(src, src.failed_company_log)]
    store = GraphStore(src.spark, f"{run_dir}/graph")
    for run, companies in zip(LASTING_RUNS, parts):
        if not exists(src.spark, f"{run_dir}/{run}.done"):
            own = Build(src, company_ids=companies.select("companyid"), company=build.company, ecc=build.ecc)
            load_companies(own, store, f"{run_dir}/{run}", run)
            write_text(src.spark, f"{run_dir}/{run}.done", "")
    report = []
    for number in range(1, len(LASTING_RUNS) + 1):
        runs = [STORED, *LASTING_RUNS[:number]]
        report += [changes_of_set(store.read(name, runs[:-1], digests=True), store.read(name, runs, digests=True),
                                  G.set_keys(name))
                   .select(F.lit(number).alias("run"), F.lit(name).alias("set"), "added", "changed", "rows")
                   for name in G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS]
    return functools.reduce(DataFrame.unionByName, report)


def changes_of_set(before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: how many rows of a graph set are new, and how many kept ones
    have another property than before."""
    old = (before if before is not None else after.limit(0)).select(
        *keys, F.struct(*after.columns).alias("old"))
    new = after.select(*keys, F.struct(*after.columns).alias("new"))
    count = lambda test: F.count_if(test).cast("bigint")
    return new.join(old, keys, "left").agg(
        count(F.col("old").isNull()).alias("added"),
        count(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
        F.count(F.lit(1)).alias("rows"))


def retry_companies(src: Sources, failed_lines: DataFrame) -> DataFrame:
    """Master companies named in a failed-company list, each once; malformed
    lines and unknown ids produce nothing."""
    return parse_failed_ids(failed_lines).select("companyid").distinct()


def retry_failed(src: Sources, failed_lines: DataFrame, run_dir: str, graph_dir: str) -> DataFrame:
    """Reload statements for the listed companies and add them to the graph in
    ``graph_dir``. Companies that fail again go to a new failed list under
    ``run_dir``."""
    build = Build(src, company_ids=retry_companies(src, failed_lines))
    return load_companies(build, GraphStore(src.spark, graph_dir), run_dir)


def resume_load(src: Sources, checkpoint_path: str, run_dir: str, graph_dir: str) -> DataFrame:
    """Load the master companies whose id is above the checkpoint (all when
    there is none) into the graph in ``graph_dir``, then record the last
    completed company as the new checkpoint."""
    text = read_text(src.spark, checkpoint_path)
    after = int(text.strip()) if text and text.strip() else None
    build = Build(src)
    ids = build.company if after is None else companies_after(build.company, after)
    build = Build(src, company_ids=ids.select("companyid"), company=build.company)
    statements = load_companies(build, GraphStore(src.spark, graph_dir), run_dir)
    last = build.load_companies.agg(F.max("companyid")).first()[0]
    if last is not None:
        write_text(src.spark, checkpoint_path, str(last))
    return statements


FULL_BUILD_STAGES = ["company_master", "ecc_master", "base_graph", "extract_statements",
                     "transcript_graph", "company_load_status"]


def full_graph_build(src: Sources, run_dir: str, stop_after: str | None = None) -> DataFrame:
    """Sources to master tables, base graph, staged statements, transcript
    graph and load status, in that order, restartable.

    Each stage writes into a new attempt folder under ``run_dir`` and, once
    done, records that folder in ``<stage>.done``. A rerun skips finished
    stages and reads their output from the recorded folder, which also cuts
    the lineage between stages; a stage stopped half-way is redone in a new
    attempt folder, so nothing already written is replaced or deleted. Graph
    sets merge idempotently, so redoing a graph stage adds nothing twice.
    ``stop_after`` ends the run after that stage (used to check that a
    restart finishes the same way).
    """
    spark = src.spark
    src.validate_sources()
    store = GraphStore(spark, f"{run_dir}/graph")

    def done(stage: str) -> str | None:
        return read_text(spark, f"{run_dir}/{stage}.done")

    def attempt(stage: str) -> str:
        return f"{run_dir}/{stage}/attempt-{uuid.uuid4().hex}"

    def finish(stage: str, path: str) -> bool:
        write_text(spark, f"{run_dir}/{stage}.done", path)
        return stage == stop_after

    def report() -> DataFrame:
        return _build_report(spark, run_dir, store)

    build = Build(src)
    if not done("company_master"):
        path = attempt("company_master")
        build.company.select(*COMPANY_COLUMNS).write.mode("error").parquet(path)
        if finish("company_master", path):
            return report()
    company = spark.read.schema(COMPANY_SCHEMA).parquet(done("company_master"))
    build = Build(src, company=company)
    if not done("ecc_master"):
        path = attempt("ecc_master")
        build.ecc.write.mode("error").parquet(path)
        if finish("ecc_master", path):
            return report()
    build = Build(src, company=company,
                  ecc=spark.read.schema(ECC_SCHEMA).parquet(done("ecc_master")))
    if not done("base_graph"):
        load_base_graph(build, store)
        if finish("base_graph", store.root):
            return report()
    if not done("extract_statements"):
        path = attempt("extract_statements")
        stage_statements(build, path)
        if finish("extract_statements", path):
            return report()
    staged = read_staged(spark, done("extract_statements"))
    if not done("transcript_graph"):
        load_transcript_graph(staged, build.ecc, src.stored_participant, store)
        if finish("transcript_graph", store.root):
            return report()
    if not done("company_load_status"):
        path = attempt("company_load_status")
        X.load_status(build.company, build.latest_keys).write.mode("error").parquet(
            f"{path}/status")
        write_failed_ids(spark.read.parquet(f"{path}/status")
                         .filter(F.col("status") == "failed"), f"{path}/failed")
        finish("company_load_status", path)
    return report()


def _build_report(spark: SparkSession, run_dir: str, store: GraphStore) -> DataFrame:
    def output(stage: str, sub: str, reader) -> DataFrame | None:
        path = read_text(spark, f"{run_dir}/{stage}.done")
        return None if path is None else reader(f"{path}{sub}")

    parquet, text = spark.read.parquet, spark.read.text
    sets = [("company_master", output("company_master", "", parquet)),
            ("ecc_master", output("ecc_master", "", parquet))]
    sets += [(n, store.read(n)) for n in G.BASE_NODE_SETS + G.BASE_EDGE_SETS]
    sets += [(n, store.read(n)) for n in G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS]
    sets += [("extract_statements", output("extract_statements", "/statements", text)),
             ("participation_pairs", output("extract_statements", "/participation", text)),
             ("unique_participants", output("extract_statements", "/participants", text)),
             ("failed", output("company_load_status", "/failed", text))]
    return counts_report(spark, sets)


def graph_export_batches(src: Sources, run_dir: str, batch_rows: int = 2000) -> DataFrame:
    """Build the full graph, then export every node set before any edge set
    in batches of at most ``batch_rows`` rows."""
    full_graph_build(src, f"{run_dir}/build")
    store = GraphStore(src.spark, f"{run_dir}/build/graph")
    sets = [(n, store.read(n)) for n in G.NODE_SETS + G.EDGE_SETS]
    empty = {n: df for n, df in sets if df is None}
    if empty:
        raise RuntimeError(f"graph sets missing: {sorted(empty)}")
    return export_sets(sets, f"{run_dir}/export", batch_rows)


# Equivalent SQL over the source tables, for the tests.
def _set_counts_sql(sets: list[tuple[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS \"set\", (SELECT count(*) FROM ({sql})) AS rows" for name, sql in sets)


_BASE_SETS = [("company_nodes", G.COMPANY_NODES_SQL), ("country_nodes", G.COUNTRY_NODES_SQL),
              ("industry_nodes", G.INDUSTRY_NODES_SQL), ("ecc_nodes", G.ECC_NODES_SQL),
              ("in_country_edges", G.IN_COUNTRY_EDGES_SQL),
              ("in_industry_edges", G.IN_INDUSTRY_EDGES_SQL),
              ("arranged_edges", G.ARRANGED_EDGES_SQL)]
_TRANSCRIPT_SETS = [("participant_nodes", G.PARTICIPANT_UPSERT_SQL),
                    ("statement_nodes", G.STATEMENT_NODES_SQL),
                    ("participated_in_edges", G.PARTICIPATED_IN_EDGES_SQL),
                    ("was_given_at_edges", G.WAS_GIVEN_AT_EDGES_SQL)]

BASE_GRAPH_SQL = _set_counts_sql(_BASE_SETS)
TRANSCRIPT_GRAPH_SQL = _set_counts_sql(_TRANSCRIPT_SETS)
FULL_GRAPH_BUILD_SQL = _set_counts_sql(
    [("company_master", COMPANY_MASTER_SQL), ("ecc_master", ECC_MASTER_SQL)] + _BASE_SETS
    + _TRANSCRIPT_SETS
    + [("extract_statements", X.EXTRACT_STATEMENTS_SQL),
       ("participation_pairs", X.PARTICIPATION_PAIRS_SQL),
       ("unique_participants", X.UNIQUE_PARTICIPANTS_SQL),
       ("failed", f"SELECT * FROM ({X.COMPANY_LOAD_STATUS_SQL}) WHERE status = 'failed'")])

PARSE_FAILED_IDS_SQL = f"""
SELECT CAST(translate(stripped, '{DIGIT_FROM}', '{DIGIT_TO}') AS BIGINT) AS companyid
FROM (SELECT regexp_replace(line, '^{STRIP_CLASS}+|{STRIP_CLASS}+$', '', 'g') AS stripped
      FROM failed_company_log)
WHERE regexp_full_match(stripped, '\\p{{Nd}}+')
"""

RETRY_FAILED_SQL = f"""
SELECT * FROM ({X.EXTRACT_STATEMENTS_SQL})
WHERE companyid IN (SELECT companyid FROM ({PARSE_FAILED_IDS_SQL}))
"""

RESUME_LOAD_SQL = f"""
SELECT * FROM ({X.EXTRACT_STATEMENTS_SQL})
WHERE companyid > (SELECT quantile_disc(companyid, 0.5) FROM ({COMPANY_MASTER_SQL}))
"""
