"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write (staging, graph loads, failed lists, checkpoints) write under
a new folder inside the cluster's shared ``spark.checkpoint.dir``; the
library functions they call take explicit folders for production use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.plans import analytics as A
from callgraph.plans import dialogue as D
from callgraph.plans import loads as LD
from callgraph.plans import masters as M
from callgraph.plans import network as N
from callgraph.plans import people as P
from callgraph.plans import textmining as T
from callgraph.plans import quality as Q
from callgraph.plans import transcripts as X
from callgraph.plans import upkeep as U
from callgraph.plans import wording as W
from callgraph.plans import graph as G
from callgraph.plans.build import Build
from callgraph.streaming import jobs as S
from callgraph.sources.graph_store import GraphStore
from callgraph.sources.tables import Sources, read_raw
from callgraph.sources.workspace import fresh_dir, saved, write_text


def _build(spark: SparkSession, source_dir: str) -> Build:
    return Build(Sources(spark, source_dir))


# Master tables.
def best_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.best_symbol(Sources(spark, source_dir))


def best_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.best_industry(Sources(spark, source_dir))


def eligible_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.eligible_companies(Sources(spark, source_dir))


def company_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the company master and write it; returns the written table."""
    return saved(_build(spark, source_dir).company, "company_master")


def distinct_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.distinct_calls(Sources(spark, source_dir))


def ecc_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the call master and write it, with the reports of the calls it
    skips and of the rows it rejects; returns the written call table."""
    b = _build(spark, source_dir)
    saved(M.calls_without_company(b.calls, b.company), "ecc_master-skipped")
    saved(M.constraint_violations(b.src, b.masters), "ecc_master-violations")
    return saved(b.ecc, "ecc_master")


def calls_without_company(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return M.calls_without_company(b.calls, b.company)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return M.constraint_violations(b.src, b.masters)


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    company, ecc = M.cascade_delete(b.company, b.ecc, b.src.company_info)
    saved(company, "cascade_delete-company")
    return saved(ecc, "cascade_delete-ecc")


def stale_master_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.stale_master_rows(Sources(spark, source_dir))


# Statement extraction.
def latest_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).latest_components


def extract_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return LD.stage_statements(b, fresh_dir(spark, "extract_statements")).statements


def duplicate_component_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.duplicate_component_count(_build(spark, source_dir).latest_keys)


def participation_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).participation


def unique_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).unique_participants


def companies_without_data(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return X.companies_without_data(b.company, b.latest_keys)


def ordered_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.ordered_statements(_build(spark, source_dir).statement_keys)


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.load_counts(b.company, b.ecc, b.statement_keys, b.participation,
                         b.unique_participants)


def jsonl_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return LD.jsonl_round_trip(b.statements, fresh_dir(spark, "jsonl_round_trip") + "/statements")


# Graph sets.
def company_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).company_nodes


def country_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).country_nodes


def industry_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).industry_nodes


def ecc_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).ecc_nodes


def in_country_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).in_country_edges


def in_industry_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).in_industry_edges


def arranged_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).arranged_edges


def participant_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).participant_nodes


def statement_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).statement_nodes


def participated_in_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).participated_in_edges


def was_given_at_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).was_given_at_edges


def participant_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    store = GraphStore(spark, fresh_dir(spark, "participant_upsert"))
    LD.start_graph(store, b.src.stored_participant)
    LD.append_sets(store, {"participant_nodes": b.participant_nodes})
    return store.read("participant_nodes")


def strict_create_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.strict_create_participants(_build(spark, source_dir),
                                         GraphStore(spark, fresh_dir(spark, "strict_create_participants")))


def graph_consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key rules of the whole graph built from the sources: repeated or null
    node keys, dangling and repeated edges, per set."""
    b = _build(spark, source_dir)
    return G.graph_consistency_report({n: b.graph_set(n) for n in G.NODE_SETS + G.EDGE_SETS})


# Loads.
def base_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return LD.load_base_graph(b, GraphStore(spark, fresh_dir(spark, "base_graph")))


def transcript_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    run = fresh_dir(spark, "transcript_graph")
    store = GraphStore(spark, f"{run}/graph")
    LD.load_companies(b, store, run)
    return LD.set_counts(store, G.TRANSCRIPT_NODE_SETS + G.TRANSCRIPT_EDGE_SETS)


def company_load_status(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return LD.company_load_status(b, fresh_dir(spark, "company_load_status") + "/failed")


def parse_failed_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    from callgraph.sources.staging import parse_failed_ids as parse
    return parse(Sources(spark, source_dir).failed_company_log)


def retry_failed(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    run = fresh_dir(spark, "retry_failed")
    return LD.retry_failed(src, src.failed_company_log, run, f"{run}/graph")


def resume_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume after the median master companyid (the checkpoint a stopped
    load would have left half-way)."""
    src = Sources(spark, source_dir)
    run = fresh_dir(spark, "resume_load")
    median = LD.middle_company(Build(src).company)
    if median is not None:
        write_text(spark, f"{run}/checkpoint", str(median))
    return LD.resume_load(src, f"{run}/checkpoint", run, f"{run}/graph")


def lasting_graph_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.lasting_graph_load(Sources(spark, source_dir), fresh_dir(spark, "lasting_graph_load"))


def two_pass_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    run = fresh_dir(spark, "two_pass_first_load")
    return U.two_pass_first_load(_build(spark, source_dir), GraphStore(spark, f"{run}/graph"), f"{run}/failed")


def graph_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.graph_refresh(Sources(spark, source_dir), GraphStore(spark, fresh_dir(spark, "graph_refresh")))


def load_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undo the second of the three runs of ``lasting_graph_load``."""
    run = fresh_dir(spark, "load_rollback")
    LD.lasting_graph_load(Sources(spark, source_dir), run)
    return U.load_rollback(GraphStore(spark, f"{run}/graph"), LD.LASTING_RUNS[1])


def graph_company_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.graph_company_removal(_build(spark, source_dir), GraphStore(spark, fresh_dir(spark, "company_removal")))


def company_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company with the most calls."""
    b = _build(spark, source_dir)
    company = N.most_active_company(b.company, b.ecc).first()
    return LD.company_lookup(b.src, b.company, company[0] if company else -1)


def load_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return LD.load_worklist(b.company, b.src.failed_company_log, LD.middle_company(b.company))


def failed_list_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.failed_list_round_trip(_build(spark, source_dir), fresh_dir(spark, "failed_list") + "/failed")


def full_graph_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.full_graph_build(Sources(spark, source_dir), fresh_dir(spark, "full_graph_build"))


def graph_export_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.graph_export_batches(Sources(spark, source_dir),
                                   fresh_dir(spark, "graph_export_batches"))


# Source checks.
def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_validation(spark, source_dir)


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_orphans(Sources(spark, source_dir))


def participant_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.participant_name_variants(Sources(spark, source_dir).transcript_person)


def participant_role_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.participant_role_changes(Sources(spark, source_dir).transcript_person)


def company_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.company_name_changes(Sources(spark, source_dir).transcript_detail)


def transcript_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return A.transcript_delivery_lag(src.transcript_detail, src.transcript)


# Reports.
def statements_per_speaker_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.statements_per_speaker_type(_build(spark, source_dir).statement_sizes)


def analyst_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.analyst_coverage(_build(spark, source_dir).participation)


def company_coanalyst_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.company_coanalyst_pairs(_build(spark, source_dir).participation)


def speaker_word_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.speaker_word_share(_build(spark, source_dir).statement_sizes)


def country_industry_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.country_industry_counts(_build(spark, source_dir).company)


def top_speakers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_speakers(_build(spark, source_dir).statement_keys)


def top_terms_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.top_terms_by_year(b.statement_nodes, b.was_given_at_edges, b.ecc)


def call_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.call_participants(b.ecc, b.participated_in_edges, b.participant_nodes)


def company_call_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.company_call_span(_build(spark, source_dir).ecc)


def calls_per_company_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.calls_per_company_quarter(_build(spark, source_dir).ecc)


def approx_distinct_speakers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_speakers(_build(spark, source_dir).statement_keys)


def approx_statement_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_statement_length_quantiles(_build(spark, source_dir).statement_sizes)


def boilerplate_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.boilerplate_statements(b.src, b.statement_digests, b.was_given_at_edges)


def analyst_to_executive_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return A.analyst_to_executive_moves(b.statement_keys, M.latest_call_rows(b.src))


def question_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    kinds = read_raw(spark, source_dir, "transcript_component").select(
        F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
        F.col("transcriptcomponenttypeid").alias("kind"))
    return A.question_answers(b.src, b.latest_keys, b.ecc, kinds)


def conversation_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.conversation_graph(_build(spark, source_dir), GraphStore(spark, fresh_dir(spark, "conversation_graph")))


def statement_chunk_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.statement_chunk_graph(_build(spark, source_dir), GraphStore(spark, fresh_dir(spark, "statement_chunk_graph")))


def call_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.call_transcripts(_build(spark, source_dir))


def statements_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.statements_as_of(_build(spark, source_dir))


def call_language_change(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return W.call_language_change(b.statement_nodes, b.was_given_at_edges, b.ecc)


def statement_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.statement_search(W.word_index(_build(spark, source_dir).statement_nodes))


def revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revision_changes(_build(spark, source_dir).latest_keys)


# Speaker network.
def analyst_company_components(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return N.analyst_company_components(b.company, b.participation)


def company_hop_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return N.company_hop_distance(b.company, b.ecc, b.participation)


def participant_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.participant_pagerank(_build(spark, source_dir).participated_in_edges)


def speaker_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    # The employer isn't among the columns that the loads read.
    return P.speaker_resolution(Sources(spark, source_dir).transcript_component,
                                read_raw(spark, source_dir, "transcript_person"))


# Text mining.
def near_duplicate_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return T.near_duplicate_statements(b.statement_nodes, b.was_given_at_edges)


def statement_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.statement_copy_groups(_build(spark, source_dir).statement_nodes)


def speaker_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.speaker_type_classifier(_build(spark, source_dir).statements)


def statement_topic_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _build(spark, source_dir)
    return T.statement_topic_clusters(b.statement_nodes, b.was_given_at_edges, b.ecc)


# Streaming.
def stream_call_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.stream_call_counts(spark, S.table_glob(source_dir, "transcript_detail"),
                                fresh_dir(spark, "stream_call_counts"))


def stream_latest_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.stream_latest_components(spark, source_dir,
                                      S.table_glob(source_dir, "transcript_component"),
                                      fresh_dir(spark, "stream_latest_components"))


def stream_participant_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.stream_participant_upsert(spark, source_dir,
                                       S.table_glob(source_dir, "transcript_person"),
                                       fresh_dir(spark, "stream_participant_upsert"))


def stream_ecc_append(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.stream_ecc_append(spark, source_dir, S.table_glob(source_dir, "transcript_detail"),
                               fresh_dir(spark, "stream_ecc_append"))
