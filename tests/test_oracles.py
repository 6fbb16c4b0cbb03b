"""Every query with a SQL statement of its result is compared, row for row,
with that SQL run in DuckDB over the same Parquet tables. Statements start from
the table of latest components, which has hand-worked tests of its own."""

from __future__ import annotations

import pytest

from callgraph import jobs
from callgraph.plans import analytics as A
from callgraph.plans import graph as G
from callgraph.plans import loads as LD
from callgraph.plans import masters as M
from callgraph.plans import quality as Q
from callgraph.plans import transcripts as X
from callgraph.streaming import jobs as S
from conftest import assert_same, duck, source_dir

CASES = {
    "best_symbol": M.BEST_SYMBOL_SQL,
    "best_industry": M.BEST_INDUSTRY_SQL,
    "eligible_companies": M.ELIGIBLE_COMPANIES_SQL,
    "company_master": M.COMPANY_MASTER_SQL,
    "distinct_calls": M.DISTINCT_CALLS_SQL,
    "ecc_master": M.ECC_MASTER_SQL,
    "calls_without_company": M.CALLS_WITHOUT_COMPANY_SQL,
    "constraint_violations": M.CONSTRAINT_VIOLATIONS_SQL,
    "cascade_delete": M.CASCADE_DELETE_SQL,
    "stale_master_rows": M.STALE_MASTER_ROWS_SQL,
    "extract_statements": X.EXTRACT_STATEMENTS_SQL,
    "participation_pairs": X.PARTICIPATION_PAIRS_SQL,
    "unique_participants": X.UNIQUE_PARTICIPANTS_SQL,
    "duplicate_component_count": X.DUPLICATE_COMPONENT_COUNT_SQL,
    "companies_without_data": X.COMPANIES_WITHOUT_DATA_SQL,
    "company_load_status": X.COMPANY_LOAD_STATUS_SQL,
    "ordered_statements": X.ORDERED_STATEMENTS_SQL,
    "jsonl_round_trip": X.EXTRACT_STATEMENTS_SQL,
    "company_nodes": G.COMPANY_NODES_SQL,
    "country_nodes": G.COUNTRY_NODES_SQL,
    "industry_nodes": G.INDUSTRY_NODES_SQL,
    "ecc_nodes": G.ECC_NODES_SQL,
    "in_country_edges": G.IN_COUNTRY_EDGES_SQL,
    "in_industry_edges": G.IN_INDUSTRY_EDGES_SQL,
    "arranged_edges": G.ARRANGED_EDGES_SQL,
    "participant_nodes": G.PARTICIPANT_NODES_SQL,
    "statement_nodes": G.STATEMENT_NODES_SQL,
    "participated_in_edges": G.PARTICIPATED_IN_EDGES_SQL,
    "was_given_at_edges": G.WAS_GIVEN_AT_EDGES_SQL,
    "participant_upsert": G.PARTICIPANT_UPSERT_SQL,
    "strict_create_participants": G.STRICT_CREATE_PARTICIPANTS_SQL,
    "statements_per_speaker_type": A.STATEMENTS_PER_SPEAKER_TYPE_SQL,
    "analyst_coverage": A.ANALYST_COVERAGE_SQL,
    "company_coanalyst_pairs": A.COMPANY_COANALYST_PAIRS_SQL,
    "speaker_word_share": A.SPEAKER_WORD_SHARE_SQL,
    "country_industry_counts": A.COUNTRY_INDUSTRY_COUNTS_SQL,
    "top_speakers": A.TOP_SPEAKERS_SQL,
    "top_terms_by_year": A.TOP_TERMS_BY_YEAR_SQL,
    "call_participants": A.CALL_PARTICIPANTS_SQL,
    "company_call_span": A.COMPANY_CALL_SPAN_SQL,
    "calls_per_company_quarter": A.CALLS_PER_COMPANY_QUARTER_SQL,
    "boilerplate_statements": A.BOILERPLATE_STATEMENTS_SQL,
    "revision_changes": A.REVISION_CHANGES_SQL,
    "participant_name_variants": A.PARTICIPANT_NAME_VARIANTS_SQL,
    "participant_role_changes": A.PARTICIPANT_ROLE_CHANGES_SQL,
    "company_name_changes": A.COMPANY_NAME_CHANGES_SQL,
    "transcript_delivery_lag": A.TRANSCRIPT_DELIVERY_LAG_SQL,
    "load_counts": A.LOAD_COUNTS_SQL,
    "source_validation": Q.SOURCE_VALIDATION_SQL,
    "source_orphans": Q.SOURCE_ORPHANS_SQL,
    "base_graph": LD.BASE_GRAPH_SQL,
    "transcript_graph": LD.TRANSCRIPT_GRAPH_SQL,
    "full_graph_build": LD.FULL_GRAPH_BUILD_SQL,
    "parse_failed_ids": LD.PARSE_FAILED_IDS_SQL,
    "retry_failed": LD.RETRY_FAILED_SQL,
    "resume_load": LD.RESUME_LOAD_SQL,
    "stream_call_counts": S.STREAM_CALL_COUNTS_SQL,
    "stream_latest_components": S.STREAM_LATEST_COMPONENTS_SQL,
    "stream_participant_upsert": S.STREAM_PARTICIPANT_UPSERT_SQL,
    "stream_ecc_append": S.STREAM_ECC_APPEND_SQL,
}

# The odd tables hold nulls, repeated rows and repeated keys; the core
# de-duplication and ranking queries are also checked there.
ODD_CASES = ["best_symbol", "best_industry", "eligible_companies", "company_master",
             "distinct_calls", "ecc_master", "constraint_violations", "extract_statements", "unique_participants", "participant_nodes", "statement_nodes",
             "speaker_word_share", "company_name_changes", "source_validation", "source_orphans"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, name):
    folder = source_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, spark), CASES[name])


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_equivalent_sql_on_odd_rows(spark, name):
    folder = source_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, spark), CASES[name])
