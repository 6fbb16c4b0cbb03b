"""Physical plans: no Python UDFs, no cartesian products, no unpartitioned
window over statements, filters and columns pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from callgraph import jobs
from conftest import source_dir

PLANNED = ["company_master", "ecc_master", "latest_components", "extract_statements",
           "participant_nodes", "statement_nodes", "was_given_at_edges", "speaker_word_share",
           "ordered_statements", "top_terms_by_year", "boilerplate_statements"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, source_dir("sf0.001"))
    text = plan_text(df)
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"]:
        assert banned not in text, f"{name} plan uses {banned}"
    for line in text.splitlines():
        if "Exchange SinglePartition" in line:
            raise AssertionError(f"{name} gathers rows into one partition: {line}")


def test_cutoff_filter_reaches_the_scan(spark):
    text = plan_text(jobs.distinct_calls(spark, source_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(mostimportantdateutc), GreaterThanOrEqual(mostimportantdateutc" in text


def test_statement_text_is_not_read_for_ranking(spark):
    from callgraph.plans.build import Build
    from callgraph.sources.tables import Sources
    b = Build(Sources(spark, source_dir("sf0.001")))
    text = plan_text(b.latest_keys)
    assert "componenttext" not in text


@pytest.mark.parametrize("name", ["statements_per_speaker_type", "speaker_word_share",
                                  "approx_statement_length_quantiles"])
def test_lengths_are_shuffled_in_place_of_texts(spark, name):
    df = getattr(jobs, name)(spark, source_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Aggregate" in line]
    assert joins and not any("componenttext" in line for line in joins)


def test_top_one_per_key_limits_before_the_shuffle(spark):
    from callgraph.plans.build import Build
    from callgraph.sources.tables import Sources
    b = Build(Sources(spark, source_dir("sf0.001")))
    text = plan_text(b.statement_keys)
    assert "WindowGroupLimit" in text and "Partial" in text
