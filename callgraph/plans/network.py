"""Network views of the speaker graph: analyst-linked company clusters, hop
distance between companies through shared speakers, and PageRank of
speakers and calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.operators.dedup import asc, desc
from callgraph.operators.graph_algorithms import (bipartite_components, bipartite_hops,
                                                  undirected_pagerank)


def analyst_company_components(company: DataFrame, participation: DataFrame) -> DataFrame:
    """Each master company with the smallest companyid of its cluster, where
    companies sharing an analyst belong to one cluster."""
    links = (participation.filter(F.col("speakertypename") == "Analysts")
             .select("c_transcriptpersonid", "companyid"))
    return bipartite_components(company.select("companyid"), links, "companyid",
                                "c_transcriptpersonid")


def most_active_company(company: DataFrame, ecc: DataFrame) -> DataFrame:
    """The master company with the most calls (ties to the lower id), as one row."""
    per = (ecc.join(company.select("companyid"), "companyid", "left_semi")
           .groupBy("companyid").agg(F.count(F.lit(1)).alias("calls")))
    return per.orderBy(desc("calls"), asc("companyid")).limit(1).select("companyid")


def company_hop_distance(company: DataFrame, ecc: DataFrame, participation: DataFrame) -> DataFrame:
    """Hops from the most active company to every master company reachable
    through shared speakers other than the operator."""
    links = (participation
             .filter(~F.coalesce(F.col("speakertypename") == "Operator", F.lit(False)))
             .select("c_transcriptpersonid", "companyid"))
    return bipartite_hops(company.select("companyid"), links, "companyid", "c_transcriptpersonid",
                          most_active_company(company, ecc))


def participant_pagerank(participated_in: DataFrame) -> DataFrame:
    """PageRank of speakers and calls on the undirected participation graph."""
    edges = participated_in.select(
        F.struct(F.lit("participant").alias("kind"), F.col("src").alias("id")).alias("a"),
        F.struct(F.lit("call").alias("kind"), F.col("dst").alias("id")).alias("b"))
    ranks = undirected_pagerank(edges)
    return ranks.select(F.col("vertex.kind").alias("kind"), F.col("vertex.id").alias("id"), "rank")
