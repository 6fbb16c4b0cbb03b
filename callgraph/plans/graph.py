"""Property graph node and edge sets.

Labels: Company, Country, Industry, ECC (a call), Participant, Statement.
Edge types: IN_COUNTRY and IN_INDUSTRY (company to dimension), ARRANGED
(company to call), PARTICIPATED_IN (participant to call), WAS_GIVEN_AT
(statement to call). A node set keeps its natural key; an edge set holds
``src`` and ``dst``, the endpoint keys. An edge is kept only when both of its
endpoints exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.operators.dedup import desc, keep_first
from callgraph.operators.merge import strict_create_conflicts, upsert
from callgraph.plans.masters import COMPANY_MASTER_SQL, ECC_MASTER_SQL
from callgraph.plans.transcripts import (EXTRACT_STATEMENTS_SQL, PARTICIPATION_PAIRS_SQL,
                                         UNIQUE_PARTICIPANTS_SQL)

NODE_SETS = ["company_nodes", "country_nodes", "industry_nodes", "ecc_nodes", "participant_nodes",
             "statement_nodes"]
EDGE_SETS = ["in_country_edges", "in_industry_edges", "arranged_edges", "participated_in_edges",
             "was_given_at_edges"]
BASE_NODE_SETS = NODE_SETS[:4]
BASE_EDGE_SETS = EDGE_SETS[:3]
TRANSCRIPT_NODE_SETS = NODE_SETS[4:]
TRANSCRIPT_EDGE_SETS = EDGE_SETS[3:]
NODE_KEYS = {"company_nodes": ["companyid"], "country_nodes": ["name"], "industry_nodes": ["name"],
             "ecc_nodes": ["keydevid"], "participant_nodes": ["c_transcriptpersonid"],
             "statement_nodes": ["c_transcriptcomponentid"]}


def set_keys(name: str) -> list[str]:
    """The key columns of a node or edge set."""
    return NODE_KEYS.get(name, ["src", "dst"])


def company_nodes(company: DataFrame) -> DataFrame:
    return company.select("companyid", F.col("companyname").alias("name"), "symbol")


def _dimension_nodes(company: DataFrame, column: str) -> DataFrame:
    return company.select(F.col(column).alias("name")).filter(F.col("name").isNotNull()).distinct()


def country_nodes(company: DataFrame) -> DataFrame:
    """One node per distinct non-null country name, compared exactly."""
    return _dimension_nodes(company, "country")


def industry_nodes(company: DataFrame) -> DataFrame:
    """One node per distinct non-null industry (SIC description), compared exactly."""
    return _dimension_nodes(company, "industry")


def ecc_nodes(ecc: DataFrame, company: DataFrame) -> DataFrame:
    """One node per loaded call of a master company, with its company's symbol."""
    return ecc.join(company.select("companyid", "symbol"), "companyid").select(
        "keydevid", "title", F.col("datetime_utc").alias("time"), "quarter", "year", "symbol")


def _dimension_edges(company: DataFrame, column: str) -> DataFrame:
    return (company.filter(F.col(column).isNotNull())
            .select(F.col("companyid").alias("src"), F.col(column).alias("dst")).distinct())


def in_country_edges(company: DataFrame) -> DataFrame:
    return _dimension_edges(company, "country")


def in_industry_edges(company: DataFrame) -> DataFrame:
    return _dimension_edges(company, "industry")


def arranged_edges(ecc: DataFrame, company: DataFrame) -> DataFrame:
    """Company to call; one per call, as the call id is unique in the call table."""
    return (ecc.join(company.select("companyid"), "companyid", "left_semi")
            .select(F.col("companyid").alias("src"), F.col("keydevid").alias("dst")).distinct())


def participant_nodes(unique_participants: DataFrame) -> DataFrame:
    """One node per speaker. Companies load in ascending id and the last write
    wins, so the row of the highest companyid holds the node's values."""
    best = keep_first(unique_participants, ["c_transcriptpersonid"], [desc("companyid")])
    return best.select("c_transcriptpersonid", F.col("transcriptpersonname").alias("name"),
                       F.col("speakertypename").alias("description"))


def statement_nodes(statements: DataFrame) -> DataFrame:
    """One node per component id; when several companies carry it, the highest
    companyid's row wins. Unidentified speakers are included."""
    best = keep_first(statements, ["c_transcriptcomponentid"], [desc("companyid")])
    return best.select("c_transcriptcomponentid", F.col("componenttext").alias("text"),
                       F.col("transcriptpersonname").alias("name"),
                       F.col("c_componentorder").alias("order"))


def _call_edges(rows: DataFrame, src_col: str, ecc: DataFrame) -> DataFrame:
    return (rows.filter(F.col("keydevid").isNotNull())
            .select(F.col(src_col).alias("src"), F.col("keydevid").alias("dst")).distinct()
            .join(ecc.select(F.col("keydevid").alias("dst")), "dst", "left_semi")
            .select("src", "dst"))


def participated_in_edges(participation: DataFrame, ecc: DataFrame) -> DataFrame:
    """Speaker to call, for calls that have a node; others are dropped silently."""
    return _call_edges(participation, "c_transcriptpersonid", ecc)


def was_given_at_edges(statements: DataFrame, ecc: DataFrame) -> DataFrame:
    """Statement to call, for calls that have a node; the statement node stays
    even when its call has none."""
    return _call_edges(statements, "c_transcriptcomponentid", ecc)


def participant_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge speaker nodes: incoming values replace stored ones, nulls
    included; stored-only nodes keep theirs. Idempotent."""
    return upsert(stored, incoming, ["c_transcriptpersonid"], ["name", "description"])


def strict_create_participants(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming speaker keys that already exist, which make a strict create fail."""
    clashes = strict_create_conflicts(stored, incoming, ["c_transcriptpersonid"])
    return clashes.alias("i").join(stored.alias("s"), "c_transcriptpersonid").select(
        "c_transcriptpersonid", F.col("s.name").alias("stored_name"),
        F.col("i.name").alias("incoming_name"))


# Equivalent SQL over the source tables, for the tests.

COMPANY_NODES_SQL = f"SELECT companyid, companyname AS name, symbol FROM ({COMPANY_MASTER_SQL})"
COUNTRY_NODES_SQL = (f"SELECT DISTINCT country AS name FROM ({COMPANY_MASTER_SQL}) "
                     "WHERE country IS NOT NULL")
INDUSTRY_NODES_SQL = (f"SELECT DISTINCT industry AS name FROM ({COMPANY_MASTER_SQL}) "
                      "WHERE industry IS NOT NULL")
ECC_NODES_SQL = f"""
SELECT e.keydevid, e.title, e.datetime_utc AS time, e.quarter, e.year, c.symbol
FROM ({ECC_MASTER_SQL}) e JOIN ({COMPANY_MASTER_SQL}) c ON c.companyid = e.companyid
"""
IN_COUNTRY_EDGES_SQL = (f"SELECT DISTINCT companyid AS src, country AS dst FROM ({COMPANY_MASTER_SQL}) "
                        "WHERE country IS NOT NULL")
IN_INDUSTRY_EDGES_SQL = (f"SELECT DISTINCT companyid AS src, industry AS dst "
                         f"FROM ({COMPANY_MASTER_SQL}) WHERE industry IS NOT NULL")
ARRANGED_EDGES_SQL = f"""
SELECT DISTINCT e.companyid AS src, e.keydevid AS dst FROM ({ECC_MASTER_SQL}) e
WHERE e.companyid IN (SELECT companyid FROM ({COMPANY_MASTER_SQL}))
"""
PARTICIPANT_NODES_SQL = f"""
SELECT c_transcriptpersonid, transcriptpersonname AS name, speakertypename AS description FROM (
  SELECT *, row_number() OVER (PARTITION BY c_transcriptpersonid ORDER BY companyid DESC) AS rn
  FROM ({UNIQUE_PARTICIPANTS_SQL})) WHERE rn = 1
"""
STATEMENT_NODES_SQL = f"""
SELECT c_transcriptcomponentid, componenttext AS text, transcriptpersonname AS name,
       c_componentorder AS "order" FROM (
  SELECT *, row_number() OVER (PARTITION BY c_transcriptcomponentid ORDER BY companyid DESC) AS rn
  FROM ({EXTRACT_STATEMENTS_SQL})) WHERE rn = 1
"""
PARTICIPATED_IN_EDGES_SQL = f"""
SELECT DISTINCT c_transcriptpersonid AS src, keydevid AS dst FROM ({PARTICIPATION_PAIRS_SQL})
WHERE keydevid IN (SELECT keydevid FROM ({ECC_MASTER_SQL}))
"""
WAS_GIVEN_AT_EDGES_SQL = f"""
SELECT DISTINCT c_transcriptcomponentid AS src, keydevid AS dst FROM ({EXTRACT_STATEMENTS_SQL})
WHERE keydevid IN (SELECT keydevid FROM ({ECC_MASTER_SQL}))
"""
PARTICIPANT_UPSERT_SQL = f"""
WITH incoming AS ({PARTICIPANT_NODES_SQL})
SELECT c_transcriptpersonid, name, description FROM incoming
UNION ALL
SELECT s.c_transcriptpersonid, s.name, s.description FROM stored_participant s
WHERE s.c_transcriptpersonid NOT IN (SELECT c_transcriptpersonid FROM incoming)
"""
STRICT_CREATE_PARTICIPANTS_SQL = f"""
SELECT i.c_transcriptpersonid, s.name AS stored_name, i.name AS incoming_name
FROM ({PARTICIPANT_NODES_SQL}) i JOIN stored_participant s
  ON s.c_transcriptpersonid = i.c_transcriptpersonid
"""


# Edge sets with the node sets holding their source and destination keys.
EDGE_ENDPOINTS = {
    "in_country_edges": (("company_nodes", "companyid"), ("country_nodes", "name")),
    "in_industry_edges": (("company_nodes", "companyid"), ("industry_nodes", "name")),
    "arranged_edges": (("company_nodes", "companyid"), ("ecc_nodes", "keydevid")),
    "participated_in_edges": (("participant_nodes", "c_transcriptpersonid"), ("ecc_nodes", "keydevid")),
    "was_given_at_edges": (("statement_nodes", "c_transcriptcomponentid"), ("ecc_nodes", "keydevid")),
}


def graph_consistency_report(sets: dict[str, DataFrame]) -> DataFrame:
    """The graph's key rules as one report: per node set, node keys held by
    more than one node ('repeated_key') and nodes with a null key
    ('null_key'); per edge set, edges whose source or destination node is
    missing ('missing_src', 'missing_dst') and repeated edges
    ('repeated_edge'). Every (set, check) row appears, 0 when clean."""
    parts = []

    def count(df: DataFrame, name: str, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("set"), F.lit(check).alias("check"), "rows")

    for name in NODE_SETS:
        key = NODE_KEYS[name]
        nodes = sets[name]
        keyed = nodes.filter(F.col(key[0]).isNotNull())
        parts.append(count(keyed.groupBy(*key).count().filter(F.col("count") > 1), name,
                           "repeated_key"))
        parts.append(count(nodes.filter(F.col(key[0]).isNull()), name, "null_key"))
    for name in EDGE_SETS:
        (src_set, src_key), (dst_set, dst_key) = EDGE_ENDPOINTS[name]
        edges = sets[name]
        src_keys = sets[src_set].select(F.col(src_key).alias("src"))
        dst_keys = sets[dst_set].select(F.col(dst_key).alias("dst"))
        parts.append(count(edges.join(src_keys, "src", "left_anti"), name, "missing_src"))
        parts.append(count(edges.join(dst_keys, "dst", "left_anti"), name, "missing_dst"))
        parts.append(count(edges.groupBy("src", "dst").count().filter(F.col("count") > 1), name,
                           "repeated_edge"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
