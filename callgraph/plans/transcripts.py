"""Statement extraction: the latest revision of every statement position of
each master company's calls, de-duplicated by component, and the speaker
datasets derived from it.

All ranking runs on ids and short strings. The statement text, the bulk of
the bytes, is joined back once at the end by component id, so it crosses the
network once instead of once per join and ranking step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgraph.operators.dedup import asc, desc, keep_first
from callgraph.plans.masters import COMPANY_MASTER_SQL, CUTOFF
from callgraph.sources.tables import Sources

STATEMENT_COLUMNS = ["companyid", "keydevid", "transcriptid", "c_componentorder",
                     "c_transcriptcomponentid", "c_transcriptpersonid", "transcriptpersonname",
                     "speakertypename", "componenttext"]
STATEMENT_SCHEMA = ("companyid BIGINT, keydevid BIGINT, transcriptid BIGINT, c_componentorder INT, "
                    "c_transcriptcomponentid BIGINT, c_transcriptpersonid BIGINT, "
                    "transcriptpersonname STRING, speakertypename STRING, componenttext STRING")
PARTICIPATION_COLUMNS = ["companyid", "c_transcriptpersonid", "transcriptpersonname",
                         "speakertypename", "keydevid"]
PARTICIPATION_SCHEMA = ("companyid BIGINT, c_transcriptpersonid BIGINT, transcriptpersonname STRING, "
                        "speakertypename STRING, keydevid BIGINT")


def staging_order() -> list:
    """The order statements are staged in; it defines "first" for the
    de-duplication steps."""
    return [asc("transcriptid"), asc("c_transcriptcomponentid"), asc("c_componentorder"),
            asc("keydevid")]


def transcript_scope(src: Sources, company: DataFrame) -> DataFrame:
    """Transcripts of master companies' calls on or after the cutoff that the
    transcript table knows: (companyid, keydevid, transcriptid)."""
    return (src.transcript_detail
            .filter(F.col("mostimportantdateutc") >= F.lit(CUTOFF))
            .join(company.select("companyid"), "companyid", "left_semi")
            .join(src.transcript.select("transcriptid"), "transcriptid", "left_semi")
            .select("companyid", "keydevid", "transcriptid"))


def latest_component_keys(src: Sources, company: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """``latest_components`` without the text column. Another ``scope`` makes it
    the latest among those transcripts alone."""
    scope = transcript_scope(src, company) if scope is None else scope
    comps = src.transcript_component.select(
        "transcriptid", F.col("componentorder").alias("c_componentorder"),
        F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
        F.col("transcriptpersonid").alias("c_transcriptpersonid"))
    persons = src.transcript_person.select(
        F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
        "transcriptpersonname", "speakertypename")
    candidates = scope.join(comps, "transcriptid").join(persons, "c_transcriptcomponentid")
    return keep_first(candidates, ["companyid", "keydevid", "c_componentorder"],
                      [desc("transcriptid"), asc("c_transcriptcomponentid"),
                       asc("transcriptpersonname"), asc("speakertypename")])


def component_values(src: Sources, keys: DataFrame, **values: Column) -> DataFrame:
    """Named ``values`` of each component id that ``keys`` uses. Rows sharing a
    component id are copies, so one row per id is exact.

    Values are computed where the table is read, so a length or a hash is
    shuffled in place of the text. That happens exactly once, by component id:
    the semi-join with the used ids, the de-duplication and the join back to
    ``keys`` all share that partitioning.
    """
    rows = (src.transcript_component
            .select(F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
                    *[value.alias(name) for name, value in values.items()])
            .join(keys.select("c_transcriptcomponentid").distinct(), "c_transcriptcomponentid",
                  "left_semi"))
    return rows.dropDuplicates(["c_transcriptcomponentid"])


def with_values(src: Sources, keys: DataFrame, **values: Column) -> DataFrame:
    """Attach ``component_values`` to statement rows."""
    return keys.join(component_values(src, keys, **values), "c_transcriptcomponentid", "left")


def component_texts(src: Sources, keys: DataFrame) -> DataFrame:
    """Text of each component id that ``keys`` uses."""
    return component_values(src, keys, componenttext=F.col("componenttext"))


def with_text(src: Sources, keys: DataFrame) -> DataFrame:
    """Attach ``componenttext`` to statement rows by component id."""
    return with_values(src, keys, componenttext=F.col("componenttext")).select(*STATEMENT_COLUMNS)


def extract_statement_keys(latest_keys: DataFrame) -> DataFrame:
    """One row per (company, component id): the first in staging order."""
    return keep_first(latest_keys, ["companyid", "c_transcriptcomponentid"], staging_order())


def identified(statements: DataFrame) -> DataFrame:
    """Statement rows that name their speaker: person id, name and type present."""
    return statements.na.drop(
        how="any", subset=["c_transcriptpersonid", "transcriptpersonname", "speakertypename"])


def participation_rows(statement_keys: DataFrame) -> DataFrame:
    """One row per (company, speaker, call), the first in staging order, with
    the ordering columns kept for the next step."""
    return keep_first(identified(statement_keys), ["companyid", "c_transcriptpersonid", "keydevid"],
                      staging_order())


def unique_participant_rows(participation: DataFrame) -> DataFrame:
    """One row per (company, speaker): the speaker's first appearance."""
    return keep_first(participation, ["companyid", "c_transcriptpersonid"], staging_order())


def duplicate_component_count(latest_keys: DataFrame) -> DataFrame:
    """Per company: rows minus distinct component ids after the latest-revision
    step (a transcript listed under two calls of one company repeats them)."""
    return latest_keys.groupBy("companyid").agg(
        (F.count(F.lit(1)) - F.count_distinct("c_transcriptcomponentid")).alias("duplicates"))


def companies_without_data(company: DataFrame, latest_keys: DataFrame) -> DataFrame:
    """Master companies the extraction yields no statement for (a warning)."""
    return (company.join(latest_keys.select("companyid"), "companyid", "left_anti")
            .select("companyid", "companyname"))


def load_status(company: DataFrame, latest_keys: DataFrame) -> DataFrame:
    """Per master company: loaded, no data, or failed (a statement row whose
    call id is missing). One company's failure does not affect the others."""
    per = latest_keys.groupBy("companyid").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count(F.when(F.col("keydevid").isNull(), 1)).alias("invalid"))
    joined = company.select("companyid").join(per, "companyid", "left").na.fill(
        0, ["statements", "invalid"])
    status = (F.when(F.col("invalid") > 0, "failed")
              .when(F.col("statements") == 0, "no_data").otherwise("loaded"))
    return joined.select("companyid", status.alias("status"),
                         F.col("statements").cast("bigint"), F.col("invalid").cast("bigint"))


def ordered_statements(statement_keys: DataFrame) -> DataFrame:
    """Number each company's statements 1..n in staging order.

    A plain window over a company would put the largest company's statements
    in one task. Instead the position is split in two levels: the running
    count of statements over the company's transcripts (a table with one row
    per transcript), plus the row number within the transcript (bounded by the
    transcript's length).
    """
    per_transcript = statement_keys.groupBy("companyid", "transcriptid").agg(
        F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("companyid").orderBy("transcriptid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_transcript.withColumn(
        "offset", F.coalesce(F.sum("n").over(running), F.lit(0))).drop("n")
    within = Window.partitionBy("companyid", "transcriptid").orderBy(
        asc("c_transcriptcomponentid"), asc("c_componentorder"), asc("keydevid"),
        asc("c_transcriptpersonid"), asc("transcriptpersonname"), asc("speakertypename"))
    return (statement_keys.join(offsets, ["companyid", "transcriptid"])
            .select("companyid", "c_transcriptcomponentid",
                    (F.col("offset") + F.row_number().over(within)).cast("bigint").alias("position")))


# Equivalent SQL over the source tables and the table ``latest_components``, for the tests.
EXTRACT_STATEMENTS_SQL = """
SELECT companyid, keydevid, transcriptid, c_componentorder, c_transcriptcomponentid,
       c_transcriptpersonid, transcriptpersonname, speakertypename, componenttext
FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid, c_transcriptcomponentid
    ORDER BY transcriptid ASC NULLS LAST, c_transcriptcomponentid ASC NULLS LAST,
             c_componentorder ASC NULLS LAST, keydevid ASC NULLS LAST) AS rn
  FROM latest_components
) WHERE rn = 1
"""

PARTICIPATION_PAIRS_SQL = f"""
SELECT companyid, c_transcriptpersonid, transcriptpersonname, speakertypename, keydevid FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid, c_transcriptpersonid, keydevid
    ORDER BY transcriptid ASC NULLS LAST, c_transcriptcomponentid ASC NULLS LAST,
             c_componentorder ASC NULLS LAST, keydevid ASC NULLS LAST) AS rn
  FROM ({EXTRACT_STATEMENTS_SQL})
  WHERE c_transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL
    AND speakertypename IS NOT NULL
) WHERE rn = 1
"""

UNIQUE_PARTICIPANTS_SQL = f"""
SELECT companyid, c_transcriptpersonid, transcriptpersonname, speakertypename, keydevid FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid, c_transcriptpersonid
    ORDER BY transcriptid ASC NULLS LAST, c_transcriptcomponentid ASC NULLS LAST,
             c_componentorder ASC NULLS LAST, keydevid ASC NULLS LAST) AS rn
  FROM ({EXTRACT_STATEMENTS_SQL})
  WHERE c_transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL
    AND speakertypename IS NOT NULL
) WHERE rn = 1
"""

DUPLICATE_COMPONENT_COUNT_SQL = """
SELECT companyid, count(*) - count(DISTINCT c_transcriptcomponentid) AS duplicates
FROM latest_components GROUP BY companyid
"""

COMPANIES_WITHOUT_DATA_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL})
SELECT companyid, companyname FROM company_master
WHERE companyid NOT IN (SELECT companyid FROM latest_components)
"""

COMPANY_LOAD_STATUS_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL}),
per AS (SELECT companyid, count(*) AS statements, count(*) FILTER (WHERE keydevid IS NULL) AS invalid
        FROM latest_components GROUP BY companyid)
SELECT m.companyid,
       CASE WHEN coalesce(p.invalid, 0) > 0 THEN 'failed'
            WHEN coalesce(p.statements, 0) = 0 THEN 'no_data' ELSE 'loaded' END AS status,
       coalesce(p.statements, 0) AS statements, coalesce(p.invalid, 0) AS invalid
FROM company_master m LEFT JOIN per p ON p.companyid = m.companyid
"""

ORDERED_STATEMENTS_SQL = f"""
SELECT companyid, c_transcriptcomponentid,
       row_number() OVER (PARTITION BY companyid
         ORDER BY transcriptid ASC NULLS LAST, c_transcriptcomponentid ASC NULLS LAST,
                  c_componentorder ASC NULLS LAST, keydevid ASC NULLS LAST,
                  c_transcriptpersonid ASC NULLS LAST, transcriptpersonname ASC NULLS LAST,
                  speakertypename ASC NULLS LAST, componenttext ASC NULLS LAST) AS position
FROM ({EXTRACT_STATEMENTS_SQL})
"""
