"""Reports over the extracted statements, the speakers and the masters.

All are grouped aggregations with partial (map-side) aggregation, so a hot
group (the generic operator, the largest company) is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgraph.functions.scalars import strip_white_space, utc_instant, words
from callgraph.functions.scalars import WHITE_SPACE_CLASS
from callgraph.operators.dedup import asc, desc
from callgraph.plans.graph import (PARTICIPANT_NODES_SQL, PARTICIPATED_IN_EDGES_SQL,
                                   STATEMENT_NODES_SQL, WAS_GIVEN_AT_EDGES_SQL)
from callgraph.plans.masters import COMPANY_MASTER_SQL, ECC_MASTER_SQL
from callgraph.plans.transcripts import (EXTRACT_STATEMENTS_SQL,
                                         PARTICIPATION_PAIRS_SQL, UNIQUE_PARTICIPANTS_SQL,
                                         with_values)
from callgraph.sources.tables import Sources


def statements_per_speaker_type(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("speakertypename").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("chars").cast("bigint").alias("chars"),
        F.count_distinct("companyid").alias("companies"))


def analysts(participation: DataFrame) -> DataFrame:
    return participation.filter(F.col("speakertypename") == "Analysts")


def analyst_coverage(participation: DataFrame) -> DataFrame:
    return analysts(participation).groupBy("c_transcriptpersonid").agg(
        F.count_distinct("companyid").alias("companies"),
        F.count_distinct("keydevid").alias("calls"))


def company_coanalyst_pairs(participation: DataFrame) -> DataFrame:
    """Pairs of companies sharing analysts, with the number shared.

    The links are first reduced to distinct (analyst, company) rows, so the
    self-join produces exactly one row per (pair, shared analyst): its size
    is the sum of the output's ``shared`` column, nothing more.
    """
    links = analysts(participation).select("c_transcriptpersonid", "companyid").distinct()
    a, b = links.alias("a"), links.alias("b")
    pairs = a.join(b, (F.col("a.c_transcriptpersonid") == F.col("b.c_transcriptpersonid"))
                   & (F.col("a.companyid") < F.col("b.companyid")))
    return pairs.groupBy(F.col("a.companyid").alias("company_a"),
                         F.col("b.companyid").alias("company_b")).agg(
        F.count(F.lit(1)).alias("shared"))


def speaker_word_share(sizes: DataFrame) -> DataFrame:
    n = F.col("words")
    t = F.col("speakertypename")
    return sizes.groupBy("companyid", "keydevid").agg(
        F.sum(F.when(t == "Executives", n).otherwise(0)).cast("bigint").alias("exec_words"),
        F.sum(F.when(t == "Analysts", n).otherwise(0)).cast("bigint").alias("analyst_words"),
        F.sum(F.when(t.isin("Executives", "Analysts"), 0).otherwise(n)).cast("bigint")
        .alias("other_words"))


def country_industry_counts(company: DataFrame) -> DataFrame:
    return company.groupBy("country", "industry").agg(F.count(F.lit(1)).alias("companies"))


def top_speakers(statements: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` speakers with the most statements; ties go to the lower id.

    The per-speaker counts are aggregated first; the final ordering runs over
    one row per speaker with a limit, which Spark plans as a top-k per task
    followed by a merge of k rows per task.
    """
    per = (statements.filter(F.col("c_transcriptpersonid").isNotNull())
           .groupBy("c_transcriptpersonid")
           .agg(F.count_distinct("c_transcriptcomponentid").alias("statements")))
    top = per.orderBy(desc("statements"), asc("c_transcriptpersonid")).limit(k)
    w = Window.orderBy(desc("statements"), asc("c_transcriptpersonid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "c_transcriptpersonid",
                      "statements")


# Leading and trailing punctuation (Unicode category P) is stripped from terms.
_PUNCT_EDGES = r"^\p{P}+|\p{P}+$"


def terms(text) -> F.Column:
    """Lower-cased words with leading and trailing punctuation removed."""
    toks = F.transform(words(F.lower(text)), lambda w: F.regexp_replace(w, _PUNCT_EDGES, ""))
    return F.array_remove(toks, "")


def top_terms_by_year(statement_nodes: DataFrame, given_at: DataFrame, ecc: DataFrame,
                      k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms per calendar year of the call."""
    years = (given_at.join(ecc.filter(F.col("year").isNotNull())
                           .select(F.col("keydevid").alias("dst"), "year"), "dst")
             .select(F.col("src").alias("c_transcriptcomponentid"), "year").distinct())
    docs = statement_nodes.join(years, "c_transcriptcomponentid").select("year", "text")
    counts = (docs.select("year", F.explode(terms(F.col("text"))).alias("term"))
              .groupBy("year", "term").agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("year").orderBy(desc("occurrences"), asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("year", "rank", "term", "occurrences")


def call_participants(ecc: DataFrame, participated_in: DataFrame,
                      participant_nodes: DataFrame) -> DataFrame:
    per_call = (participated_in.join(
        participant_nodes.select(F.col("c_transcriptpersonid").alias("src"), "description"),
        "src", "left")
        .groupBy(F.col("dst").alias("keydevid")).agg(
            F.array_sort(F.collect_set("src")).alias("participants"),
            F.count_distinct(F.when(F.col("description") == "Analysts", F.col("src")))
            .alias("analysts")))
    return ecc.select("keydevid").join(per_call, "keydevid", "left").select(
        "keydevid",
        F.coalesce("participants", F.array().cast("array<bigint>")).alias("participants"),
        F.coalesce("analysts", F.lit(0)).cast("bigint").alias("analysts"))


def company_call_span(ecc: DataFrame) -> DataFrame:
    return ecc.groupBy("companyid").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("datetime_utc").alias("first_call"), F.max("datetime_utc").alias("last_call"))


def calls_per_company_quarter(ecc: DataFrame) -> DataFrame:
    return ecc.groupBy("companyid", "year", "quarter").agg(F.count(F.lit(1)).alias("calls"))


def approx_distinct_speakers(statements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per company; exact enough within 5% at rsd 1%."""
    return statements.groupBy("companyid").agg(
        F.approx_count_distinct("c_transcriptpersonid", rsd).cast("bigint").alias("speakers"))


def approx_statement_length_quantiles(sizes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of text length per speaker
    type, from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("chars", [0.5, 0.9, 0.99], accuracy)
    return (sizes.filter(F.col("chars").isNotNull())
            .groupBy("speakertypename").agg(q.alias("q"))
            .select("speakertypename", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def boilerplate_statements(src: Sources, digests: DataFrame, given_at: DataFrame,
                           min_calls: int = 10) -> DataFrame:
    """Texts (trimmed) repeated verbatim across at least ``min_calls`` calls.

    Statements are counted by the ``digest`` of their text; only the repeated
    texts themselves are fetched, each from one of its statements.
    """
    rows = digests.filter(F.col("digest").isNotNull()).join(
        given_at.select(F.col("src").alias("c_transcriptcomponentid"),
                        F.col("dst").alias("keydevid")), "c_transcriptcomponentid")
    per = (rows.groupBy("digest").agg(
        F.count_distinct("keydevid").alias("calls"),
        F.count_distinct("c_transcriptcomponentid").alias("statements"),
        F.min("c_transcriptcomponentid").alias("c_transcriptcomponentid"))
        .filter(F.col("calls") >= min_calls))
    return with_values(src, per, text=strip_white_space("componenttext")).select(
        "text", "calls", "statements")


def revision_changes(latest_keys: DataFrame) -> DataFrame:
    """Per call: positions, the latest transcript among them, and how many
    positions still come from an older revision."""
    per_transcript = latest_keys.groupBy("companyid", "keydevid", "transcriptid").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max(F.struct("transcriptid", "n"))
    return per_transcript.groupBy("companyid", "keydevid").agg(
        F.sum("n").alias("positions"), latest["transcriptid"].alias("latest_transcriptid"),
        (F.sum("n") - latest["n"]).alias("stale_positions"))


def analyst_to_executive_moves(statement_keys: DataFrame, call_rows: DataFrame) -> DataFrame:
    """Speakers first seen as analysts and on a later date as executives, with
    the first call of each role (on one date, that of the lowest company id)."""
    dated = (statement_keys
             .filter(F.col("c_transcriptpersonid").isNotNull()
                     & F.col("speakertypename").isin("Analysts", "Executives"))
             .select("companyid", "keydevid", "c_transcriptpersonid", "speakertypename")
             .join(call_rows.select("companyid", "keydevid",
                                    F.col("mostimportantdateutc").alias("date")),
                   ["companyid", "keydevid"]))

    def first(role: str) -> F.Column:
        return F.min(F.when(F.col("speakertypename") == role, F.struct("date", "companyid")))

    return (dated.groupBy("c_transcriptpersonid")
            .agg(first("Analysts").alias("analyst"), first("Executives").alias("executive"))
            .filter(F.col("analyst.date") < F.col("executive.date"))
            .select("c_transcriptpersonid", F.col("analyst.companyid").alias("analyst_companyid"),
                    F.col("analyst.date").alias("analyst_date"),
                    F.col("executive.companyid").alias("executive_companyid"),
                    F.col("executive.date").alias("executive_date")))


QUESTION, ANSWER = 2, 3


def question_answers(src: Sources, latest_keys: DataFrame, ecc: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every question of a loaded call with the answers given before the next
    one. ``kinds`` holds the type of each component (``c_transcriptcomponentid``,
    ``kind``).

    Questions and answers find each other by ids and positions, in a window no
    longer than one call; only their own texts are fetched.
    """
    keys = latest_keys.join(ecc.select("companyid", "keydevid"), ["companyid", "keydevid"], "left_semi")
    kind = F.col("kind")
    spoken = keys.join(kinds.filter(kind.isin(QUESTION, ANSWER)).distinct(), "c_transcriptcomponentid")
    so_far = (Window.partitionBy("keydevid").orderBy("c_componentorder")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = F.when(kind == QUESTION, F.col("c_transcriptcomponentid"))
    turns = (spoken.withColumn("question_id", F.last(asked, ignorenulls=True).over(so_far))
             .filter(F.col("question_id").isNotNull()))
    answers = F.array_sort(F.collect_list(F.when(kind == ANSWER, F.struct(
        "c_componentorder", F.col("c_transcriptcomponentid").alias("id"), F.col("componenttext").alias("text")))))
    texts = F.array_compact("answers.text")
    return (with_values(src, turns, componenttext=F.col("componenttext"))
            .groupBy("keydevid", "question_id")
            .agg(F.max(F.when(kind == QUESTION, F.col("c_transcriptpersonid"))).alias("asker"),
                 F.max(F.when(kind == QUESTION, F.col("componenttext"))).alias("question"),
                 answers.alias("answers"))
            .select("keydevid", "question_id", "asker", "question",
                    F.col("answers.id").alias("answer_ids"),
                    F.when(F.size(texts) > 0, F.array_join(texts, "\n")).alias("answer")))


def participant_name_variants(persons: DataFrame) -> DataFrame:
    rows = persons.filter(F.col("transcriptpersonid").isNotNull()
                          & F.col("transcriptpersonname").isNotNull())
    per = rows.groupBy(F.col("transcriptpersonid").alias("c_transcriptpersonid")).agg(
        F.array_sort(F.collect_set("transcriptpersonname")).alias("name_list"))
    return (per.withColumn("names", F.size("name_list").cast("bigint"))
            .filter(F.col("names") >= 2).select("c_transcriptpersonid", "names", "name_list"))


def participant_role_changes(persons: DataFrame) -> DataFrame:
    rows = persons.filter(F.col("transcriptpersonid").isNotNull()
                          & F.col("speakertypename").isNotNull())
    per = rows.groupBy(F.col("transcriptpersonid").alias("c_transcriptpersonid")).agg(
        F.array_sort(F.collect_set("speakertypename")).alias("types"))
    return per.filter(F.size("types") >= 2)


def company_name_changes(detail: DataFrame) -> DataFrame:
    """Companies whose records carry several names, with the earliest and
    latest name by call date (ties: lower, resp. higher transcript id, then
    the smaller name). Each per-company pick is a min over a struct, which
    aggregates partially on the map side."""
    rows = detail.filter(F.col("companyid").isNotNull() & F.col("companyname").isNotNull())
    dated = F.col("mostimportantdateutc").isNotNull()
    first_key = F.struct(F.col("mostimportantdateutc"), F.col("transcriptid").isNull(),
                         F.col("transcriptid"), F.col("companyname"))
    last_key = F.struct(F.datediff(F.lit("9999-12-31"), F.col("mostimportantdateutc")),
                        F.col("transcriptid").isNull(), F.bitwise_not(F.col("transcriptid")),
                        F.col("companyname"))
    per = rows.groupBy("companyid").agg(
        F.count_distinct("companyname").alias("names"),
        F.min(F.when(dated, first_key)).alias("first"),
        F.min(F.when(dated, last_key)).alias("last"))
    return per.filter(F.col("names") >= 2).select(
        "companyid", "names", F.col("first.companyname").alias("first_name"),
        F.col("last.companyname").alias("last_name"))


def transcript_delivery_lag(detail: DataFrame, transcript: DataFrame) -> DataFrame:
    call_time = utc_instant("mostimportantdateutc", "mostimportanttimeutc")
    calls = (detail.select("transcriptid", "keydevid", call_time.alias("call_time"))
             .filter(F.col("call_time").isNotNull()).distinct())
    joined = calls.join(transcript.select("transcriptid", "transcriptcreationdateutc"),
                        "transcriptid")
    lag = (F.unix_micros("transcriptcreationdateutc") - F.unix_micros("call_time")) / F.lit(3.6e9)
    return joined.select("transcriptid", "keydevid", "call_time", lag.alias("lag_hours"))


def load_counts(company: DataFrame, ecc: DataFrame, statements: DataFrame,
                participation: DataFrame, participants: DataFrame) -> DataFrame:
    parts = [("companies", company), ("calls", ecc), ("statements", statements),
             ("participations", participation), ("participants", participants)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        out = one if out is None else out.unionByName(one)
    return out



# Equivalent SQL over the source tables, for the tests.
_WS = WHITE_SPACE_CLASS


def _words_sql(text: str) -> str:
    """SQL for the array of white-space separated words of ``text``."""
    return f"list_filter(regexp_split_to_array(coalesce({text}, ''), '{_WS}+'), lambda x: x <> '')"


STATEMENTS_PER_SPEAKER_TYPE_SQL = f"""
SELECT speakertypename, count(*) AS statements, sum(coalesce(length(componenttext), 0)) AS chars,
       count(DISTINCT companyid) AS companies
FROM ({EXTRACT_STATEMENTS_SQL}) GROUP BY speakertypename
"""

ANALYST_COVERAGE_SQL = f"""
SELECT c_transcriptpersonid, count(DISTINCT companyid) AS companies, count(DISTINCT keydevid) AS calls
FROM ({PARTICIPATION_PAIRS_SQL}) WHERE speakertypename = 'Analysts' GROUP BY c_transcriptpersonid
"""

COMPANY_COANALYST_PAIRS_SQL = f"""
WITH links AS (SELECT DISTINCT c_transcriptpersonid, companyid FROM ({PARTICIPATION_PAIRS_SQL})
               WHERE speakertypename = 'Analysts')
SELECT a.companyid AS company_a, b.companyid AS company_b, count(*) AS shared
FROM links a JOIN links b ON a.c_transcriptpersonid = b.c_transcriptpersonid
 AND a.companyid < b.companyid
GROUP BY a.companyid, b.companyid
"""

SPEAKER_WORD_SHARE_SQL = f"""
SELECT companyid, keydevid,
  sum(CASE WHEN speakertypename = 'Executives' THEN n ELSE 0 END) AS exec_words,
  sum(CASE WHEN speakertypename = 'Analysts' THEN n ELSE 0 END) AS analyst_words,
  sum(CASE WHEN speakertypename IN ('Executives', 'Analysts') THEN 0 ELSE n END) AS other_words
FROM (SELECT *, len({_words_sql("componenttext")}) AS n FROM ({EXTRACT_STATEMENTS_SQL}))
GROUP BY companyid, keydevid
"""

COUNTRY_INDUSTRY_COUNTS_SQL = f"""
SELECT country, industry, count(*) AS companies FROM ({COMPANY_MASTER_SQL}) GROUP BY country, industry
"""

TOP_SPEAKERS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, c_transcriptpersonid, statements FROM (
  SELECT c_transcriptpersonid, statements,
         row_number() OVER (ORDER BY statements DESC, c_transcriptpersonid ASC) AS rank
  FROM (SELECT c_transcriptpersonid, count(DISTINCT c_transcriptcomponentid) AS statements
        FROM ({EXTRACT_STATEMENTS_SQL}) WHERE c_transcriptpersonid IS NOT NULL
        GROUP BY c_transcriptpersonid))
WHERE rank <= 20
"""

TOP_TERMS_BY_YEAR_SQL = rf"""
WITH years AS (
  SELECT DISTINCT w.src AS c_transcriptcomponentid, e.year
  FROM ({WAS_GIVEN_AT_EDGES_SQL}) w JOIN ({ECC_MASTER_SQL}) e ON e.keydevid = w.dst
  WHERE e.year IS NOT NULL),
docs AS (SELECT y.year, n.text FROM ({STATEMENT_NODES_SQL}) n
         JOIN years y ON y.c_transcriptcomponentid = n.c_transcriptcomponentid),
toks AS (SELECT year, regexp_replace(unnest({_words_sql("lower(text)")}),
                                     '^\p{{P}}+|\p{{P}}+$', '', 'g') AS term FROM docs),
counts AS (SELECT year, term, count(*) AS occurrences FROM toks WHERE term <> ''
           GROUP BY year, term)
SELECT year, CAST(rank AS INTEGER) AS rank, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY occurrences DESC, term ASC) AS rank
  FROM counts) WHERE rank <= 50
"""

CALL_PARTICIPANTS_SQL = f"""
WITH edges AS ({PARTICIPATED_IN_EDGES_SQL}), nodes AS ({PARTICIPANT_NODES_SQL}),
per AS (SELECT e.dst AS keydevid, list_sort(list(DISTINCT e.src)) AS participants,
               count(DISTINCT CASE WHEN n.description = 'Analysts' THEN e.src END) AS analysts
        FROM edges e LEFT JOIN nodes n ON n.c_transcriptpersonid = e.src GROUP BY e.dst)
SELECT m.keydevid, coalesce(p.participants, []::BIGINT[]) AS participants,
       coalesce(p.analysts, 0) AS analysts
FROM ({ECC_MASTER_SQL}) m LEFT JOIN per p ON p.keydevid = m.keydevid
"""

COMPANY_CALL_SPAN_SQL = f"""
SELECT companyid, count(*) AS calls, min(datetime_utc) AS first_call, max(datetime_utc) AS last_call
FROM ({ECC_MASTER_SQL}) GROUP BY companyid
"""

CALLS_PER_COMPANY_QUARTER_SQL = f"""
SELECT companyid, year, quarter, count(*) AS calls FROM ({ECC_MASTER_SQL})
GROUP BY companyid, year, quarter
"""

BOILERPLATE_STATEMENTS_SQL = f"""
WITH texts AS (
  SELECT c_transcriptcomponentid,
         regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g') AS text FROM ({STATEMENT_NODES_SQL})),
rows AS (SELECT t.text, t.c_transcriptcomponentid, w.dst AS keydevid FROM texts t
         JOIN ({WAS_GIVEN_AT_EDGES_SQL}) w ON w.src = t.c_transcriptcomponentid
         WHERE t.text IS NOT NULL AND t.text <> '')
SELECT text, count(DISTINCT keydevid) AS calls, count(DISTINCT c_transcriptcomponentid) AS statements
FROM rows GROUP BY text HAVING count(DISTINCT keydevid) >= 10
"""

REVISION_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM latest_components),
agg AS (SELECT companyid, keydevid, count(*) AS positions, max(transcriptid) AS latest_transcriptid
        FROM l GROUP BY companyid, keydevid)
SELECT a.companyid, a.keydevid, a.positions, a.latest_transcriptid,
       (SELECT count(*) FROM l WHERE l.companyid = a.companyid
          AND l.keydevid IS NOT DISTINCT FROM a.keydevid
          AND l.transcriptid < a.latest_transcriptid) AS stale_positions
FROM agg a
"""

PARTICIPANT_NAME_VARIANTS_SQL = """
SELECT transcriptpersonid AS c_transcriptpersonid, count(DISTINCT transcriptpersonname) AS names,
       list_sort(list(DISTINCT transcriptpersonname)) AS name_list
FROM transcript_person
WHERE transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL
GROUP BY transcriptpersonid HAVING count(DISTINCT transcriptpersonname) >= 2
"""

PARTICIPANT_ROLE_CHANGES_SQL = """
SELECT transcriptpersonid AS c_transcriptpersonid, list_sort(list(DISTINCT speakertypename)) AS types
FROM transcript_person
WHERE transcriptpersonid IS NOT NULL AND speakertypename IS NOT NULL
GROUP BY transcriptpersonid HAVING count(DISTINCT speakertypename) >= 2
"""

COMPANY_NAME_CHANGES_SQL = """
WITH r AS (SELECT * FROM transcript_detail WHERE companyid IS NOT NULL AND companyname IS NOT NULL),
firsts AS (SELECT companyid, companyname AS first_name FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid
    ORDER BY mostimportantdateutc ASC, transcriptid ASC, companyname ASC) AS rn
  FROM r WHERE mostimportantdateutc IS NOT NULL) WHERE rn = 1),
lasts AS (SELECT companyid, companyname AS last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid
    ORDER BY mostimportantdateutc DESC, transcriptid DESC, companyname ASC) AS rn
  FROM r WHERE mostimportantdateutc IS NOT NULL) WHERE rn = 1),
names AS (SELECT companyid, count(DISTINCT companyname) AS names FROM r GROUP BY companyid
          HAVING count(DISTINCT companyname) >= 2)
SELECT n.companyid, n.names, f.first_name, l.last_name
FROM names n LEFT JOIN firsts f ON f.companyid = n.companyid LEFT JOIN lasts l ON l.companyid = n.companyid
"""

TRANSCRIPT_DELIVERY_LAG_SQL = """
WITH calls AS (
  SELECT DISTINCT transcriptid, keydevid,
    CAST(mostimportantdateutc AS TIMESTAMP) + CAST(mostimportanttimeutc AS INTERVAL) AS call_time
  FROM transcript_detail
  WHERE regexp_full_match(mostimportanttimeutc, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND mostimportantdateutc IS NOT NULL)
SELECT c.transcriptid, c.keydevid, c.call_time,
       (epoch_us(t.transcriptcreationdateutc) - epoch_us(c.call_time)) / 3.6e9 AS lag_hours
FROM calls c JOIN transcript t ON t.transcriptid = c.transcriptid
"""

LOAD_COUNTS_SQL = f"""
SELECT 'companies' AS dataset, count(*) AS rows FROM ({COMPANY_MASTER_SQL})
UNION ALL SELECT 'calls', count(*) FROM ({ECC_MASTER_SQL})
UNION ALL SELECT 'statements', count(*) FROM ({EXTRACT_STATEMENTS_SQL})
UNION ALL SELECT 'participations', count(*) FROM ({PARTICIPATION_PAIRS_SQL})
UNION ALL SELECT 'participants', count(*) FROM ({UNIQUE_PARTICIPANTS_SQL})
"""
