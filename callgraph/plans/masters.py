"""Company and call master tables.

The company master keeps one clean row per company that held a call after the
cutoff: its best active ticker, name, country and industry. The call master
keeps one row per call of a master company. Both are merged first-write-wins
into what earlier loads stored, with increasing surrogate ids.

Each ``*_SQL`` constant states the same result in plain SQL over the source
tables (registered as views under their names); the tests run it in DuckDB
and compare.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.functions.scalars import (iso_datetime_text, null_safe_differs, utc_instant,
                                         utc_quarter, utc_year)
from callgraph.operators.dedup import asc, desc, keep_first
from callgraph.operators.merge import insert_if_absent
from callgraph.operators.numbering import assign_surrogate_ids
from callgraph.sources.tables import Sources

# Companies qualify through a call strictly after this date; calls and
# statements are kept from this date on, inclusive.
CUTOFF = dt.date(2014, 1, 1)

COMPANY_COLUMNS = ["id", "companyid", "companyname", "symbol", "country", "industry"]
ECC_COLUMNS = ["id", "keydevid", "companyid", "title", "quarter", "year", "datetime_utc"]


def best_symbol(src: Sources) -> DataFrame:
    """Per company with a call after the cutoff: its best active symbol
    (shortest, then lexically first) and the name on its latest transcript.

    The ranking order starts with the symbol, so the best pair of (call row,
    symbol) is the best symbol joined to the best call row. Both sides are
    reduced to one row per company *before* the join, which avoids pairing
    every call of a company with every one of its symbols.
    """
    calls = (src.transcript_detail
             .filter(F.col("mostimportantdateutc") > F.lit(CUTOFF))
             .filter(F.col("companyid").isNotNull())
             .select("companyid", "transcriptid", "companyname"))
    latest_call = keep_first(calls, ["companyid"], [desc("transcriptid"), asc("companyname")])
    active = (src.company_symbol.filter(F.col("activeflag") == 1)
              .select(F.col("relatedcompanyid").alias("companyid"),
                      F.col("symbolvalue").alias("symbol")))
    best = keep_first(active, ["companyid"], [asc(F.length("symbol")), asc("symbol")])
    return best.join(latest_call, "companyid").select("companyid", "symbol", "companyname")


BEST_SYMBOL_SQL = """
SELECT companyid, symbol, companyname FROM (
  SELECT d.companyid, s.symbolvalue AS symbol, d.companyname,
         row_number() OVER (PARTITION BY d.companyid
           ORDER BY length(s.symbolvalue) ASC NULLS LAST, s.symbolvalue ASC NULLS LAST,
                    d.transcriptid DESC NULLS LAST, d.companyname ASC NULLS LAST) AS rn
  FROM transcript_detail d
  JOIN company_symbol s ON s.relatedcompanyid = d.companyid AND s.activeflag = 1
  WHERE d.mostimportantdateutc > DATE '2014-01-01'
) WHERE rn = 1
"""


def best_industry(src: Sources) -> DataFrame:
    """Per company: one industry row, preferring a subtype with both SIC code
    and description, then the lowest code and description."""
    sic = src.lookup("industry_sic")
    rows = src.industry_tree.join(sic, "subtypeid").select("companyid", "siccode", "sicdescription")
    complete = F.when(F.col("siccode").isNotNull() & F.col("sicdescription").isNotNull(), 1).otherwise(2)
    return keep_first(rows, ["companyid"], [asc(complete), asc("siccode"), asc("sicdescription")])


BEST_INDUSTRY_SQL = """
SELECT companyid, siccode, sicdescription FROM (
  SELECT t.companyid, s.siccode, s.sicdescription,
         row_number() OVER (PARTITION BY t.companyid
           ORDER BY CASE WHEN s.siccode IS NOT NULL AND s.sicdescription IS NOT NULL THEN 1 ELSE 2 END,
                    s.siccode ASC NULLS LAST, s.sicdescription ASC NULLS LAST) AS rn
  FROM industry_tree t JOIN industry_sic s ON s.subtypeid = t.subtypeid
) WHERE rn = 1
"""

# Columns that must all be present for a company to enter the master.
REQUIRED_COMPANY_VALUES = ["companyname", "symbol", "city", "companystatustypeid", "country",
                           "siccode", "sicdescription"]


def eligible_companies(src: Sources, required: list[str] | None = None) -> DataFrame:
    """Candidates for the company master: best symbol and name, country and
    industry; a company missing any required value is dropped (its chosen
    rows are not replaced by other, complete ones)."""
    required = REQUIRED_COMPANY_VALUES if required is None else required
    geo = src.lookup("country_geo")
    rows = (best_symbol(src)
            .join(src.company_info, "companyid")
            .join(geo, "countryid")
            .join(best_industry(src), "companyid"))
    chosen = keep_first(rows, ["companyid"], [asc("countryid"), asc("country")])
    complete = chosen.na.drop(how="any", subset=required)
    return complete.select("companyid", "companyname", "symbol", "country",
                           F.col("sicdescription").alias("industry"))


ELIGIBLE_COMPANIES_SQL = f"""
WITH best_symbol AS ({BEST_SYMBOL_SQL}),
best_industry AS ({BEST_INDUSTRY_SQL}),
chosen AS (
  SELECT b.companyid, b.companyname, b.symbol, i.city, i.companystatustypeid, g.country,
         bi.siccode, bi.sicdescription,
         row_number() OVER (PARTITION BY b.companyid
           ORDER BY i.countryid ASC NULLS LAST, g.country ASC NULLS LAST) AS rn
  FROM best_symbol b
  JOIN company_info i ON i.companyid = b.companyid
  JOIN country_geo g ON g.countryid = i.countryid
  JOIN best_industry bi ON bi.companyid = b.companyid)
SELECT companyid, companyname, symbol, country, sicdescription AS industry
FROM chosen
WHERE rn = 1 AND companyname IS NOT NULL AND symbol IS NOT NULL AND city IS NOT NULL
  AND companystatustypeid IS NOT NULL AND country IS NOT NULL AND siccode IS NOT NULL
  AND sicdescription IS NOT NULL
"""


def load_company_master(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidates into the stored company table, first write wins.

    Stored rows stay as they are; new companyids get ids after the largest
    stored id, in ascending companyid order. Candidates breaking the table's
    rules (null companyid or companyname) are not loaded. Loading the same
    candidates again changes nothing.
    """
    valid = candidates.filter(F.col("companyid").isNotNull() & F.col("companyname").isNotNull())
    fresh = keep_first(valid, ["companyid"], [asc("companyname"), asc("symbol"), asc("country"),
                                              asc("industry")])
    # Persisted: numbering runs two small actions over the new rows.
    fresh = (fresh.join(stored.select("companyid"), "companyid", "left_anti")
             .persist(StorageLevel.DISK_ONLY))
    top = stored.agg(F.max("id")).first()[0] or 0
    numbered = assign_surrogate_ids(fresh, "companyid", after=int(top))
    return insert_if_absent(stored.select(*COMPANY_COLUMNS), numbered.select(*COMPANY_COLUMNS),
                            ["companyid"])


def company_master(src: Sources) -> DataFrame:
    return load_company_master(src.stored_company, eligible_companies(src))


COMPANY_MASTER_SQL = f"""
WITH eligible AS ({ELIGIBLE_COMPANIES_SQL}),
fresh AS (SELECT * FROM eligible e
          WHERE NOT EXISTS (SELECT 1 FROM stored_company s WHERE s.companyid = e.companyid)),
top AS (SELECT coalesce(max(id), 0) AS top FROM stored_company)
SELECT id, companyid, companyname, symbol, country, industry FROM stored_company
UNION ALL
SELECT top.top + row_number() OVER (ORDER BY f.companyid) AS id,
       f.companyid, f.companyname, f.symbol, f.country, f.industry
FROM fresh f, top
"""


def latest_call_rows(src: Sources) -> DataFrame:
    """The source row of the latest transcript of each (company, call) dated on
    or after the cutoff."""
    rows = src.transcript_detail.filter(F.col("mostimportantdateutc") >= F.lit(CUTOFF))
    return keep_first(rows, ["companyid", "keydevid"],
                      [desc("transcriptid"), asc("headline"), asc("mostimportantdateutc"),
                       asc("mostimportanttimeutc")])


def distinct_calls(src: Sources) -> DataFrame:
    """One row per (company, call) dated on or after the cutoff, from the
    latest transcript, with ISO text time, UTC instant, year and quarter."""
    date, time = F.col("mostimportantdateutc"), F.col("mostimportanttimeutc")
    instant = utc_instant(date, time)
    return latest_call_rows(src).select(
        "companyid", "keydevid", "transcriptid", F.col("headline").alias("title"),
        iso_datetime_text(date, time).alias("datetime_text"),
        instant.alias("datetime_utc"),
        utc_year(date, instant).alias("year"),
        utc_quarter(date, instant).alias("quarter"))


DISTINCT_CALLS_SQL = """
SELECT companyid, keydevid, transcriptid, headline AS title,
       strftime(mostimportantdateutc, '%Y-%m-%d') || 'T' || mostimportanttimeutc || 'Z' AS datetime_text,
       CASE WHEN regexp_full_match(mostimportanttimeutc, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(mostimportantdateutc AS TIMESTAMP) + CAST(mostimportanttimeutc AS INTERVAL) END
         AS datetime_utc,
       CASE WHEN regexp_full_match(mostimportanttimeutc, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(year(mostimportantdateutc) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(mostimportanttimeutc, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(quarter(mostimportantdateutc) AS INTEGER) END AS quarter
FROM (
  SELECT *, row_number() OVER (PARTITION BY companyid, keydevid
    ORDER BY transcriptid DESC NULLS LAST, headline ASC NULLS LAST,
             mostimportantdateutc ASC NULLS LAST, mostimportanttimeutc ASC NULLS LAST) AS rn
  FROM transcript_detail WHERE mostimportantdateutc >= DATE '2014-01-01'
) WHERE rn = 1
"""


def load_ecc_master(stored: DataFrame | None, calls: DataFrame, company: DataFrame) -> DataFrame:
    """Merge calls of master companies into the call table, first write wins.

    Calls with a null call id or title are rejected (the violation report
    lists them). A call under several master companies goes to the lowest
    companyid. New calls get ids after the largest stored id, in ascending
    call id order.
    """
    known = calls.join(company.select("companyid"), "companyid", "left_semi")
    valid = known.filter(F.col("keydevid").isNotNull() & F.col("title").isNotNull())
    fresh = keep_first(valid, ["keydevid"], [asc("companyid")])
    if stored is None:
        spark = calls.sparkSession
        stored = spark.createDataFrame([], ECC_SCHEMA)
    fresh = (fresh.join(stored.select("keydevid"), "keydevid", "left_anti")
             .persist(StorageLevel.DISK_ONLY))
    top = stored.agg(F.max("id")).first()[0] or 0
    numbered = assign_surrogate_ids(fresh, "keydevid", after=int(top))
    return insert_if_absent(stored.select(*ECC_COLUMNS), numbered.select(*ECC_COLUMNS), ["keydevid"])


ECC_SCHEMA = ("id BIGINT, keydevid BIGINT, companyid BIGINT, title STRING, quarter INT, year INT, "
              "datetime_utc TIMESTAMP")


@dataclass
class Masters:
    """Both master tables of one load, computed once and shared."""

    company: DataFrame
    ecc: DataFrame
    calls: DataFrame


def build_masters(src: Sources) -> Masters:
    company = company_master(src)
    calls = distinct_calls(src)
    return Masters(company=company, ecc=load_ecc_master(None, calls, company), calls=calls)


def ecc_master(src: Sources) -> DataFrame:
    company = company_master(src)
    return load_ecc_master(None, distinct_calls(src), company)


ECC_MASTER_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL}),
calls AS ({DISTINCT_CALLS_SQL}),
chosen AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.keydevid ORDER BY c.companyid) AS rn
  FROM calls c
  WHERE c.companyid IN (SELECT companyid FROM company_master)
    AND c.keydevid IS NOT NULL AND c.title IS NOT NULL)
SELECT row_number() OVER (ORDER BY keydevid) AS id, keydevid, companyid, title, quarter, year,
       datetime_utc
FROM chosen WHERE rn = 1
"""


def calls_without_company(calls: DataFrame, company: DataFrame) -> DataFrame:
    """Calls on or after the cutoff whose company is null or not in the
    company master; the call load skips them."""
    return (calls.join(company.select("companyid"), "companyid", "left_anti")
            .select("companyid", "keydevid", "title"))


CALLS_WITHOUT_COMPANY_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL}), calls AS ({DISTINCT_CALLS_SQL})
SELECT companyid, keydevid, title FROM calls c
WHERE c.companyid IS NULL OR c.companyid NOT IN (SELECT companyid FROM company_master)
"""


def constraint_violations(src: Sources, masters: Masters | None = None) -> DataFrame:
    """Rows breaking the master tables' rules, one row per (rule, row).

    Rules on calls: null call id, null title, unknown company, and a call id
    under several master companies (every company but the one that keeps the
    call: the lowest whose row has a title). Rules on companies: a repeated companyid, a null name.
    """
    m = masters or build_masters(src)
    calls, company = m.calls, m.company
    no_key = F.lit(None).cast("bigint")

    def rule(df: DataFrame, name: str, keydevid=F.col("keydevid")) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), F.col("companyid"), keydevid.alias("keydevid"))

    known = calls.join(company.select("companyid").distinct(), "companyid", "left_semi")
    holders = (known.filter(F.col("keydevid").isNotNull()).groupBy("keydevid")
               .agg(F.min(F.when(F.col("title").isNotNull(), F.col("companyid"))).alias("keeper"),
                    F.min("companyid").alias("lowest"), F.max("companyid").alias("highest"))
               .filter(F.col("lowest") < F.col("highest")))
    shared = known.join(holders, "keydevid").filter(~F.col("companyid").eqNullSafe(F.col("keeper")))
    repeated = company.groupBy("companyid").count().filter(F.col("count") > 1)
    parts = [
        rule(calls.filter(F.col("keydevid").isNull()), "keydevid_null"),
        rule(calls.filter(F.col("title").isNull()), "title_null"),
        rule(calls.join(company.select("companyid"), "companyid", "left_anti"), "company_missing"),
        rule(shared, "keydevid_shared"),
        rule(repeated, "companyid_duplicate", no_key),
        rule(company.filter(F.col("companyname").isNull()), "companyname_null", no_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL}), calls AS ({DISTINCT_CALLS_SQL}),
known AS (SELECT * FROM calls WHERE companyid IN (SELECT companyid FROM company_master)
          AND keydevid IS NOT NULL),
shared AS (SELECT companyid, keydevid FROM (
             SELECT companyid, keydevid, count(DISTINCT companyid) OVER (PARTITION BY keydevid) AS companies,
                    min(companyid) FILTER (WHERE title IS NOT NULL) OVER (PARTITION BY keydevid) AS keeper
             FROM known) WHERE companies > 1 AND companyid IS DISTINCT FROM keeper)
SELECT DISTINCT * FROM (
  SELECT 'keydevid_null' AS rule, companyid, keydevid FROM calls WHERE keydevid IS NULL
  UNION ALL SELECT 'title_null', companyid, keydevid FROM calls WHERE title IS NULL
  UNION ALL SELECT 'company_missing', companyid, keydevid FROM calls
    WHERE companyid IS NULL OR companyid NOT IN (SELECT companyid FROM company_master)
  UNION ALL SELECT 'keydevid_shared', companyid, keydevid FROM shared
  UNION ALL SELECT 'companyid_duplicate', companyid, CAST(NULL AS BIGINT) FROM company_master
    GROUP BY companyid HAVING count(*) > 1
  UNION ALL SELECT 'companyname_null', companyid, CAST(NULL AS BIGINT) FROM company_master
    WHERE companyname IS NULL)
"""


def cascade_delete(company: DataFrame, ecc: DataFrame, company_info: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Delete master companies that no longer have a company_info row, and
    their calls with them. Deleting twice equals deleting once."""
    gone = company.select("companyid").join(company_info.select("companyid"), "companyid", "left_anti")
    return (company.join(gone, "companyid", "left_anti").select(*COMPANY_COLUMNS),
            ecc.join(gone, "companyid", "left_anti").select(*ECC_COLUMNS))


CASCADE_DELETE_SQL = f"""
WITH company_master AS ({COMPANY_MASTER_SQL}), ecc AS ({ECC_MASTER_SQL}),
gone AS (SELECT companyid FROM company_master
         WHERE companyid NOT IN (SELECT companyid FROM company_info))
SELECT * FROM ecc WHERE companyid NOT IN (SELECT companyid FROM gone)
"""


def stale_master_rows(src: Sources) -> DataFrame:
    """Stored companies whose current source values differ from what the first
    load kept, with one flag per column (null-safe, exact comparison)."""
    s = src.stored_company.alias("s")
    e = eligible_companies(src).alias("e")
    flags = [null_safe_differs(F.col(f"s.{c}"), F.col(f"e.{c}")).alias(f"{n}_changed")
             for c, n in [("companyname", "name"), ("symbol", "symbol"), ("country", "country"),
                          ("industry", "industry")]]
    joined = s.join(e, F.col("s.companyid") == F.col("e.companyid")).select(
        F.col("s.companyid").alias("companyid"), *flags)
    return joined.filter(F.col("name_changed") | F.col("symbol_changed") | F.col("country_changed")
                         | F.col("industry_changed"))


STALE_MASTER_ROWS_SQL = f"""
WITH eligible AS ({ELIGIBLE_COMPANIES_SQL}),
flags AS (
  SELECT s.companyid,
         s.companyname IS DISTINCT FROM e.companyname AS name_changed,
         s.symbol IS DISTINCT FROM e.symbol AS symbol_changed,
         s.country IS DISTINCT FROM e.country AS country_changed,
         s.industry IS DISTINCT FROM e.industry AS industry_changed
  FROM stored_company s JOIN eligible e ON e.companyid = s.companyid)
SELECT * FROM flags WHERE name_changed OR symbol_changed OR country_changed OR industry_changed
"""
