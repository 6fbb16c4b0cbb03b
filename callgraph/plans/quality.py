"""Checks of the source tables: schemas, row counts, repeated rows and
references without a parent row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callgraph.sources.tables import SOURCE_SCHEMAS, Sources, check_schema, read_raw


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: rows and exact repeated rows over all of its columns.

    Every table's schema is checked first; a missing column or a wrong type
    fails before any output. Rows are compared with their long texts replaced
    by strong hashes, so the texts are not shuffled.
    """
    raws = {}
    for name, declared in SOURCE_SCHEMAS.items():
        raw = read_raw(spark, source_dir, name)
        check_schema(name, raw.schema, declared)
        raws[name] = raw
    out = None
    for name, raw in raws.items():
        short = [F.when(F.length(f.name) > 64, F.sha2(f.name, 256)).otherwise(F.col(f.name)).alias(f.name)
                 if f.dataType == StringType() else F.col(f.name) for f in raw.schema]
        per_row = raw.select(short).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        one = per_row.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint")
            .alias("repeated_rows"))
        out = one if out is None else out.unionByName(one)
    return out


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
             name: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    missing = child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("check"), "rows")


def source_orphans(src: Sources) -> DataFrame:
    """Per referential link among the source tables: child rows (repeats
    included) whose non-null reference has no parent row."""
    s = src
    checks = [
        _orphans(s.transcript_detail, "transcriptid", s.transcript, "transcriptid", "detail_transcript"),
        _orphans(s.transcript, "transcriptid", s.transcript_detail, "transcriptid", "transcript_detail"),
        _orphans(s.transcript_component, "transcriptid", s.transcript, "transcriptid",
                 "component_transcript"),
        _orphans(s.transcript_component, "transcriptcomponentid", s.transcript_person,
                 "transcriptcomponentid", "component_person"),
        _orphans(s.transcript_person, "transcriptcomponentid", s.transcript_component,
                 "transcriptcomponentid", "person_component"),
        _orphans(s.transcript_detail, "companyid", s.company_info, "companyid", "detail_company"),
        _orphans(s.company_symbol, "relatedcompanyid", s.company_info, "companyid", "symbol_company"),
        _orphans(s.company_info, "countryid", s.country_geo, "countryid", "info_country"),
        _orphans(s.industry_tree, "subtypeid", s.industry_sic, "subtypeid", "tree_sic"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Equivalent SQL over the source tables, for the tests.
SOURCE_VALIDATION_SQL = """
SELECT 'transcript_detail' AS "table", (SELECT count(*) FROM transcript_detail) AS rows, (SELECT count(*) FROM transcript_detail) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transcript_detail)) AS repeated_rows
UNION ALL SELECT 'company_symbol' AS "table", (SELECT count(*) FROM company_symbol) AS rows, (SELECT count(*) FROM company_symbol) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_symbol)) AS repeated_rows
UNION ALL SELECT 'company_info' AS "table", (SELECT count(*) FROM company_info) AS rows, (SELECT count(*) FROM company_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_info)) AS repeated_rows
UNION ALL SELECT 'country_geo' AS "table", (SELECT count(*) FROM country_geo) AS rows, (SELECT count(*) FROM country_geo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_geo)) AS repeated_rows
UNION ALL SELECT 'industry_tree' AS "table", (SELECT count(*) FROM industry_tree) AS rows, (SELECT count(*) FROM industry_tree) - (SELECT count(*) FROM (SELECT DISTINCT * FROM industry_tree)) AS repeated_rows
UNION ALL SELECT 'industry_sic' AS "table", (SELECT count(*) FROM industry_sic) AS rows, (SELECT count(*) FROM industry_sic) - (SELECT count(*) FROM (SELECT DISTINCT * FROM industry_sic)) AS repeated_rows
UNION ALL SELECT 'transcript' AS "table", (SELECT count(*) FROM transcript) AS rows, (SELECT count(*) FROM transcript) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transcript)) AS repeated_rows
UNION ALL SELECT 'transcript_component' AS "table", (SELECT count(*) FROM transcript_component) AS rows, (SELECT count(*) FROM transcript_component) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transcript_component)) AS repeated_rows
UNION ALL SELECT 'transcript_person' AS "table", (SELECT count(*) FROM transcript_person) AS rows, (SELECT count(*) FROM transcript_person) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transcript_person)) AS repeated_rows
"""

SOURCE_ORPHANS_SQL = """
SELECT 'detail_transcript' AS "check", (SELECT count(*) FROM transcript_detail WHERE transcriptid IS NOT NULL AND transcriptid NOT IN (SELECT transcriptid FROM transcript WHERE transcriptid IS NOT NULL)) AS rows
UNION ALL SELECT 'transcript_detail' AS "check", (SELECT count(*) FROM transcript WHERE transcriptid IS NOT NULL AND transcriptid NOT IN (SELECT transcriptid FROM transcript_detail WHERE transcriptid IS NOT NULL)) AS rows
UNION ALL SELECT 'component_transcript' AS "check", (SELECT count(*) FROM transcript_component WHERE transcriptid IS NOT NULL AND transcriptid NOT IN (SELECT transcriptid FROM transcript WHERE transcriptid IS NOT NULL)) AS rows
UNION ALL SELECT 'component_person' AS "check", (SELECT count(*) FROM transcript_component WHERE transcriptcomponentid IS NOT NULL AND transcriptcomponentid NOT IN (SELECT transcriptcomponentid FROM transcript_person WHERE transcriptcomponentid IS NOT NULL)) AS rows
UNION ALL SELECT 'person_component' AS "check", (SELECT count(*) FROM transcript_person WHERE transcriptcomponentid IS NOT NULL AND transcriptcomponentid NOT IN (SELECT transcriptcomponentid FROM transcript_component WHERE transcriptcomponentid IS NOT NULL)) AS rows
UNION ALL SELECT 'detail_company' AS "check", (SELECT count(*) FROM transcript_detail WHERE companyid IS NOT NULL AND companyid NOT IN (SELECT companyid FROM company_info WHERE companyid IS NOT NULL)) AS rows
UNION ALL SELECT 'symbol_company' AS "check", (SELECT count(*) FROM company_symbol WHERE relatedcompanyid IS NOT NULL AND relatedcompanyid NOT IN (SELECT companyid FROM company_info WHERE companyid IS NOT NULL)) AS rows
UNION ALL SELECT 'info_country' AS "check", (SELECT count(*) FROM company_info WHERE countryid IS NOT NULL AND countryid NOT IN (SELECT countryid FROM country_geo WHERE countryid IS NOT NULL)) AS rows
UNION ALL SELECT 'tree_sic' AS "check", (SELECT count(*) FROM industry_tree WHERE subtypeid IS NOT NULL AND subtypeid NOT IN (SELECT subtypeid FROM industry_sic WHERE subtypeid IS NOT NULL)) AS rows
"""
