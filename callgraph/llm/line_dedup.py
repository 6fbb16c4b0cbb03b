"""Boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table

#: White space around a line that plays no part in comparing it.
AROUND = " \t\r\x0b\f"


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(AROUND))


def drop_boilerplate_lines(pages: DataFrame, host_column: str = "source", id_column: str = "doc_id",
                           text_column: str = "text", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``pages`` without the lines that more than ``ratio`` of their host's
    pages contain, and at least ``min_pages`` of them; adds ``dropped_lines``.
    The ratio is low because a menu or notice often belongs to one section of a
    site, and a section can be a hundredth of a large site; on a small site
    ``min_pages`` keeps what a few pages share by chance.

    Lines compare without surrounding white space; blank lines stay. Pages with
    the same text count once, on either side of the ratio: a much copied page
    doesn't turn its own lines into boilerplate. A null host is a host of its
    own, a null text stays null, and repeated rows are treated alike. A column
    ``dropped_lines`` of ``pages`` is replaced. Only line
    hashes are grouped and joined; a host's pages never meet in one task.
    """
    host, page = F.xxhash64(host_column), F.xxhash64(text_column)
    line_hashes = F.transform(F.split(text_column, "\n"),
                              lambda line: F.when(_bare(line) != "", F.xxhash64(_bare(line))))
    lines = pages.where(F.col(text_column).isNotNull()).select(
        F.col(host_column).isNull().alias("no_host"), host.alias("host"), F.col(id_column).alias("id"),
        page.alias("page"), F.array_compact(F.array_distinct(line_hashes)).alias("lines"))
    site = ["no_host", "host"]
    sizes = (lines.select(*site, "page").distinct().groupBy(*site)
             .agg(F.count(F.lit(1)).alias("site_pages")))
    each = lines.select(*site, "id", "page", F.explode("lines").alias("line"))
    common = (each.select(*site, "line", "page").distinct().groupBy(*site, "line")
              .agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
              .join(sizes, site).where(F.col("pages") > ratio * F.col("site_pages")).select(*site, "line"))
    marked = (each.join(common, [*site, "line"]).groupBy(*site, F.col("id").alias("__id"))
              .agg(F.collect_set("line").alias("__boilerplate"))
              .select(F.col("no_host").alias("__no_host"), F.col("host").alias("__host"),
                      "__id", "__boilerplate"))
    joined = pages.join(marked, F.col(id_column).eqNullSafe(F.col("__id")) & (host == F.col("__host"))
                        & (F.col(host_column).isNull() == F.col("__no_host")), "left")
    split = F.split(text_column, "\n")
    kept = F.filter(split, lambda line: ~F.array_contains("__boilerplate", F.xxhash64(_bare(line)))
                    | (_bare(line) == ""))
    has = F.col("__boilerplate").isNotNull()
    return joined.select(
        *[F.when(has, F.array_join(kept, "\n")).otherwise(F.col(text_column)).alias(c)
          if c == text_column else pages[c] for c in pages.columns if c != "dropped_lines"],
        F.when(has, F.size(split) - F.size(kept)).otherwise(0).alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cleaned of the lines that their source repeats."""
    return drop_boilerplate_lines(read_table(spark, folder, "documents"))
