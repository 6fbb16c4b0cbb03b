"""Exact duplicates: documents whose texts are the same but for white space.

Texts are grouped by a 128-bit hash of what is left of them without white space.
A second look at the bytes then shows whether a hash stands for more than one
text; the texts of such a hash are told apart by their bytes. Of each group the
longest original text stays, then the smallest id.

Everything that meets in a group was reduced before: a task sends one row for
all its copies of a text. The few groups that hold over a thousandth of all rows
find their members by a broadcast, so no task receives a large group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table
from callgraph.sources.workspace import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A group with a larger share of the rows than one in this many is a large group.
LARGE = 1000
_ROW = "__row"


def _md5(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash: Callable[[Column], Column] = _md5) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (id of the row that stays
    of its group), ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).

    A null text counts as empty, and all empty texts form one group. A null id
    stays only if no other row of the group has as long a text. Of rows that also
    share their id exactly one is kept. An empty table gives no rows; other
    columns of ``docs`` play no part.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"))
    return _marked(rows, content_hash).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` would drop."""
    numbered = saved(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")
    marked = _marked(numbered.select(F.col(_ROW).alias("row"), F.col(id_column).alias("id"),
                                     F.col(text_column).alias("text")), _md5)
    return numbered.join(marked.where("not kept").select(F.col("row").alias(_ROW)), _ROW, "left_anti").drop(_ROW)


def _marked(rows: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    """``rows`` (``row``, ``id``, ``text``) with their verdicts in place of the text."""
    rows = (rows.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("plain", F.regexp_replace("text", WHITE_SPACE, "")))
    rows = saved(rows.select("row", "id", F.length("text").alias("n_chars"), F.xxhash64("text").alias("draw"),
                             content_hash(F.col("plain")).alias("hash"), F.sha2("plain", 256).alias("text_sha256"),
                             "plain"), "contents")
    several = rows.select("hash", "plain").distinct().groupBy("hash").count().where("count > 1").select("hash")
    several = saved(several, "collisions")
    if several.isEmpty():
        rows = rows.withColumn("bytes", F.lit(""))
    else:
        rows = (rows.join(several.withColumn("collides", F.lit(True)), "hash", "left")
                .withColumn("bytes", F.when(F.col("collides"), F.col("plain")).otherwise("")))

    group = ["hash", "bytes"]
    first = F.struct((-F.col("n_chars")).alias("length"), F.col("id").isNull().alias("unnamed"), "id", "draw", "row")
    groups = saved(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"), F.min(first).alias("first"))
                   .select(*group, "group_size", F.col("first.id").alias("keep_id"),
                           F.col("first.row").alias("keep_row")), "groups")
    is_large = F.col("group_size") > rows.count() / LARGE
    large, small = groups.where(is_large), groups.where(~is_large)
    members = rows.select("row", "id", "text_sha256", *group)
    found = (members.join(F.broadcast(large), group)
             .unionByName(members.join(F.broadcast(large.select(*group)), group, "left_anti").join(small, group)))
    return found.withColumn("kept", F.col("row") == F.col("keep_row"))


def duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents stay when exact copies go."""
    return exact_duplicates(read_table(spark, folder, "documents"))


# Equivalent SQL over the table of documents, for the tests.
EXACT_DUPLICATES_SQL = r"""
WITH contents AS (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
                         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS plain FROM documents),
placed AS (SELECT *, first_value(doc_id) OVER (PARTITION BY plain ORDER BY n_chars DESC, doc_id) AS keep_id,
                  count(*) OVER (PARTITION BY plain) AS group_size FROM contents)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(plain) AS text_sha256 FROM placed
"""
