"""Staged datasets as UTF-8 JSON Lines, and the failed-company list.

Staged files hold one JSON object per row with every field written, nulls
included, and non-ASCII characters unescaped. They are read back with the
declared schema in fail-fast mode, so a malformed line stops the job instead
of turning into a null row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.sources.workspace import exists


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines to a new folder ``path`` (an existing one is
    an error: the job never deletes data it did not write)."""
    (df.write.mode("error")
     .option("ignoreNullFields", "false")
     .option("encoding", "UTF-8")
     .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with a declared schema; any malformed line fails."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# Every Unicode decimal digit (category Nd), and the ASCII digit of its value,
# derived from the Unicode database rather than listed.
_DECIMALS = [chr(c) for c in range(sys.maxunicode + 1)
             if unicodedata.category(chr(c)) == "Nd" and not ("0" <= chr(c) <= "9")]
DIGIT_FROM = "".join(_DECIMALS)
DIGIT_TO = "".join(str(unicodedata.decimal(c)) for c in _DECIMALS)

# Characters stripped from both ends of a line: Unicode white space and the
# ASCII information separators.
STRIP_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def parse_failed_ids(lines: DataFrame, column: str = "line") -> DataFrame:
    """Company ids from raw lines: after stripping white space from both ends,
    a line counts only when it is non-empty and all Unicode decimal digits
    (full-width digits parse to their value). Signs, decimal points, words and
    blank lines are skipped; repeated lines give repeated rows."""
    stripped = F.regexp_replace(F.col(column), f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")
    ok = stripped.rlike(r"^\p{Nd}+$")
    value = F.translate(stripped, DIGIT_FROM, DIGIT_TO).try_cast("bigint")
    return lines.select(F.when(ok, value).alias("companyid")).filter(F.col("companyid").isNotNull())


def write_failed_ids(ids: DataFrame, path: str) -> None:
    """Write each failed company id once, one per line, as plain decimal text,
    to a new folder ``path``."""
    (ids.select(F.col("companyid").cast("string").alias("value")).distinct()
     .write.mode("error").text(path))


def read_failed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a failed-company list written as text (missing means empty)."""
    if not exists(spark, path):
        return spark.createDataFrame([], "line STRING")
    return spark.read.text(path).withColumnRenamed("value", "line")
