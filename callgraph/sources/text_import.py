"""Import of call records from files that hold only text."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.functions.scalars import coerce_id, with_default_columns
from callgraph.sources.tables import SOURCE_SCHEMAS, SchemaMismatch
from callgraph.sources.workspace import saved

#: What a column holds where the files of a delivery lack it.
DEFAULTS = {"companyname": "Unknown company"}
#: Ids that a call can't do without, in the order in which they are checked.
REQUIRED_IDS = ("keydevid", "companyid")


def import_calls(spark: SparkSession, deliveries: Sequence[str], target: str) -> DataFrame:
    """Read calls from ``deliveries``, folders of Parquet files with text columns, and
    give them their types. No row is lost: those without a valid call or
    company id are set aside with the ``reason``, the column at fault.

    An id may be written with decimals (``12.0``); what isn't a whole number is
    null. A delivery without the column ``companyid`` is an error. The files are read
    once. Accepted rows go to ``target``/accepted, rejected ones with their original
    texts to ``target``/rejected. Returns all rows, typed, with their reason.
    """
    columns, parts = SOURCE_SCHEMAS["transcript_detail"], []
    for folder in deliveries:
        texts = spark.read.parquet(folder)
        if "companyid" not in texts.columns:
            raise SchemaMismatch(f"{folder}: missing column companyid")
        parts.append(with_default_columns(texts, DEFAULTS).select(*columns.names))
    texts = functools.reduce(DataFrame.unionByName, parts)
    typed = texts.select(F.struct("*").alias("original"), *[
        (coerce_id(c.name) if c.name in REQUIRED_IDS else F.col(c.name).try_cast(c.dataType)).alias(c.name) for c in columns])
    reason = F.coalesce(*[F.when(F.col(name).isNull(), name) for name in REQUIRED_IDS])
    rows = saved(typed.withColumn("reason", reason), "call-import")
    rows.filter("reason IS NULL").select(*columns.names).write.mode("error").parquet(f"{target}/accepted")
    rows.filter("reason IS NOT NULL").select("original.*", "reason").write.mode("error").parquet(f"{target}/rejected")
    return rows.drop("original")
