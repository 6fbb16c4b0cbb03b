"""Structured Streaming versions of the loads, for records that arrive over time.

Sources are folders (or glob patterns) of Parquet files that grow by new
files. Every query keeps its progress and state in a checkpoint folder, and
every sink write is keyed by the micro-batch id and overwrites that batch's
output, so a replayed batch after a restart writes the same files again:
nothing is lost and nothing is counted twice. Results never depend on arrival
order or on how the input is split into batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.operators.dedup import desc, keep_first
from callgraph.operators.numbering import assign_surrogate_ids
from callgraph.plans import graph as G
from callgraph.plans import masters as M
from callgraph.plans import transcripts as X
from callgraph.plans.build import Build
from callgraph.plans.masters import CUTOFF, ECC_COLUMNS
from callgraph.sources.tables import SOURCE_SCHEMAS, Sources
from callgraph.sources.workspace import child_names, exists


def table_glob(source_dir: str, name: str) -> str:
    """A pattern matching the single file ``<source_dir>/<name>.parquet``, so a
    file stream can watch it like a landing folder."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table's files with its declared columns."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(df: DataFrame, out_dir: str, mode: str, handler) -> None:
    """Run ``df`` until all available input is processed, one call of
    ``handler(batch, batch_id)`` per micro-batch."""
    query = (df.writeStream.outputMode(mode)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder. A batch replayed
    after a restart replaces only the output this query wrote for the same
    batch id, which keeps the sink exactly-once."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df if upto is None else df.filter(F.col("batch_id") <= upto)


def _latest_version(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    """The output of the last batch written under ``path`` (at most ``upto``),
    also when it has no rows."""
    batches = [int(name.partition("=")[2]) for name in child_names(spark, path) if name.startswith("batch_id=")]
    done = [b for b in batches if (upto is None or b <= upto) and exists(spark, f"{path}/batch_id={b}/_SUCCESS")]
    return spark.read.parquet(f"{path}/batch_id={max(done)}").drop("batch_id") if done else None


# Distinct calls per calendar quarter.
def stream_call_counts(spark: SparkSession, detail_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct calls per calendar year and quarter of the call date, from
    on-or-after-cutoff records with a call id. The de-duplication state keeps
    every (quarter, call) seen, with no watermark, so late rows still count."""
    rows = read_stream(spark, detail_path, "transcript_detail", max_files_per_trigger)
    calls = (rows.filter((F.col("mostimportantdateutc") >= F.lit(CUTOFF))
                         & F.col("keydevid").isNotNull())
             .select(F.year("mostimportantdateutc").alias("year"),
                     F.quarter("mostimportantdateutc").alias("quarter"), "keydevid")
             .dropDuplicates(["year", "quarter", "keydevid"]))
    counts = calls.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("calls"))
    _run(counts, out_dir, "complete",
         lambda batch, bid: _write_batch(batch, f"{out_dir}/snapshots", bid))
    final = _latest_version(spark, f"{out_dir}/snapshots")
    if final is None:
        return spark.createDataFrame([], "year INT, quarter INT, calls BIGINT")
    return final.select(F.col("year").cast("int"), F.col("quarter").cast("int"),
                        F.col("calls").cast("bigint"))


# Latest revision of each statement position.
def _position_winner():
    """Struct whose minimum is the winning candidate of a position: latest
    transcript first, then lowest component id, name and type (nulls last)."""
    def nulls_last(c):
        return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(
        F.bitwise_not("transcriptid").alias("newest"),
        *nulls_last("c_transcriptcomponentid"), *nulls_last("transcriptpersonname"),
        *nulls_last("speakertypename"),
        F.col("transcriptid"), F.col("c_transcriptpersonid"))


def stream_latest_components(spark: SparkSession, source_dir: str, component_path: str,
                             out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest revision of each (company, call, position) while
    statements arrive; the other tables are static.

    Spark's state store holds one winner per position; each micro-batch
    emits the positions whose winner changed, and the result is the last
    emitted winner per position. State and changes hold ids and names only; the
    texts are read from the arrived files at the end, which must still be there.
    """
    src = Sources(spark, source_dir)
    build = Build(src)
    scope = X.transcript_scope(src, build.company).persist(StorageLevel.DISK_ONLY)
    persons = src.transcript_person.select(
        F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
        "transcriptpersonname", "speakertypename").persist(StorageLevel.DISK_ONLY)
    comps = read_stream(spark, component_path, "transcript_component", max_files_per_trigger).select(
        "transcriptid", F.col("componentorder").alias("c_componentorder"),
        F.col("transcriptcomponentid").alias("c_transcriptcomponentid"),
        F.col("transcriptpersonid").alias("c_transcriptpersonid"))
    candidates = comps.join(scope, "transcriptid").join(persons, "c_transcriptcomponentid")
    winners = candidates.groupBy("companyid", "keydevid", "c_componentorder").agg(
        F.min(_position_winner()).alias("w"))
    _run(winners, out_dir, "update",
         lambda batch, bid: _write_batch(batch, f"{out_dir}/changes", bid))
    scope.unpersist()
    persons.unpersist()
    changes = _read_batches(spark, f"{out_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], X.STATEMENT_SCHEMA)
    last = keep_first(changes, ["companyid", "keydevid", "c_componentorder"], [desc("batch_id")])
    texts = (spark.read.schema(SOURCE_SCHEMAS["transcript_component"]).parquet(component_path)
             .select(F.col("transcriptcomponentid").alias("id"), "componenttext").dropDuplicates(["id"]))
    last = last.join(texts, F.col("w.c_transcriptcomponentid") == F.col("id"))
    return last.select("companyid", "keydevid", F.col("w.transcriptid").alias("transcriptid"),
                       "c_componentorder",
                       F.col("w.c_transcriptcomponentid").alias("c_transcriptcomponentid"),
                       F.col("w.c_transcriptpersonid").alias("c_transcriptpersonid"),
                       F.col("w.transcriptpersonname").alias("transcriptpersonname"),
                       F.col("w.speakertypename").alias("speakertypename"),
                       "componenttext")


# Speaker nodes upserted per micro-batch.
def stream_participant_upsert(spark: SparkSession, source_dir: str, person_path: str,
                              out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert speaker nodes as person records arrive; the other tables are static.

    Each batch appends its rows to the person records seen so far, finds the
    companies whose statements those rows touch, recomputes those companies'
    speakers (winners are fixed by company and staging order, not by
    arrival) and writes only theirs. The node set takes each company's latest
    speakers, merged into the stored nodes.
    """
    static = Sources(spark, source_dir)
    company = Build(static).company
    scope = X.transcript_scope(static, company).persist(StorageLevel.DISK_ONLY)
    comp_ids = static.transcript_component.select("transcriptcomponentid", "transcriptid")
    stored = static.stored_participant

    def handle(batch: DataFrame, bid: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        _write_batch(batch, f"{out_dir}/persons", bid)
        seen = _read_batches(spark, f"{out_dir}/persons", bid).drop("batch_id")
        touched = (batch.select("transcriptcomponentid").distinct()
                   .join(comp_ids, "transcriptcomponentid")
                   .join(scope, "transcriptid").select("companyid").distinct())
        src = Sources(spark, source_dir)
        src.replace("transcript_person", seen)
        fresh = Build(src, company_ids=touched, company=company)
        # A company that has no speaker left gets one row without a speaker.
        _write_batch(touched.join(fresh.unique_participants, "companyid", "left"), f"{out_dir}/speakers", bid)
        fresh.release()
        batch.unpersist()

    _run(read_stream(spark, person_path, "transcript_person", max_files_per_trigger),
         out_dir, "append", handle)
    scope.unpersist()
    speakers = _read_batches(spark, f"{out_dir}/speakers")
    if speakers is None:
        return stored
    latest = speakers.groupBy("companyid").agg(F.max("batch_id").alias("batch_id"))
    current = speakers.join(latest, ["companyid", "batch_id"], "left_semi").drop("batch_id")
    return G.participant_upsert(stored, G.participant_nodes(current.filter("c_transcriptpersonid IS NOT NULL")))


# Call master maintained per micro-batch.
def _latest_record():
    """Struct whose minimum is the record a company's call takes its values from:
    latest transcript first, then headline, date and time (nulls last)."""
    order = [F.struct(F.col(c).isNull(), F.col(c)).alias(f"{c}_order")
             for c in ("headline", "mostimportantdateutc", "mostimportanttimeutc")]
    newest = F.struct(F.col("transcriptid").isNull(), F.bitwise_not("transcriptid")).alias("newest")
    return F.struct(newest, *order, "transcriptid", "headline", "mostimportantdateutc", "mostimportanttimeutc")


def stream_ecc_append(spark: SparkSession, source_dir: str, detail_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the call master as transcript records arrive; the company
    master and other tables are static.

    Spark's state store holds the latest record of each company's call. A batch
    writes the records that it changed and ids for calls that are new, and no
    table is written again. New calls get ids after the largest one ever given,
    and a call keeps its id for good, also if it leaves and comes back.
    """
    src = Sources(spark, source_dir)
    company = Build(src).company
    records = (read_stream(spark, detail_path, "transcript_detail", max_files_per_trigger)
               .filter((F.col("mostimportantdateutc") >= F.lit(CUTOFF)) & F.col("keydevid").isNotNull())
               .join(company.select("companyid"), "companyid", "left_semi"))
    latest = records.groupBy("companyid", "keydevid").agg(F.min(_latest_record()).alias("r"))

    def handle(batch: DataFrame, bid: int) -> None:
        _write_batch(batch.select("companyid", "keydevid", "r.transcriptid", "r.headline",
                                  "r.mostimportantdateutc", "r.mostimportanttimeutc"), f"{out_dir}/changes", bid)
        calls = (spark.read.parquet(f"{out_dir}/changes/batch_id={bid}")
                 .filter("headline IS NOT NULL").select("keydevid").distinct())
        given, top = _read_batches(spark, f"{out_dir}/ids", bid - 1), 0
        if given is not None:
            calls = calls.join(given, "keydevid", "left_anti")
            top = given.agg(F.max("id")).first()[0] or 0
        _write_batch(assign_surrogate_ids(calls, "keydevid", after=int(top)), f"{out_dir}/ids", bid)

    _run(latest, out_dir, "update", handle)
    changes = _read_batches(spark, f"{out_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], M.ECC_SCHEMA)
    src.replace("transcript_detail", keep_first(changes, ["companyid", "keydevid"], [desc("batch_id")]))
    valid = M.distinct_calls(src).filter(F.col("title").isNotNull())
    ids = _read_batches(spark, f"{out_dir}/ids").select("keydevid", "id")
    return keep_first(valid, ["keydevid"], [F.col("companyid").asc()]).join(ids, "keydevid").select(*ECC_COLUMNS)


# Equivalent SQL over the source tables, for the tests: the stream's final state.
STREAM_CALL_COUNTS_SQL = """
SELECT CAST(year(mostimportantdateutc) AS INTEGER) AS year,
       CAST(quarter(mostimportantdateutc) AS INTEGER) AS quarter,
       count(DISTINCT keydevid) AS calls
FROM transcript_detail
WHERE mostimportantdateutc >= DATE '2014-01-01' AND keydevid IS NOT NULL
GROUP BY 1, 2
"""
STREAM_LATEST_COMPONENTS_SQL = "SELECT * FROM latest_components"
STREAM_PARTICIPANT_UPSERT_SQL = G.PARTICIPANT_UPSERT_SQL
STREAM_ECC_APPEND_SQL = M.ECC_MASTER_SQL
