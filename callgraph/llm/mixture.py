"""Mixing sources to target weights with a cap on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table
from callgraph.operators.numbering import with_position
from callgraph.sources.workspace import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Pieces into which each source is dealt, so that no task holds a whole source.
PIECES = 4096


def fill_to_caps(sources: DataFrame, total: float) -> DataFrame:
    """Share ``total`` among ``sources`` (``weight``, ``cap``) by weight, none
    above its cap: adds ``target``.

    Sources that a common level per unit of weight would lift above their cap
    are held at it, and the level rises by what they leave over, until no
    further source reaches its cap. Only two sums reach the driver each time.
    With a total above all caps, every source stops at its cap.
    """
    level, before = 0.0, -1.0
    while level > before:
        held = F.col("cap") <= F.col("weight") * level
        caps, weights = sources.agg(F.sum(F.when(held, F.col("cap")).otherwise(0.0)),
                                    F.sum(F.when(held, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (total - (caps or 0)) / weights) if weights else level
    share = F.col("weight") * level
    return sources.withColumn("target", F.least(F.col("cap"), share) if level else F.lit(0.0))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.5, epochs: float = 2.0, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How much of each document a training mix takes.

    ``weight`` is a source's weight, computed from its ``position`` among the
    sources by code point (null last, counted from 0). The mix has ``share``
    times the words of ``docs``; no source is taken more than ``epochs`` times.

    A source is taken whole as often as its target allows. The fraction that
    remains is a seeded sample: its documents are put in the order of a hash and
    taken until the target is met, the last one only in part. So each source
    meets its target to the word, and a rerun takes the same words.

    Returns one row per row of ``docs``: id, ``size`` (words; 0 for null),
    ``source_size``, ``target`` (both of its source), ``taken`` (words, repeats
    counted) and the source.
    """
    sized = docs.select(
        F.col(id_column), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column), F.lit(seed)).alias("draw"))
    sized = saved(sized.withColumn("piece", F.pmod("draw", F.lit(PIECES))), "sizes")
    pieces = sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    totals = with_position(pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")),
                           [F.col("source").asc_nulls_last()])
    totals = saved(totals.withColumn("weight", weight.cast("double"))
                   .withColumn("cap", epochs * F.col("source_size")), "sources")
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_to_caps(totals, share * total).select(
        F.col("source").alias("of"), "source_size", "target")

    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("before", F.coalesce(F.sum("piece_size").over(before), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select("of", F.col("piece").alias("in_piece"), "before", "source_size", "target"))
    inside = (Window.partitionBy("source", "piece").orderBy("draw", id_column, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("in_piece"))))
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    part = wanted - whole * F.col("source_size") - F.col("before") - F.col("inside")
    return placed.select(
        id_column, "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", part))).cast("long").alias("taken"),
        "source")


def alternating_weight() -> Column:
    """Weights 5, 2, 1 for the sources in turn."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("position") % 3 + 1).cast("int"))


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over all documents: 150 in 100 of their words, no source above two rounds."""
    return mix_sources(read_table(spark, folder, "documents"), alternating_weight())


def mixed_documents(docs: DataFrame, weight: Column, text_column: str = "text",
                    id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its
    ``repetition`` (from 1). A document taken in part ends after the last word
    taken. Rows that repeat an id are each taken as often as the most taken one.
    A column ``repetition`` of ``docs`` is replaced."""
    mix = (mix_sources(docs, weight, id_column=id_column, text_column=text_column, **options)
           .where("taken > 0").groupBy(F.col(id_column).alias("__id"))
           .agg(F.max("size").alias("__size"), F.max("taken").alias("__taken")))
    copies = (docs.join(mix, F.col(id_column).eqNullSafe(F.col("__id")))
              .withColumn("__turn", F.explode(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size"))))))
    left = F.col("__taken") - (F.col("__turn") - 1) * F.col("__size")
    words = F.regexp_extract_all(text_column, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return copies.select(*[F.when(left < F.col("__size"), cut).otherwise(F.col(c)).alias(c) if c == text_column
                           else docs[c] for c in docs.columns if c != "repetition"],
                         F.col("__turn").cast("int").alias("repetition"))
