"""The corpus pipeline: from raw documents to a training mix.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder of the
tables) and returns the documents it keeps, with the columns of ``documents``;
the last one returns the mix, in which a document may occur twice. ``run``
writes each stage's result as Parquet in the shared checkpoint folder and hands
it to the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm import decontamination, line_dedup, mixture, near_duplicates, quality
from callgraph.llm.tables import read_table
from callgraph.sources.workspace import saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality network rejects; none without labels of both kinds."""
    network = quality.fit_on_labels(docs, read_table(spark, folder, "labels").where(~quality.held_out()))
    return quality.with_quality(docs, network, score_column="quality_score").where(
        "quality_score >= 0.3").drop("quality_score")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that many documents of one source repeat."""
    cleaned = line_dedup.drop_boilerplate_lines(docs)
    return (cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars"))).drop("dropped_lines"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item or an edited copy of one."""
    found = decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    mixed = mixture.mixed_documents(docs, mixture.alternating_weight())
    return mixed.withColumn("n_chars", F.least("n_chars", F.length("text").cast("long")))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline")
    return docs
