"""The corpus pipeline as a whole, on a small folder of made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n))


def corpus(rng):
    """Copies 1-3, a benchmark item in 4, a menu on all pages of one site, odd rows, and clean pages."""
    item, page = prose(rng, 30), prose(rng, 80)
    rows = [(1, page), (2, page), (3, page + " more"), (4, prose(rng, 20) + "\n" + item + "\n" + prose(rng, 20)),
            (5, None), (6, ""), (7, " \n"), (8, "two words"), (8, "two words"), (None, prose(rng, 40))]
    rows += [(100 + i, f"Home | About\n{prose(rng, 50)}") for i in range(40)]
    return item, [(i, t, "en", None if i == 8 else "site", None if t is None else len(t)) for i, t in rows]


@pytest.fixture
def folder(spark, tmp_path):
    item, rows = corpus(random.Random(1))
    docs = spark.createDataFrame(rows, DOCS)
    for clash in ("id", "node", "key", "line", "component", "taken", "position", "score"):
        docs = docs.withColumn(clash, F.lit("own"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = docs.count()
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        gone.append({r.doc_id for r in docs.select("doc_id").collect()} - ids)
        docs = corpus_pipeline.saved(left, "test")
    assert gone == [set(), set(), {2, 3}, {4}]
    assert docs.count() == everything - 3
    assert docs.where("text like '%Home | About%'").count() == 0
    assert docs.where("n_chars <> length(text)").count() == 0
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.where("n_chars <> length(text)").count() == 0 and mixed.count() > 0


def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
