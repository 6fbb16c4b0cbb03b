"""What calls say: how their wording changes, and a search over statements."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgraph.functions.scalars import words
from callgraph.operators.dedup import asc, desc, number_within
from callgraph.sources.workspace import saved


def spoken_words(text: str | Column) -> Column:
    """Lower-cased words without the punctuation around them."""
    bare = F.transform(words(F.lower(text)), lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", ""))
    return F.filter(bare, lambda w: w != F.lit(""))


def call_language_change(statement_nodes: DataFrame, given_at: DataFrame, ecc: DataFrame) -> DataFrame:
    """How much each call's wording resembles the same company's previous call:
    the cosine of their word counts.

    Counts are rows of call and word, summed inside tasks first. Two calls meet by
    the words they share, so no vector is ever built.
    """
    texts = statement_nodes.select(F.col("c_transcriptcomponentid").alias("src"), "text")
    counts = (given_at.join(texts, "src").select(F.col("dst").alias("keydevid"), F.explode(spoken_words("text")).alias("word"))
              .groupBy("keydevid", "word").agg(F.count(F.lit(1)).alias("n")))
    counts = saved(counts, "call-words")
    sizes = counts.groupBy("keydevid").agg(F.sum(F.col("n") * F.col("n")).alias("square"))
    before = Window.partitionBy("companyid").orderBy("datetime_utc", "keydevid")
    pairs = (ecc.filter(F.col("datetime_utc").isNotNull()).join(sizes, "keydevid")
             .select("companyid", "keydevid", "square", F.lag("keydevid").over(before).alias("previous_keydevid"),
                     F.lag("square").over(before).alias("previous_square"))
             .filter(F.col("previous_keydevid").isNotNull()))
    earlier = counts.select(F.col("keydevid").alias("previous_keydevid"), "word", F.col("n").alias("m"))
    common = (counts.join(pairs.select("keydevid", "previous_keydevid"), "keydevid")
              .join(earlier, ["previous_keydevid", "word"]).groupBy("keydevid")
              .agg(F.sum(F.col("n") * F.col("m")).alias("common")))
    cosine = F.coalesce("common", F.lit(0)) / (F.sqrt("square") * F.sqrt("previous_square"))
    return pairs.join(common, "keydevid", "left").select(
        "companyid", "keydevid", "previous_keydevid", F.least(F.lit(1.0), cosine).alias("similarity"))


SEARCHES = ("supply chain", "currency headwinds", "share buyback", "inventory", "pricing pressure")


def word_index(statement_nodes: DataFrame) -> DataFrame:
    """Write an index of all statements: a row per word and statement with the
    word's occurrences ``f`` and the statement's ``length``; ``opens`` marks one row of
    each statement. It is sorted by word, so a search reads only the parts that may
    hold its words. Words are counted statement by statement, in little memory."""
    def count(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            length = pc.list_value_length(batch["words"]).to_numpy()
            found = pa.table({"row": np.repeat(np.arange(len(length)), length), "word": batch["words"].flatten()})
            found = found.group_by(["row", "word"]).aggregate([([], "count_all")]).sort_by("row")
            row = found["row"].to_numpy()
            yield from pa.table({
                "word": found["word"], "c_transcriptcomponentid": batch["c_transcriptcomponentid"].take(pa.array(row)),
                "length": length[row], "f": found["count_all"], "opens": np.diff(row, prepend=-1) > 0}).to_batches()
    held = (statement_nodes.select("c_transcriptcomponentid", spoken_words("text").alias("words"))
            .mapInArrow(count, "word string, c_transcriptcomponentid long, length int, f long, opens boolean"))
    return saved(saved(held, "words").repartitionByRange("word", "c_transcriptcomponentid").sortWithinPartitions("word"),
                 "word-index")


def statement_search(index: DataFrame, searches: Sequence[str] = SEARCHES, best: int = 20) -> DataFrame:
    """The ``best`` matching statements of each search by the BM25 score (k1 = 1.2,
    b = 0.75), ties to the lower id."""
    spark = index.sparkSession
    # Every statement with words is counted once: at the row that opens it.
    documents, mean = index.filter("opens").agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = (spark.createDataFrame([(s,) for s in searches], "search string")
             .select("search", F.explode(F.array_distinct(spoken_words("search"))).alias("word")))
    wanted = sorted({r["word"] for r in asked.select("word").collect()})
    found = index.filter(F.col("word").isin(wanted))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    scores = (found.join(F.broadcast(spread), "word").join(F.broadcast(asked), "word")
              .groupBy("search", "c_transcriptcomponentid").agg(F.round(F.sum(weight), 6).alias("score")))
    ranked = number_within(scores, ["search"], [desc("score"), asc("c_transcriptcomponentid")], "rank")
    return ranked.filter(F.col("rank") <= best).select(
        "search", F.col("rank").cast("int").alias("rank"), "c_transcriptcomponentid", "score")
