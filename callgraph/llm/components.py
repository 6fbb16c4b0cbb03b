"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgraph.sources.workspace import saved

#: A key's rows are split into shards of about one in this many of all rows.
SHARDS = 1000
LEAST = 100


def shards_of_large_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that hold many of the ``rows``, at most ``SHARDS`` of them, and into
    how many shards each is split: ``key``, ``shards``."""
    most = max(rows.count() / SHARDS, LEAST)
    return saved(rows.groupBy(key).count().where(F.col("count") > most)
                 .select(key, F.ceil(F.col("count") / most).cast("int").alias("shards")), "large-keys")


def join_unevenly(rows: DataFrame, table: DataFrame, key: str, large: DataFrame | None = None) -> DataFrame:
    """Join on ``key`` when a few keys may hold many of the
    ``rows``: these are dealt to shards, each of which gets a copy of the table's row."""
    large = F.broadcast(shards_of_large_keys(rows, key) if large is None else large)
    number = F.coalesce("shards", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("shard", F.pmod(F.xxhash64(*rows.columns), number).cast("int"))
    copied = table.join(large, key, "left").withColumn("shard", F.explode(F.sequence(F.lit(0), number - 1)))
    return dealt.drop("shards").join(copied.drop("shards"), [key, "shard"]).drop("shard")


def components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (``a``, ``b``) with the smallest id it can
    reach: returns ``node``, ``component``.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, which halves the length of chains. Minima are
    pre-aggregated inside each task, so a hub's links never meet in one place.
    Rounds go on until no label changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (join_unevenly(both, labels.withColumnRenamed("node", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")))
        step = saved(labels.join(near, F.col("node") == F.col("a"))
                     .select("node", F.col("component").alias("old"),
                             F.least("component", "near").alias("component")), "steps")
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        step = saved(join_unevenly(step, ahead, "component")
                     .select("node", "old", F.least("component", "ahead").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
