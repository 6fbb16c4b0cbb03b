"""A manifest of a dataset: one hash that stands for every row, and proofs.

Each row is a leaf: the SHA-256 of its values. The leaves of a part (say, a
language) stand in the order of their ids; every ``WIDTH`` neighbours are hashed
into a parent until one hash is left, the part's root. The roots of the parts
form one more tree, whose root stands for the dataset. A row's proof holds the
siblings on its way up. Whoever has the row, the proof and the root can tell
whether the row is unchanged, without the rest of the dataset.

A tree is cut into aligned blocks of ``SPAN`` nodes. A block keeps each level as
one string of concatenated hexadecimal hashes, so parents are hashes of
fixed-width substrings and siblings the substrings beside a node. The blocks'
tops are the nodes of the next round; 256 nodes become one each time. No block
is larger than that, whatever share of the rows a part has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgraph.sources.workspace import saved

WIDTH, LEVELS = 2, 8
SPAN = WIDTH ** LEVELS
#: Characters of one hash in hexadecimal.
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its
    text; a null as a hyphen. So no two rows of other values look the same."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def check_received(docs: DataFrame, received: dict[str, str], id_column: str = "doc_id", part_column: str = "lang",
                   fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check values that came back from elsewhere
    against it. ``received`` names, for some of ``fields``, the columns of
    ``docs`` with the values as received; the other fields count as received
    unchanged.

    Returns one row per row of ``docs``: id, ``leaf``, ``subroot`` (of its part),
    ``root``, ``proof_sha256`` (hash of all siblings on the way up),
    ``folded_root`` (where the received values lead with the proof) and
    ``verified`` (whether that is the root). Nulls are values of their own, in
    ids and parts too, and come first. Rows that repeat an id stand in the order
    of their hashes. An empty table gives no rows.
    """
    rows = proofs(docs, id_column, part_column, fields,
                  leaf_hash([received.get(name, name) for name in fields]))
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    folded = F.aggregate("path", F.col("received_leaf"),
                         lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
    return (rows.withColumn("folded_root", folded)
            .select(id_column, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def proofs(docs: DataFrame, id_column: str = "doc_id", part_column: str = "lang", fields: tuple[str, ...] = FIELDS,
           received_leaf: Column | None = None) -> DataFrame:
    """The manifest with a proof for each row: id, ``leaf``, ``received_leaf``
    (by default the same), ``subroot``, ``root`` and ``path``, the siblings
    ``before`` and ``after`` the node in its run at each level."""
    leaf = leaf_hash(list(fields))
    part = F.col(part_column).cast("string")
    leaves = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), part), F.lit("-")).alias("tree"),
        F.col(id_column).alias("id"), leaf.alias("hash"),
        (leaf if received_leaf is None else received_leaf).alias("received_leaf")), "leaves")
    rounds = _grow(_placed(leaves, F.struct("id", "received_leaf")))
    parts = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("hash"))
    parts_rounds = _grow(_placed(parts, F.struct("id")))
    whole = parts_rounds[-1].select("tree", "block", F.array().cast(_PATH).alias("path"), F.col("top").alias("roots"))
    above = _descend(parts_rounds, whole).select(
        F.col("item.id").alias("tree"), F.lit(0).cast("long").alias("block"), "path",
        F.struct(F.col("hash").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    return _descend(rounds, above).select(
        F.col("item.id").alias(id_column), F.col("hash").alias("leaf"), "item.received_leaf", "roots.subroot",
        "roots.root", "path")


_PATH = "array<struct<before: string, after: string>>"


def _placed(leaves: DataFrame, item: Column) -> DataFrame:
    """Number the leaves of each tree (``place``, from 0) by id and add the
    tree's ``size``. Rows are sorted in ranges; what joins them to their numbers
    is one row for each range and tree, so a large tree is spread over ranges."""
    order = ["tree", "id", "hash"]
    ranged = (leaves.select(*order, item.alias("item")).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()))
    ranged = saved(ranged.withColumn("range", F.shiftright("at", 33)), "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "range", F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranged.join(shifts, ["tree", "range"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "hash", "item"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each round, from the leaves to one block a tree."""
    rounds = []
    while True:
        rounds.append(saved(_blocks(nodes), "manifest"))
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / SPAN).alias("size"),
                                  F.col("top").alias("hash"), F.lit(None).cast("int").alias("item"))
        if nodes.where("size > 1").isEmpty():
            return rounds


def _blocks(nodes: DataFrame) -> DataFrame:
    """Cut each tree into blocks: ``tree``, ``block``, ``size`` (of the tree),
    ``items``, the levels ``level0`` to ``level8`` and the ``top``.

    A tree of several blocks rises by all levels in each of them, also where a
    block is down to one node; a tree of one block stops there, and the levels
    above are null. Levels are bytes, of which any part is read in one step.
    """
    member = F.struct("place", "hash", "item")
    rows = (nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("block"))
            .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(member)).alias("nodes"))
            .select("tree", "block", "size", F.col("nodes.item").alias("items"),
                    F.array_join("nodes.hash", "").cast("binary").alias("level0")))
    for level in range(LEVELS):
        own = F.col(f"level{level}")
        rises = (F.col("size") > SPAN) | (F.octet_length(own) > HEX)
        rows = rows.withColumn(f"level{level + 1}", F.when(rises, _parents(own)))
    return rows.withColumn("top", F.coalesce(*[f"level{n}" for n in range(LEVELS, -1, -1)]).cast("string"))


def _parents(level: Column) -> Column:
    run = WIDTH * HEX
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)),
                        "").cast("binary")


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give every leaf its path, from the top round down. ``above`` holds for
    each tree the path that goes on from its root, and its ``roots``."""
    def siblings(place: Column, level: int) -> Column:
        here = F.floor(place / WIDTH ** level).cast("int")
        inside, text = here % WIDTH, F.col(f"level{level}")
        before = F.substring(text, (here - inside) * HEX + 1, inside * HEX)
        after = F.substring(text, (here + 1) * HEX + 1, (WIDTH - 1 - inside) * HEX)
        return F.when(F.col(f"level{level + 1}").isNotNull(), F.struct(
            before.cast("string").alias("before"), after.cast("string").alias("after")))

    def member(place: Column) -> Column:
        own = F.filter(F.array(*[siblings(place, level) for level in range(LEVELS)]), lambda run: run.isNotNull())
        return F.struct((F.col("block") * SPAN + place).alias("place"), F.get("items", place).alias("item"),
                        F.substring("level0", place * HEX + 1, F.lit(HEX)).cast("string").alias("hash"),
                        F.concat(own, F.col("path")).alias("path"))

    for blocks in reversed(rounds):
        places = F.sequence(F.lit(0), F.size("items") - 1)
        nodes = (blocks.join(above, ["tree", "block"])
                 .select("tree", "roots", F.explode(F.transform(places, member)).alias("node"))
                 .select("tree", "roots", "node.*"))
        above = nodes.select("tree", F.col("place").alias("block"), "path", "roots")
    return nodes
