"""Near-duplicate documents: an exact n-gram Jaccard join and its groups.

Two documents link when their sets of five-word shingles overlap by at least
80 in 100. The join works in four steps, none of which lists all pairs of a
group or brings one group into one task:

1. Every whole text becomes a set of shingle hashes. Kept of it are its size,
   a fingerprint, a 1,024-bit bitmap and one key for each of the pairs of
   minimum hashes. Equal sets collapse into one node at once.
2. Nodes that share a key form a tile. At the threshold two sets share no key
   with a probability below 10**-12, less than that of a hash collision.
3. In each tile, nodes outside the largest known group are compared with one
   member of that group. A group of n near copies thus costs n comparisons a
   round. Rounds go on while at least a tenth of the comparisons link.
4. Nodes whose tiles still hold several groups meet again in tiles of those that
   share one of their rarest shingles. Sets that reach the threshold always share
   one of their rarest fifth, while a passage that many texts quote is rare in
   none of them. These tiles have at most ``TILE`` nodes a side. Inside one, each
   node is held against the band of nodes whose set size allows a link.

Comparisons bound the overlap by the bitmaps: sets that differ in d bits differ
in at least d shingles. Only pairs that pass fetch their texts for the exact
intersection of the sorted hash arrays.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.components import components, join_unevenly, shards_of_large_keys
from callgraph.llm.tables import read_table
from callgraph.llm.words import mix, shingle_sets, text_blocks
from callgraph.sources.workspace import saved

MISS = 1e-12
BITMAP_BITS = 1024
COMMON = 1 << 17
TILE = 1000


def _minimum_hashes(row: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the seeded orders."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for i in range(0, len(row), 4096):
        part = (row[None, i:i + 4096] ^ seeds[:, None]) * (seeds[:, None] | np.uint64(1))
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _sketcher(words: int, keys: int):
    seeds = mix(np.arange(1, 2 * keys + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, fingerprints, bitmaps, tiles = [], [], [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                for row in shingle_sets(data, offsets, words):
                    sizes.append(len(row))
                    fingerprints.append((np.sum(row), np.bitwise_xor.reduce(mix(row))))
                    bits = np.bincount((row >> np.uint64(20)).astype(np.int64) % BITMAP_BITS,
                                       minlength=BITMAP_BITS) & 1
                    bitmaps.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                    if len(row):
                        least = _minimum_hashes(row, seeds).reshape(keys, 2)
                        tiles.append(mix(least[:, 0] * np.uint64(3) + least[:, 1] + seeds[:keys]).view(np.int64))
                    else:
                        tiles.append(np.zeros(0, np.int64))
            prints = np.array(fingerprints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 _lists(bitmaps), _lists(tiles)],
                ["id", "n_shingles", "print_a", "print_b", "bitmap", "keys"])

    return sketch


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *rows]))


def _overlap_filter(words: int, percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(row for _, data, offsets in text_blocks(batch.column(c))
                     for row in shingle_sets(data, offsets, words)) for c in (2, 3)]
            keep = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return linked


def _linked_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, saved) whose sets reach the threshold. Texts are
    fetched only where sizes and bitmaps allow that. A node that many others are
    compared with is copied to several tasks."""
    large = {side: shards_of_large_keys(pairs, side) for side in ("a", "b")}
    compared = pairs
    for side in ("a", "b"):
        node = nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                            F.col("bitmap").alias(f"bits_{side}"))
        compared = join_unevenly(compared, node, side, large[side])
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    sizes = F.col("n_a") + F.col("n_b")
    possible = (compared.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                .where((100 + percent) * (sizes - differing) >= 2 * percent * sizes).select("a", "b"))
    for side in ("b", "a"):
        text = texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
        possible = join_unevenly(possible, text, side, large[side])
    return (possible.select("a", "b", "text_a", "text_b")
            .mapInArrow(_overlap_filter(words, percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its shingle
    set) and ``component_id``, the smallest id reachable over links.

    A text without words (or null) has no shingles and links with nothing; a
    text of fewer than ``words`` words is one shingle. Rows that repeat an id
    are one document with several texts: they share a component. A row without
    an id keeps a null component. An empty table gives an empty result. Other
    columns of ``docs`` play no part.
    """
    keys = math.ceil(math.log(MISS) / math.log1p(-(percent / 100) ** 2))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = saved(docs.mapInArrow(_sketcher(words, keys), "id long, n_shingles long, print_a long, "
                                 "print_b long, bitmap array<long>, keys array<long>"), "shingle-sets")
    filled = sets.where("n_shingles > 0 and id is not null")
    equal = ["print_a", "print_b", "n_shingles"]
    classes = saved(filled.groupBy(*equal).agg(F.min("id").alias("node"), F.first("bitmap").alias("bitmap"),
                                               F.first("keys").alias("keys")), "classes")
    members = saved(filled.select("id", *equal).join(classes.select("node", *equal), equal).select("id", "node"),
                    "members")
    keyed = classes.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("key"))
    tiles = saved(keyed.join(shared, "key"), "tiles")
    involved = tiles.select("node").distinct()
    nodes = saved(classes.join(involved, "node", "left_semi").select("node", "n_shingles", "bitmap"), "nodes")
    texts = saved(docs.withColumnRenamed("id", "node").join(involved, "node", "left_semi"), "texts")

    links = _links_of_repeated_ids(members)
    labels, tested = None, None
    for turn in itertools.count():
        placed = _with_component(tiles, labels)
        pairs = saved(_star_pairs(placed, tested, turn), "pairs")
        found = saved(_linked_pairs(pairs, nodes, texts, words, percent), "found")
        n_pairs, n_found = pairs.count(), found.count()
        tested = tested.union(pairs) if tested else pairs
        if n_found:
            links = links.union(found)
            labels = components(links)
        if 10 * n_found <= n_pairs:
            break
    placed = _with_component(tiles, labels)
    unsettled = placed.join(_largest_groups(placed, 0), "key", "left_semi").select("node").distinct()
    rare = saved(_rarest_shingles(texts.join(unsettled, "node"), words, percent), "rare-shingles")
    rest = saved(_possible_pairs(_with_component(rare, labels), nodes, percent)
                 .join(tested, ["a", "b"], "left_anti"), "pairs")
    found = _linked_pairs(rest, nodes, texts, words, percent)
    labels = components(saved(links.union(found), "links"))
    groups = (members.join(labels, "node", "left").groupBy("id")
              .agg(F.min(F.coalesce("component", "node")).alias("component")))
    return (sets.join(groups, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def _rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Of each set, the rarest shingles, as many as it may have beyond the overlap
    that a link needs: ``node``, ``n_shingles``, ``key``.

    The order is by frequency, then by hash. Frequencies come from counts inside
    each batch of texts, which find whatever many texts share; about ``COMMON`` of
    the most frequent shingles are enough. They decide only the order, which must
    be the same for all sets but may be any: no link depends on them.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, data, offsets in text_blocks(batch.column(0))
                    for row in shingle_sets(data, offsets, words)]
            shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *rows]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])],
                                             ["shingle", "n"])

    counted = _most_frequent(saved(texts.select("text").mapInArrow(repeated, "shingle long, n long")
                                   .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts"))
    common = np.array([r["shingle"] for r in counted], np.int64).view(np.uint64)
    often = np.array([r["n"] for r in counted], np.int64)[np.argsort(common)]
    common = np.sort(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                for row in shingle_sets(data, offsets, words):
                    sizes.append(len(row))
                    enough = len(row) - -(-percent * len(row) // 100) + 1
                    if len(common):
                        at = np.minimum(np.searchsorted(common, row), len(common) - 1)
                        row = row[np.argsort(np.where(common[at] == row, often[at], 0), kind="stable")]
                    kept.append(row[:enough].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), _lists(kept)],
                                             ["node", "n_shingles", "keys"])

    return (texts.select("node", "text").mapInArrow(rarest, "node long, n_shingles long, keys array<long>")
            .select("node", "n_shingles", F.explode("keys").alias("key")))


def _most_frequent(counts: DataFrame) -> list:
    """About ``COMMON`` of the most frequent shingles. A histogram of the counts
    shows from which count on they fit; of those at that edge a part is drawn by
    hash. So tasks send the driver what it keeps and nothing else."""
    level = F.floor(4 * F.log2("n"))
    room, edge, part = COMMON, 0, 0
    for edge, size in sorted(counts.groupBy(level).count().collect(), reverse=True):
        part = 1000 * room // size
        room -= size
        if room <= 0:
            break
    return counts.where((level > edge) | (level == edge) & (F.pmod(F.xxhash64("shingle"), F.lit(1000)) < part)).collect()


def _links_of_repeated_ids(members: DataFrame) -> DataFrame:
    """An id with several texts belongs to several classes: link their nodes."""
    several = (members.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("high"))
               .where("a < high").select("id", "a"))
    return saved(members.join(several, "id").where("node <> a").select("a", F.col("node").alias("b"))
                 .distinct(), "links")


def _with_component(tiles: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``tiles`` with the component of each node: itself where it has no label."""
    if labels is None:
        return tiles.select("key", "node", "n_shingles", F.col("node").alias("component"))
    return (tiles.join(labels, "node", "left")
            .select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component")))


def _largest_groups(placed: DataFrame, turn: int) -> DataFrame:
    """For each tile of several components, its largest one (then the smallest
    id) and one member of it; the member changes with ``turn``."""
    groups = (placed.groupBy("key", "component")
              .agg(F.count(F.lit(1)).alias("n"), F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("member")))
    return (groups.groupBy("key")
            .agg(F.max(F.struct("n", (-F.col("component")).alias("group"), "member")).alias("top"),
                 F.count(F.lit(1)).alias("groups"), F.sum("n").alias("nodes"))
            .where("groups > 1")
            .select("key", (-F.col("top.group")).alias("largest"), "top.member", "nodes",
                    (F.col("nodes") - F.col("top.n")).alias("outside")))


def _star_pairs(placed: DataFrame, tested: DataFrame | None, turn: int) -> DataFrame:
    """Pair each node outside its tiles' largest components with the one member
    of those that it shares most tiles with and has not yet been compared to."""
    offers = (placed.join(_largest_groups(placed, turn), "key").where("component <> largest")
              .groupBy("node", "member").agg(F.count(F.lit(1)).alias("shared"))
              .select("node", "member", "shared", F.least("node", "member").alias("a"),
                      F.greatest("node", "member").alias("b")))
    if tested:
        offers = offers.join(tested, ["a", "b"], "left_anti")
    return (offers.groupBy("node").agg(F.max(F.struct("shared", "a", "b")).alias("best"))
            .select("best.a", "best.b").distinct())


def _possible_pairs(placed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of one tile whose components differ and whose sizes and bitmaps
    allow a link. One side holds the nodes outside the tile's largest component,
    the other all of them; a large tile is cut into blocks on both sides."""
    rows = (placed.join(_largest_groups(placed, 0), "key").join(nodes.select("node", "bitmap"), "node")
            .withColumn("draw", F.xxhash64("node")))
    across, down = (F.ceil(F.col(c) / TILE) for c in ("nodes", "outside"))

    def side(rows: DataFrame, own: Column, other: Column, left: bool) -> DataFrame:
        return rows.select("key", F.pmod("draw", own).alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other"),
                           "node", "n_shingles", "component", "bitmap").select(
            "key", F.col("own" if left else "other").alias("row"), F.col("other" if left else "own").alias("column"),
            F.lit(left).alias("left"), "node", "n_shingles", "component", "bitmap")

    tile = ["key", "row", "column"]
    return (side(rows.where("component <> largest"), down, across, True).union(side(rows, across, down, False))
            .repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_bitmap_filter(percent), "a long, b long")
            .distinct())


def _bitmap_filter(percent: int):
    def compare(rows: pa.Table) -> Iterator[np.ndarray]:
        """Possible pairs of the tiles in ``rows``, which holds whole tiles."""
        left, node, size, component = (rows.column(c).to_numpy() for c in ("left", "node", "n_shingles", "component"))
        bits = rows.column("bitmap").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        for a, b in zip(*_tile_bounds(rows)):
            others = np.flatnonzero(~left[a:b]) + a
            others = others[np.argsort(size[others], kind="stable")]
            sizes = size[others]
            for i in np.flatnonzero(left[a:b]) + a:
                near = others[np.searchsorted(100 * sizes, percent * size[i]):
                              np.searchsorted(percent * sizes, 100 * size[i], "right")]
                near = near[component[near] != component[i]]
                both = size[near] + size[i]
                differing = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
                near = node[near[(100 + percent) * (both - differing) >= 2 * percent * both]]
                yield np.stack([np.minimum(near, node[i]), np.maximum(near, node[i])])

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            last = int(_tile_bounds(rows)[0][-1])
            rest = rows.slice(last)
            yield from _pair_batch(compare(rows.slice(0, last)) if last else [])
        if rest:
            yield from _pair_batch(compare(rest))

    return possible


def _tile_bounds(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First rows of the tiles, and the rows after their last."""
    tile = [rows.column(c).to_numpy() for c in ("key", "row", "column")]
    starts = np.append(0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in tile], axis=0)) + 1)
    return starts, np.append(starts[1:], len(tile[0]))


def _pair_batch(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
