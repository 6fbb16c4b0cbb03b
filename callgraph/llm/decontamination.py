"""Benchmark decontamination: find test items, also edited ones, in documents.

Both sides are compared as words without case and ASCII punctuation. Every
three-word run of a test item is a seed: those that survive in an edited copy
can be common ones. A document that holds a seed is aligned with the item around
that place by Smith-Waterman (match 1, mismatch -1, gap -1); the score is the
share of the item that the best alignment reaches. Places with too few of the
item's words to reach the threshold are not aligned. An item of one or two words
is found where it is a whole line.

Documents are only scanned, never shuffled. The test items travel to them in
blocks of a bounded size, so a larger benchmark takes more scans, not more
memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from callgraph.llm.tables import read_table
from callgraph.llm.words import BY_PUNCTUATION, ngram_hashes, text_blocks, word_hashes

SEED_WORDS = 3
#: Characters of test items sent to the tasks at once.
BLOCK_CHARS = 4_000_000
#: Places to align that a task holds at once.
PLACES = 1_000_000


@dataclass
class Items:
    """Test items as word hashes, and where each of their n-grams occurs."""
    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray  # distinct, sorted
    firsts: np.ndarray  # of each n-gram in the two arrays below
    gram_item: np.ndarray
    gram_place: np.ndarray
    short: dict[bytes, list[int]]  # items without n-grams by their words

    @classmethod
    def of(cls, ids: pa.Array, texts: list[str]) -> Items:
        parts, sizes = [np.zeros(0, np.uint64)], [0]
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            words, bounds = word_hashes(data, offsets, BY_PUNCTUATION)
            parts.append(words)
            sizes += np.diff(bounds).tolist()
        words, bounds = np.concatenate(parts), np.cumsum(sizes)
        place, item = _inside(bounds)
        grams, (place, item) = ngram_hashes(words, SEED_WORDS)[place], (place, item)
        order = np.argsort(grams, kind="stable")
        distinct, firsts = np.unique(grams[order], return_index=True)
        short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SEED_WORDS)).tolist():
            short.setdefault(words[bounds[i]:bounds[i + 1]].tobytes(), []).append(i)
        return cls(ids, words, bounds, distinct, np.append(firsts, len(grams)), item[order],
                   (place - bounds[item])[order], short)

    def whole_lines(self, words: np.ndarray, bounds: np.ndarray, lines: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of each line that is one of the short items."""
        sizes = np.diff(lines)
        for i in np.flatnonzero((sizes > 0) & (sizes < SEED_WORDS)).tolist():
            for item in self.short.get(words[lines[i]:lines[i + 1]].tobytes(), []):
                text = int(np.searchsorted(bounds, lines[i], "right")) - 1
                yield text, item, int(lines[i] - bounds[text])


def _inside(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the n-grams that stay inside one text, and their texts."""
    sizes = np.maximum(np.diff(bounds) - SEED_WORDS + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[:-1][text], text


class Finder:
    """Looks up many n-grams; a small bitmap turns most of them away first."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.near = np.zeros(1 << 20, dtype=bool)
        self.near[grams >> np.uint64(44)] = True

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a known n-gram begins, and which one."""
        grams = ngram_hashes(words, SEED_WORDS)
        places = np.flatnonzero(self.near[grams >> np.uint64(44)])
        at = np.searchsorted(self.grams, grams[places])
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == grams[places]
        places, at = places[known], at[known]
        text = np.searchsorted(bounds, places, "right") - 1
        whole = places + SEED_WORDS <= bounds[text + 1]
        return places[whole], at[whole]


def alignment_scores(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of
    ``windows``. A cell's gap from the left is a running maximum along the row,
    so a whole row of every alignment is one array operation."""
    slope = np.arange(windows.shape[1], dtype=np.int32)
    above = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(windows), dtype=np.int32)
    for i in range(items.shape[1]):
        same = np.where(windows == items[:, i, None], 1, -1)
        row = np.maximum(np.maximum(above[:, :-1] + same, above[:, 1:] - 1), 0)
        above[:, 1:] = np.maximum.accumulate(row + slope, axis=1) - slope
        best = np.maximum(best, above.max(axis=1))
    return best


def shared_words(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """At least as many as the words of each row of ``items`` that the same row
    of ``windows`` holds, so never less than their alignment score."""
    slots = 1 << (8 * windows.shape[1]).bit_length()
    row, last = np.arange(len(items))[:, None], np.uint64(slots - 1)
    held = np.zeros((len(items), slots), dtype=bool)
    held[row, windows & last] = True
    return held[row, items & last].sum(axis=1)


def _tries(items: Items, bounds: np.ndarray, places: np.ndarray, grams: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct (item length, text, item, cell of the text) to align, about ``PLACES`` seeds at a time."""
    sizes = items.firsts[grams + 1] - items.firsts[grams]
    part = np.cumsum(sizes) // PLACES
    for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(part)) + 1):
        size, place, gram = sizes[some], places[some], grams[some]
        entry = (np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                 + np.repeat(items.firsts[gram], size))
        place, item = np.repeat(place, size), items.gram_item[entry]
        length = np.diff(items.bounds)[item]
        text = np.searchsorted(bounds, place, "right") - 1
        cell = (place - items.gram_place[entry] - bounds[text]) // (length // 4 + 4)
        yield np.unique(np.stack([length, text, item, cell], axis=1), axis=0)


def _align(items: Items, words: np.ndarray, bounds: np.ndarray, tries: np.ndarray,
           threshold: float) -> Iterator[tuple[tuple[int, int], float, int]]:
    """(text, item), score and first word of the window of each try that reaches ``threshold``."""
    at = 0
    while at < len(tries):
        longest = int(tries[min(at + 255, len(tries) - 1), 0])
        some = tries[at:at + max(1, min(256, 1_000_000 // (longest + 1)))]
        at += len(some)
        longest = int(some[:, 0].max())
        margin = some[:, 0] // 4 + 4
        first = some[:, 3] * margin - margin + bounds[some[:, 1]]
        width = longest + 3 * (longest // 4 + 4)
        place = first[:, None] + np.arange(width)
        outside = (place < bounds[some[:, 1], None]) | (place >= bounds[some[:, 1] + 1, None])
        windows = np.where(outside, np.uint64(0), words[np.clip(place, 0, len(words) - 1)])
        place = items.bounds[some[:, 2], None] + np.arange(longest)
        texts = np.where(place >= items.bounds[some[:, 2] + 1, None], np.uint64(1),
                         items.words[np.clip(place, 0, len(items.words) - 1)])
        likely = np.flatnonzero(shared_words(texts, windows) / some[:, 0] >= threshold)
        scores = alignment_scores(texts[likely], windows[likely]) / some[likely, 0]
        for (_, doc, item, _), score, start in zip(some[likely].tolist(), scores.tolist(), first[likely].tolist()):
            if score >= threshold:
                yield (doc, item), score, max(0, start - int(bounds[doc]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """Documents that hold a test item or an edited copy of it: one row per
    document and item with its ``score`` (from ``threshold`` to 1) and
    ``near_word``, the word of the document from which the item was searched.

    Items of one or two words match whole lines only, as ordinary text holds them by
    chance. Null texts and texts without words match nothing on either side. Repeated test items count once;
    repeated document rows each give their rows. Empty tables give no rows.
    """
    spark = docs.sparkSession
    tests = (benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
             .where("text is not null").distinct())
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    item_type = tests.schema["item"].dataType.simpleString()
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, score double, near_word long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        some = tests.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        items = Items.of(pa.array([r["item"] for r in some], to_arrow_type(tests.schema["item"].dataType)),
                         [r["text"] for r in some])
        if len(items.words):
            found = found.union(rows.mapInArrow(_matcher(items, threshold), schema))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score", "near_word")


def _matcher(items: Items, threshold: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items.grams)
        for batch in batches:
            hits = []
            for row, data, offsets in text_blocks(batch.column(1)):
                # Lines matter only to short items.
                cuts = np.union1d(offsets, np.flatnonzero(data == 10)) if items.short else offsets
                words, lines = word_hashes(data, cuts, BY_PUNCTUATION)
                bounds = lines[np.searchsorted(cuts, offsets)] if items.short else lines
                places, grams = finder.find(words, bounds)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for doc, item, start in items.whole_lines(words, bounds, lines) if items.short else ():
                    best.setdefault((doc, item), (1.0, start))
                for tries in _tries(items, bounds, places, grams):
                    for pair, score, start in _align(items, words, bounds, tries, threshold):
                        if score > best.get(pair, (0.0, 0))[0]:
                            best[pair] = score, start
                hits += [(row + doc, item, score, start) for (doc, item), (score, start) in best.items()]
            if hits:
                at, found, scores, starts = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), items.ids.take(pa.array(found)), pa.array(scores), pa.array(starts)],
                    ["id", "item", "score", "near_word"])

    return match


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Test items of the benchmark found among all documents."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
