"""Importance resampling: draw the documents that look most like a target.

Every run of one or more words is a feature, and its CRC-32 puts it in one of
``buckets`` buckets. The share of a bucket in the target texts over its share in
all documents says what a feature speaks for; a document's weight is the mean
over its features. The draw adds seeded noise to the weights (of the Gumbel kind,
which makes the highest sums a sample without replacement in proportion to
the weights), so documents far from the target are drawn too, only less often.

Hashing works on the distinct features of a block of texts. Those of equal length
form a matrix of bytes with a row for each, and all their CRCs advance together,
column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table
from callgraph.operators.numbering import with_position
from callgraph.sources.workspace import saved

#: Bytes of text whose features are held at a time.
BLOCK_BYTES = 1 << 20
#: Features hashed before are remembered, up to this many.
REMEMBERED = 1 << 19
#: A longer feature would be a matrix of one row and takes the CRC of its own.
LONGEST_COLUMN = 4096
#: Lower-case letters, digits and all bytes of other scripts; a blank for the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


def crc32(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each feature."""
    table, out = _crc_table(), np.zeros(len(features), np.uint32)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(rows):
            continue
        if lengths[rows[0]] > LONGEST_COLUMN:
            out[rows] = [zlib.crc32(features[i]) for i in rows]
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), -1)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = table[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[rows] = ~crc
    return out


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text; those of a long one in pieces cut between words."""
    text, at = text.translate(LETTERS), 0
    while at < len(text):
        end = len(text) if len(text) - at <= BLOCK_BYTES else text.rfind(b" ", at, at + BLOCK_BYTES)
        if end < 0:
            end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end + 1


def feature_blocks(texts: pa.Array, longest_run: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Yield (text of each feature, words of each text, features) by blocks."""
    owners, features, held = [], [], 0
    words = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        last: list[bytes] = []
        for piece in _pieces(text.as_py() or b""):
            words[i] += len(piece)
            before = len(features)
            for run in range(1, longest_run + 1):
                own = last[max(0, len(last) - run + 1):] + piece
                features += own if run == 1 else map(b" ".join, zip(*[own[k:] for k in range(run)]))
            last = (last + piece)[-(longest_run - 1):] if longest_run > 1 else last
            owners.append((i, len(features) - before))
            held += sum(map(len, piece))
            if held >= BLOCK_BYTES:
                yield np.repeat(*np.array(owners).T), words, features
                owners, features, held, words = [], [], 0, np.zeros(len(texts), np.int64)
    yield np.repeat(*np.array(owners).T) if owners else np.zeros(0, np.int64), words, features


def bucket_finder(buckets: int) -> Callable[[list[bytes]], np.ndarray]:
    """A function from features to their buckets that hashes each distinct one once."""
    known: dict[bytes, int] = {}

    def find(features: list[bytes]) -> np.ndarray:
        if len(known) > REMEMBERED:
            known.clear()
        new = [*(set(features) - known.keys())]
        known.update(zip(new, (crc32(new) % np.uint32(buckets)).tolist()))
        return np.fromiter(map(known.__getitem__, features), np.int64, len(features))

    return find


def bucket_counts(texts: DataFrame, text_column: str, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. A task sends one
    row a bucket, and the driver receives one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = bucket_finder(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, features in feature_blocks(batch.column(0), longest_run):
                counts += np.bincount(find(features), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    rows = texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often a bucket occurs in
    the target, rounded down; one count is added to each bucket."""
    s_all, t_all = float(everything.sum() + len(everything)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(everything.tolist(), target.tolist())], np.int64)


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                     longest_run: int = 1, buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw
    ``percent`` in 100 of those with at least ``min_words`` words.

    Returns one row per row of ``docs``: id, ``n_features``, ``weight``,
    ``score`` (weight plus noise) and ``rank`` (1 for the highest score; null
    where not drawn). Ties go to the smaller id. A null text is empty and has
    weight 0, as have all texts without words. A null id draws like the text
    ``null`` and comes last among equals. Rows that repeat an id share their
    noise but are drawn one by one. An empty target prefers what is rare; an
    empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets, longest_run),
                         bucket_counts(target, text_column, buckets, longest_run))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = bucket_finder(buckets)
        for batch in batches:
            n_words, n_features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for owner, words, features in feature_blocks(batch.column(1), longest_run):
                n_words += words
                n_features += np.bincount(owner, minlength=batch.num_rows)
                np.add.at(total, owner, gains[find(features)])
            weight = np.where(n_features > 0, total // np.maximum(n_features, 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                             ["id", "n_words", "n_features", "weight"])

    ids = docs.schema[id_column].dataType.simpleString()
    weighed = docs.select(id_column, text_column).mapInArrow(
        weigh, f"id {ids}, n_words long, n_features long, weight long")
    enough = F.col("n_words") >= min_words
    scored = saved(weighed.withColumn("score", F.col("weight") + seeded_noise(F.col("id"), seed)), "weights")
    drawn = scored.where(enough).count() * percent // 100
    placed = with_position(scored, [enough.desc(), F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features")])
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))


def seeded_noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value that depends on ``key`` and ``seed`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("null")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(2**32)))))


def resampled_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents drawn by ``importance_ranks``; rows that repeat an id come together."""
    drawn = importance_ranks(docs, target, id_column=id_column, **options).where("rank is not null")
    return docs.join(drawn.select(id_column), id_column, "left_semi").select(docs.columns)


def ranks_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents by their likeness to the benchmark, a tenth of them drawn."""
    return importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
