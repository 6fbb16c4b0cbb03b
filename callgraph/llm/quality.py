"""Text quality from bytes: a small convolutional network in numpy.

A text is read as bytes. Learned filters look at chunks of ``WIDTH`` bytes that
start every ``STRIDE`` bytes, so chunks overlap and cover the whole text. Each
filter keeps its largest response over all chunks, and a logistic unit combines
these maxima into one probability.

The network is fitted on the Spark driver from a bounded sample of labelled
texts (``sample`` rows of at most ``longest`` characters); scoring runs in
tasks, over whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from callgraph.llm.tables import read_table
from callgraph.llm.words import text_blocks

WIDTH, STRIDE, CHANNELS, FILTERS = 16, 4, 4, 24
#: Chunks per matrix product, which bounds the memory for a long text.
SPAN = 1 << 14


@dataclass
class ByteNetwork:
    bytes_in: np.ndarray  # 256 x CHANNELS: what a byte looks like to the filters
    filters: np.ndarray  # WIDTH * CHANNELS x FILTERS
    shift: np.ndarray  # FILTERS
    combine: np.ndarray  # FILTERS
    bias: np.ndarray  # 1

    def pooled(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response, and the first byte of its chunk."""
        short = max(WIDTH - len(text), -(len(text) - WIDTH) % STRIDE)
        text = np.concatenate([text, np.zeros(short, np.uint8)])
        seen = self.bytes_in[text].reshape(-1)
        n = (len(text) - WIDTH) // STRIDE + 1
        chunks = np.lib.stride_tricks.as_strided(
            seen, (n, WIDTH * CHANNELS), (STRIDE * CHANNELS * seen.itemsize, seen.itemsize))
        best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for i in range(0, n, SPAN):
            out = chunks[i:i + SPAN] @ self.filters
            where = out.argmax(axis=0)
            top = out[where, np.arange(FILTERS)]
            at = np.where(top > best, where + i, at)
            best = np.maximum(best, top)
        return np.maximum(best + self.shift, 0), at * STRIDE

    def score(self, text: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text)[0] @ self.combine + self.bias[0], -30, 30))))


def fit(texts: list[bytes], labels: list[int], rounds: int = 12, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit by Adam on single texts. Only the chunk that gave a filter's maximum
    passes a gradient back, so a step costs little more than a score. Labels of
    one kind, or none, tell no texts apart: every text then scores 1."""
    rng = np.random.default_rng(seed)
    shapes = {"bytes_in": (256, CHANNELS), "filters": (WIDTH * CHANNELS, FILTERS), "shift": (FILTERS,),
              "combine": (FILTERS,), "bias": (1,)}
    scale = {"bytes_in": 0.5, "filters": 1 / np.sqrt(WIDTH * CHANNELS), "shift": 0.0, "combine": 0.3, "bias": 0.0}
    net = ByteNetwork(**{k: rng.normal(0, 1, s).astype(np.float32) * np.float32(scale[k]) for k, s in shapes.items()})
    if len(set(labels)) < 2:
        net.combine[:], net.bias[:] = 0, 30
        return net
    data = [np.frombuffer(t, np.uint8) for t in texts]
    rare = 0.5 / np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)
    mean = {k: np.zeros(s, np.float32) for k, s in shapes.items()}
    square = {k: np.zeros(s, np.float32) for k, s in shapes.items()}
    grads, step, group = {k: np.zeros(s, np.float32) for k, s in shapes.items()}, 0, 16
    for turn in range(rounds):
        for n, i in enumerate(rng.permutation(len(data)), 1):
            pooled, at = net.pooled(data[i])
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.combine + net.bias[0], -30, 30))) - labels[i]
            error *= min(rare[labels[i]], 5.0) / group
            back = error * net.combine * (pooled > 0)
            where = np.minimum(at[:, None] + np.arange(WIDTH), len(data[i])).reshape(-1)
            chunk = np.append(data[i], np.uint8(0))[where]
            grads["combine"] += error * pooled
            grads["bias"] += error
            grads["shift"] += back
            seen = net.bytes_in[chunk].reshape(FILTERS, -1)
            grads["filters"] += (seen * back[:, None]).T
            np.add.at(grads["bytes_in"], chunk,
                      (net.filters.T * back[:, None]).reshape(-1, CHANNELS))
            if n % group == 0 or n == len(data):
                step += 1
                now = rate * (1 - turn / rounds)
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    getattr(net, k)[...] -= now * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)
                    g[...] = 0
    return net


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = 2000, longest: int = 20_000) -> ByteNetwork:
    """Fit on a seeded sample of at most ``sample`` labelled rows, leaving out
    texts of more than ``longest`` characters. Rows without a label or a text
    aren't used."""
    chosen = (labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("labelled_id"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "label").limit(sample))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .where(F.length("text") <= longest).join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
            .orderBy("id", "label", "text").limit(sample).select("text", "label").collect())
    return fit([r["text"].encode("utf-8") for r in rows], [r["label"] for r in rows])


def with_quality(docs: DataFrame, network: ByteNetwork, text_column: str = "text",
                 score_column: str = "score") -> DataFrame:
    """``docs`` with the network's probability of good quality in
    ``score_column`` (replacing a column of that name). Whole texts are read; a
    null text scores as an empty one."""
    docs = docs.drop(score_column) if score_column != text_column else docs
    place = docs.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(data[a:b]) for _, data, offsets in text_blocks(batch.column(place))
                      for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, score_column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))


def held_out(id_column: str = "doc_id"):
    """One id in five, by checksum, is kept from training to measure accuracy."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def quality_of_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a network fitted on the labels outside the hold-out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = fit_on_labels(docs, labels.where(~held_out()))
    return with_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
