"""Token counts by source, language and tokenizer, kept up to date by changes.

Counts are sums, so a change only adds to them: an inserted document adds its
tokens, a deleted one takes them away, a revised one does both. A batch of
changes is counted once and stored as one small table of signed sums; the
totals are the sums over all stored batches. Documents already counted are never
read again.

A batch is written to a folder of its own and then published by its name. A
batch that stopped halfway can run again, and one that arrives twice counts once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.sources.workspace import child_names, exists, publish, read_text

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A longer run of white space or of other characters is counted in pieces of this length.
LONGEST_RUN = 100_000
_RUN = re.compile(r"\s+|\S+")
KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def vocabulary(name: str = "byte_bpe_50k", folder: str | None = None) -> tuple[str, bytes]:
    """A tokenizer version: its name and the content of its rank file, from
    ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return name, file.read()


def pieces(text: str) -> Iterator[str]:
    """A text, cut only inside runs that are too long for the tokenizer."""
    at = 0
    for run in _RUN.finditer(text) if len(text) > LONGEST_RUN else ():
        for cut in range(run.start() + LONGEST_RUN, run.end(), LONGEST_RUN):
            yield text[at:cut]
            at = cut
    yield text[at:]


def signed_counts(changes: DataFrame, tokenizers: list[tuple[str, bytes]]) -> DataFrame:
    """Sums of ``changes`` (``source``, ``lang``, ``text``, ``sign`` 1 or -1) for
    each tokenizer. A null text has no tokens but is a document; null sources and
    languages are groups of their own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {}
        for name, ranks in tokenizers:
            pairs = (line.split() for line in ranks.splitlines() if line)
            encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, special_tokens={}, mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in pairs})
        for batch in batches:
            for name, encoding in encodings.items():
                signs = batch.column(3).to_pylist()
                tokens = [s * sum(len(encoding.encode_ordinary(part)) for part in pieces(t.as_py() or ""))
                          for s, t in zip(signs, batch.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([name] * len(signs), pa.string()),
                     pa.array(signs, pa.int64()), pa.array(tokens, pa.int64())], [*KEYS, *SUMS])

    rows = changes.select("source", "lang", "text", F.col("sign").cast("long"))
    return rows.mapInArrow(count, SCHEMA).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def commit_changes(store: str, batch: str, changes: DataFrame, tokenizers: list[tuple[str, bytes]]) -> bool:
    """Add a batch of changes to the counts in ``store``, unless a batch of that
    name is already in; say whether it was added."""
    spark = changes.sparkSession
    if exists(spark, f"{store}/batches/{batch}"):
        return False
    attempt = f"attempt-{spark.sparkContext.applicationId}-{os.urandom(8).hex()}"
    signed_counts(changes, tokenizers).coalesce(1).write.parquet(f"{store}/counts/{attempt}")
    return publish(spark, f"{store}/batches/{batch}", attempt)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches;
    groups whose documents are all deleted are left out."""
    attempts = [read_text(spark, f"{store}/batches/{b}") for b in child_names(spark, f"{store}/batches")
                if not b.endswith(".crc")]
    stored = (spark.read.schema(SCHEMA).parquet(*[f"{store}/counts/{a}" for a in attempts]) if attempts
              else spark.createDataFrame([], SCHEMA))
    return stored.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0 or tokens <> 0")
