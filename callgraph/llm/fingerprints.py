"""Document fingerprints: a hash tree over paragraphs and sections.

A paragraph is a line, a section a run of paragraphs between blank lines. A
paragraph's hash covers its characters, a section's the hashes of its
paragraphs, the root those of all sections. Equal roots mean equal texts, and
where roots differ, the branches that differ say which paragraphs changed.

To say also how alike two texts are when an edit touches every paragraph, a
fingerprint carries a sample of phrases: short runs of words cut where the words
themselves say so, of which the ``SAMPLE`` smallest hashes are kept. A text
of few phrases carries a sample of its single words too. Repeated phrases and
words count each time.

As text a fingerprint reads ``root:paragraphs:phrases:words`` in hexadecimal;
eight digits a paragraph, phrase and word, ``/`` between sections.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table
from callgraph.llm.words import mix, text_blocks, word_hashes
from callgraph.sources.workspace import saved

SAMPLE = 64
#: A text of fewer phrases is compared by its words.
FEW_PHRASES = 16
_BLANK = re.compile(r"\n(?:[^\S\n]*\n)+")


def _hash(data: bytes, size: int = 16) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def _branches(text: str) -> tuple[str, str]:
    """Root, and the shortened paragraph hashes by section."""
    sections, shown, at = [], [], 0
    for blank in [*_BLANK.finditer(text), None]:
        paragraphs = [_hash(p.encode("utf-8")) for p in text[at:blank.start() if blank else None].split("\n")]
        sections.append(_hash(b"".join(paragraphs) + (blank[0].encode() if blank else b"")))
        shown.append("".join(p[:4].hex() for p in paragraphs))
        at = blank.end() if blank else at
    return _hash(b"".join(sections)).hex(), "/".join(shown)


_EMPTY = _hash(b"")[:4].hex()


def _sample(hashes: np.ndarray) -> str:
    """The smallest hashes, after numbering equal ones so that each counts."""
    hashes = np.sort(hashes)
    place = np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)], place, 0))
    numbered = mix(hashes + (place - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.unique((numbered >> np.uint64(32)).astype(">u4"))[:SAMPLE].tobytes().hex()


def fingerprints(texts: list[str]) -> list[str]:
    out = []
    for row, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words, bounds = word_hashes(data, offsets)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = words[a:b]
            # A phrase also ends between equal words, or one word repeated would be a single phrase.
            starts = np.append(0, np.flatnonzero(((own[:-1] & np.uint64(3)) == 0) | (own[:-1] == own[1:])) + 1)
            phrases = np.add.reduceat(own, starts) if b > a else own
            out.append(":".join([*_branches(texts[row + i]), _sample(phrases),
                                 _sample(own) if len(phrases) < FEW_PHRASES else ""]))
    return out


def likeness(one: str, other: str) -> float:
    """Share of two texts that is in common, from 0 to 1: of their paragraphs, or
    as estimated of their phrases (of their words if both have few phrases),
    whichever is larger."""
    if one == other:
        return 1.0
    (_, *mine), (_, *theirs) = one.split(":"), other.split(":")
    branches, phrases, words = ([_pieces(x), _pieces(y)] for x, y in zip(mine, theirs))
    a, b = (Counter(p for p in side if p != _EMPTY) for side in branches)
    equal = 2 * (a & b).total() / max(1, a.total() + b.total())
    a, b = map(set, words if all(words) else phrases)
    least = sorted(a | b)[:SAMPLE]
    both = sum(x in a and x in b for x in least)
    return max(equal, 2 * both / (len(least) + both) if least else 0.0)


def _pieces(hashes: str) -> list[str]:
    hashes = hashes.replace("/", "")
    return [hashes[i:i + 8] for i in range(0, len(hashes), 8)]


def changed_paragraphs(one: str, other: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """What differs between two texts: the paragraphs that only the first has in
    their place, and those that only the second has, as (section, paragraph) from 0.

    Equal sections are matched first, then equal paragraphs between them, so what
    was inserted or removed doesn't mark what follows it. Two empty lists for
    unequal texts mean that they differ in blank lines only.
    """
    only_one, only_other = [], []
    if one.partition(":")[0] != other.partition(":")[0]:
        mine, theirs = (f.split(":")[1].split("/") for f in (one, other))
        for a, b, c, d in _unmatched(mine, theirs):
            left, right = _places(mine, a, b), _places(theirs, c, d)
            for e, f, g, h in _unmatched([p for *_, p in left], [p for *_, p in right]):
                only_one += [(s, i) for s, i, _ in left[e:f]]
                only_other += [(s, i) for s, i, _ in right[g:h]]
    return only_one, only_other


def _unmatched(one: list[str], other: list[str]) -> list[tuple[int, int, int, int]]:
    """Stretches of two lists between their common parts."""
    return [at for tag, *at in SequenceMatcher(None, one, other, autojunk=False).get_opcodes() if tag != "equal"]


def _places(sections: list[str], first: int, end: int) -> list[tuple[int, int, str]]:
    return [(s, i, p) for s in range(first, end) for i, p in enumerate(_pieces(sections[s]))]


def _compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprint each text, and the text with its last quarter replaced by the start of the following one."""
    edited = [t[:len(t) - len(t) // 4] + f[:len(t) // 4] for t, f in zip(texts, following)]
    own, new, after = fingerprints(texts), fingerprints(edited), fingerprints(following[-1:])
    return pa.RecordBatch.from_pydict({
        "id": pa.array(ids, pa.int64()), "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited],
        "fingerprint": own, "edited_fingerprint": new, "near_edited": [*map(likeness, own, new)],
        "near_next": [*map(likeness, own, own[1:] + after)]})


_COLUMNS = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
_EDGE = ", range int, first string, last string"


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next one. The last row
    lacks its neighbour: a closing row hands on its text and the first text."""
    first = carried = None
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            some = batch.slice(i, 500)
            ids, texts = some.column(0).to_pylist(), [t or "" for t in some.column(1).to_pylist()]
            first = texts[0] if first is None else first
            if carried:
                ids, texts = [carried[0], *ids], [carried[1], *texts]
            carried = ids[-1], texts[-1]
            if len(ids) > 1:
                yield _with_edge(_compared(ids[:-1], texts[:-1], texts[1:]), None, None, None)
    if carried:
        row = pa.RecordBatch.from_pydict({"id": pa.array([carried[0]], pa.int64())})
        yield _with_edge(row, TaskContext.get().partitionId(), first, carried[1])


def _with_edge(batch: pa.RecordBatch, part: int | None, first: str | None, last: str | None) -> pa.RecordBatch:
    n = batch.num_rows
    kinds = {"n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
    names = [c.split()[0] for c in _COLUMNS.split(", ")]
    columns = [batch.column(c) if c in batch.schema.names else pa.nulls(n, kinds.get(c, pa.string())) for c in names]
    edge = [pa.array([part] * n, pa.int32()), pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())]
    return pa.RecordBatch.from_arrays([*columns, *edge], [*names, "range", "first", "last"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, texts, following = (batch.column(c).slice(i, 1).to_pylist() for c in range(3))
            yield _compared(ids, texts, following)


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, which ends in the
    next document's beginning (in the order of ids; the first follows the last).

    Returns id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the edited version) and
    ``near_next`` (to the next document). A null text counts as empty, a null id
    comes first, and rows that repeat an id follow one another by text. An empty
    table gives no rows; a single document is its own next one.

    The texts move once, into sorted ranges. Only the last document of each
    range has its neighbour elsewhere; those few pairs are compared afterwards.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = saved(rows.repartitionByRange(ranges, "id").sortWithinPartitions("id", "text")
                     .mapInArrow(_in_order, _COLUMNS + _EDGE), "fingerprints")
    edges = compared.where("range is not null")
    order = sorted(r["range"] for r in edges.select("range").collect())
    after = spark.createDataFrame([*zip(order, order[1:] + order[:1])], "range int, next_range int")
    pairs = (edges.select("id", "range", "last").join(F.broadcast(after), "range")
             .join(edges.select(F.col("range").alias("next_range"), "first"), "next_range"))
    return (compared.where("range is null").drop("range", "first", "last")
            .union(pairs.select("id", "last", "first").mapInArrow(_edges, _COLUMNS))
            .withColumnRenamed("id", id_column))


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, their edited versions and how alike they are."""
    return compare_with_edits(read_table(spark, folder, "documents"))
