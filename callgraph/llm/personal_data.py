"""Personal data: exact patterns, and boosted trees over looser candidates.

Four kinds are certain by their form: e-mail and IP addresses, payment cards
and phone numbers with a country code. Looser generators also propose obfuscated
addresses, national phone numbers and access keys, many of them wrongly. Boosted
trees judge each of these by its format and the words before it, and a threshold
for each kind keeps those that are right in 99 of 100 cases. Both the trees and
the thresholds are fitted on invented examples, so the work needs no real
personal data.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callgraph.llm.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits either fits from its start or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MAY_HOLD = re.compile(r"[0-9@\[(]")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

CANDIDATES = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(] ?at ?[\])] ?[\w-]{1,63}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[\w-]{1,63}){1,4}", re.ASCII | re.IGNORECASE),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]++(?:(?:\)? ?[./-] ?|\)? |\))[0-9]++)+(?![\w-])", re.ASCII),
    "secret": re.compile(r"(?<![\w/+-])(?=[A-Za-z_/+-]*[0-9])[\w/+-]{20,}+={0,2}(?![\w/+-])", re.ASCII),
}
HINTS = {"email": "mail contact write reach address", "phone": "phone call tel fax mobile telefon",
         "secret": "token key secret password bearer auth"}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches that are certain by their form."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            spans.append((start, 0, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all that may be personal data. Of digits in groups,
    each run of two or more groups with the six to fifteen digits of a phone number."""
    for kind, pattern in CANDIDATES.items():
        for m in pattern.finditer(text):
            if kind != "phone":
                yield kind, m.start(), m.end()
                continue
            last = deque(maxlen=15)
            for group in _DIGITS.finditer(text, m.start(), m.end()):
                last.append((m.start() if not last else group.start(), group.end() - group.start()))
                digits, end = last[-1][1], group.end()
                for start, own in [*last][-2::-1]:
                    digits += own
                    if digits > 15:
                        break
                    if digits >= 6:
                        yield kind, start, end


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    found, before = text[start:end], text[max(0, start - 24):start]
    digits, letters = sum(c.isdigit() for c in found), sum(c.isalpha() for c in found)
    words = set(re.findall(r"[a-z]+", before.lower()))
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:]))
    return [float(KINDS.index(kind)), len(found), digits, digits / len(found), len(set(found)) / min(len(found), 64),
            switches / len(found), sum(c.isupper() for c in found) / (letters + 1), found.count("-") + found.count("/"),
            float(bool(words & set(HINTS[kind].split()))), float(before[-1:] in "\"'" and bool(before)),
            float("=" in before[-4:] or ":" in before[-4:]), float(found.startswith("(")), float(found.lstrip("(").startswith("0"))]


class BoostedTrees:
    """Gradient boosting for a yes-or-no label: trees of three levels, each fitted
    to what the ones before leave unexplained."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, rate: float = 0.3, levels: int = 3):
        self.rate, self.trees = rate, []
        raw = np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-raw))
            self.trees.append(self._grow(rows, labels - chance, chance * (1 - chance), levels))
            raw += rate * self._walk(self.trees[-1], rows)

    def _grow(self, rows, slope, curve, levels):
        leaf = slope.sum() / (curve.sum() + 1)
        best = (slope.sum() ** 2 / (curve.sum() + 1) + 1e-6, None, None)
        for column in range(rows.shape[1] if levels else 0):
            for cut in np.unique(np.quantile(rows[:, column], np.linspace(0.05, 0.95, 12))):
                low = rows[:, column] <= cut
                if 5 <= low.sum() <= len(low) - 5:
                    gain = sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) for s in (low, ~low))
                    best = max(best, (gain, column, cut), key=lambda b: b[0])
        if best[1] is None:
            return leaf
        low = rows[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(rows[low], slope[low], curve[low], levels - 1),
                self._grow(rows[~low], slope[~low], curve[~low], levels - 1))

    def _walk(self, tree, rows):
        if not isinstance(tree, tuple):
            return np.full(len(rows), tree)
        column, cut, low, high = tree
        return np.where(rows[:, column] <= cut, self._walk(low, rows), self._walk(high, rows))

    def chance(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate * sum(self._walk(t, rows) for t in self.trees)))


def invented_examples(n: int, seed: int) -> list[tuple[str, str, int]]:
    """(kind, text with one candidate, label): made-up personal data and things
    that look like it, such as dates, version numbers, paths and long words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "san", "ve", "ru", "do"]) for _ in range(rng.randint(1, 4)))
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    out = []
    for _ in range(n):
        kind, label = rng.choice(list(HINTS)), rng.randint(0, 1)
        hint = rng.choice(HINTS[kind].split()) if rng.random() < (0.8 if label else 0.1) else word()
        if kind == "email":
            found = (f"{word()}.{word()} [at] {word()} [dot] {rng.choice(['com', 'org', 'net'])}" if label else
                     f"{word()} (at) {word()}. {word().title()}")
        elif kind == "phone":
            found = (rng.choice([
                rng.choice(["({}) {}-{}", "{} {} {}", "{}-{}-{}"]).format(digits(3), digits(3), digits(4)),
                rng.choice(["0{} {}", "0{}/{}", "(0{}) {}"]).format(digits(rng.randint(2, 4)), digits(rng.randint(6, 8))),
                f"{digits(3)}-{digits(4)}", "0" + rng.choice(" .").join([digits(1), *(digits(2) for _ in range(4))])])
                     if label else rng.choice([f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}.{digits(2)}.{digits(4)}",
                                      f"{digits(3)} {digits(3)} {digits(3)}", f"{digits(2)}/{digits(2)} {digits(4)}",
                                      f"19{digits(2)}-20{digits(2)}", f"{digits(3)} {digits(3)}"]))
        else:
            code = "".join(rng.choices(rng.choice(["0123456789abcdef", "ABCDEFGHabcdefghkmnpqrstuvwxyz0123456789"]),
                                       k=rng.choice([24, 32, 40, 48, 64, 201, 256, 512, 1000])))
            found = code if label else rng.choice(
                ["-".join(word() for _ in range(7)) + digits(1), "/".join(word() for _ in range(7)) + digits(2),
                 digits(rng.randint(20, 40)), "_".join([word() for _ in range(8)] + [digits(4)]), "0" * 25,
                 "/".join(word() for _ in range(rng.randint(30, 150))) + digits(2), digits(rng.randint(200, 1000))])
        joint = rng.choice([' = "', ": ", " "]) if kind == "secret" and label else rng.choice([": ", " ", " "])
        out.append((kind, f"{word()} {hint}{joint}{found}{joint[-1:] if joint.endswith(chr(34)) else ''} {word()}", label))
    return out


class CandidateModel:
    """Boosted trees with a threshold for each kind, calibrated on examples the trees have not seen."""

    def __init__(self, examples: int = 3000, precision: float = 0.99):
        rows, labels, kinds = self._table(invented_examples(examples, 1))
        self.trees = BoostedTrees(rows, labels)
        rows, labels, kinds = self._table(invented_examples(examples, 2))
        chance, self.least = self.trees.chance(rows), {}
        for kind in HINTS:
            of = kinds == kind
            order = np.argsort(-chance[of], kind="stable")
            right = np.cumsum(labels[of][order]) / np.arange(1, of.sum() + 1)
            good = np.flatnonzero(right >= precision)
            self.least[kind] = max(0.5, chance[of][order][good[-1]]) if len(good) else 2.0

    @staticmethod
    def _table(examples):
        found = []
        for kind, text, label in examples:
            spans = sorted(((a, b) for k, a, b in candidates(text) if k == kind), key=lambda s: s[0] - s[1])
            # A part of a phone number is no example of either sort; a part of a date is one of no number.
            found += [(features(kind, text, a, b), label, kind) for a, b in (spans[:1] if label else spans)]
        rows, labels, kinds = zip(*found)
        return np.array(rows), np.array(labels), np.array(kinds)

    def _accepted(self, text: str, certain: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, float]]:
        """(end, start, kind, chance) of the likely candidates outside the certain
        spans, judged some thousand at a time."""
        starts, ends = [a for a, _, _ in certain], [*accumulate((b for _, _, b in certain), max)]
        free = (c for c in candidates(text)
                if not (i := bisect_left(starts, c[2])) or ends[i - 1] <= c[1])
        while some := [*islice(free, 10_000)]:
            chance = self.trees.chance(np.array([features(kind, text, a, b) for kind, a, b in some]))
            for c, (kind, a, b) in zip(chance.tolist(), some):
                if c >= self.least[kind]:
                    yield b, a, KINDS.index(kind), c

    def spans(self, text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Accepted candidates that overlap neither a certain span nor one another:
        those that cover most of the text, and of equal covers the likeliest."""
        accepted = sorted(self._accepted(text, certain))
        ends, best = [b for b, *_ in accepted], [(0, 0.0, None)]
        for b, a, kind, c in accepted:
            covered, likely, before = best[bisect_right(ends, a)]
            best.append(max(best[-1], (covered + b - a, likely + c, ((a, kind, b), before)), key=lambda x: x[:2]))
        own, chain = [], best[-1][2]
        while chain:
            own.append(chain[0])
            chain = chain[1]
        return own


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def with_personal_data(docs: DataFrame, model: CandidateModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``certain_spans`` and ``spans``: each a text of
    kind:start:end by start, in characters, the end exclusive.

    Texts are read whole. A null or empty text has no spans. Columns of ``docs``
    with the names of the new ones are replaced.
    """
    new = ["certain_spans", "spans"]
    docs = docs.drop(*new)
    place = docs.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            certain, every = [], []
            for value in batch.column(place):
                text = value.as_py() or ""
                spans = certain_spans(text) if _MAY_HOLD.search(text) else []
                certain.append(_listed(spans))
                every.append(_listed(sorted(spans + model.spans(text, spans))) if _MAY_HOLD.search(text) else "")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(certain, pa.string()), pa.array(every, pa.string())],
                                             [*batch.schema.names, *new])

    return docs.mapInArrow(scan, StructType([*docs.schema.fields, *(StructField(c, StringType()) for c in new)]))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of certain personal data in every document, a checksum of its places, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(docs, CandidateModel())
    count = lambda kind: F.regexp_count("certain_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    secrets = F.regexp_count("spans", F.lit("secret:")).cast("long").alias("n_secret")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2("certain_spans", 256).alias("base_sha256"), "spans", secrets)


def redacted(text: str, spans: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    out, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            out += [text[at:int(start)], f"[{kind}]"]
        at = max(at, int(end))
    return "".join(out) + text[at:]
