"""Exact duplicates, the manifest and importance resampling against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from callgraph.llm import exact_duplicates, manifest, resampling

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


# Exact duplicates

def plain_duplicates(rows):
    """doc_id -> (keep_id, group_size, kept, hash) for rows of distinct ids."""
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g)


def copied_texts():
    """Made-up texts: a group of many copies, copies that differ in white space, and odd rows."""
    rng = random.Random(1)
    texts = ["same text"] * 900 + ["same  text", "sametext", "Same text", None, "", " \n\t\x0b", " ", "é", "é",
                                   "long " * 40000, "long " * 40000 + "\n"]
    texts += ["".join(rng.choices("ab \n", k=6)) for _ in range(600)]
    rng.shuffle(texts)
    return [(i * 7 - 50, text, "en", "s", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("content_hash", [exact_duplicates._md5, lambda text: F.length(text) % 3])
def test_exact_duplicates_match_plain_groups(spark, content_hash):
    """Also with a hash that puts different texts into one group."""
    rows = copied_texts()
    docs = spark.createDataFrame(rows, DOCS).withColumn("hash", F.lit("clash")).withColumn("row", F.lit("clash"))
    found = exact_duplicates.exact_duplicates(docs, content_hash=content_hash)
    assert sorted(map(tuple, found.collect())) == plain_duplicates(rows)


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "other"), (None, "ab"), (None, "x"), (None, "x"), (2, "a b")],
                                 "doc_id long, text string")
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in found) == {
        (1, 4, True): 1, (1, 4, False): 3, (1, 1, True): 1, (None, 2, True): 1, (None, 2, False): 1}
    left = exact_duplicates.drop_exact_duplicates(docs.withColumn("kept", F.lit("own column")))
    assert sorted(map(str, left.collect())) == sorted([
        "Row(doc_id=1, text='a b', kept='own column')", "Row(doc_id=1, text='other', kept='own column')",
        "Row(doc_id=None, text='x', kept='own column')"])
    assert exact_duplicates.exact_duplicates(docs.limit(0)).collect() == []


def test_exact_duplicates_match_their_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = con.execute(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates.duplicates_of_documents(spark, folder).collect())) == sorted(want)


# Manifest

def plain_leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root, and for each leaf its siblings on the way up: (before, after)."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(level[i - i % 2:i]), "".join(level[i + 1:i - i % 2 + 2])))
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


def plain_manifest(rows, wrong):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], plain_leaf(r))):
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: plain_tree([plain_leaf(r) for r in parts[k]]) for k in langs}
    root, upper = plain_tree([trees[k][0] for k in langs])
    out = []
    for lang, above in zip(langs, upper):
        subroot, paths = trees[lang]
        for row, path in zip(parts[lang], paths):
            node = plain_leaf(row, int(wrong(row[0])))
            for before, after in path + above:
                node = sha(before + node + after)
            out.append((row[0], plain_leaf(row), subroot, root, sha("".join(b + a for b, a in path + above)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 2 ** levels)
    rng = random.Random(levels)
    sizes = {"en": 300 if levels == 8 else 37, None: 5, "": 1, "é": 2, "z": 3, "de": 16, "fr": 17}
    langs = [k for k, n in sizes.items() for _ in range(n)]
    rows = [(i * 3 - 20, rng.choice([None, "", "text é", "x:1"]), lang, rng.choice([None, "s"]), rng.choice([None, 4]))
            for i, lang in enumerate(rng.sample(langs, len(langs)))] + [(None, "no id", "en", None, 1), (1, "long " * 50000, "en", "s", 1)]
    wrong = lambda i: i is not None and zlib.crc32(str(i).encode()) % 3 == 0
    docs = spark.createDataFrame(rows, DOCS).withColumn("received", F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    docs = docs.withColumn("leaf", F.lit("clash")).withColumn("place", F.lit("clash"))
    found = manifest.check_received(docs, {"n_chars": "received"}).collect()
    assert sorted(map(tuple, found), key=str) == plain_manifest(rows, wrong)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_small_tables(spark):
    one = spark.createDataFrame([(1, "a", "en", "s", 1)], DOCS)
    row = manifest.check_received(one, {}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == sha("")
    assert manifest.check_received(one.limit(0), {}).collect() == []
    twice = manifest.check_received(one.union(one), {}).collect()
    assert len(twice) == 2 and all(r.verified and r.subroot == sha(r.leaf * 2) for r in twice)


# Importance resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest_run):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def plain_ranks(rows, target, longest_run, buckets=10_000):
    bucket = lambda feature: zlib.crc32(feature.encode("utf-8")) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in plain_features(text, longest_run)[1])
            for texts in ([r[1] for r in rows], target))
    s_all, t_all = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    out = []
    for doc_id, text, *_ in rows:
        words, features = plain_features(text, longest_run)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), len(words)))
    enough = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(enough[:len(enough) * 10 // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in out)


@pytest.mark.parametrize("longest_run, block", [(1, 1 << 20), (3, 64)])
def test_ranks_match_plain_ranks(spark, monkeypatch, longest_run, block):
    """Also with texts cut into many blocks."""
    monkeypatch.setattr(resampling, "BLOCK_BYTES", block)
    rng = random.Random(longest_run)
    words = ["Word", "other", "it's", "naïve", "日本語", "x1", "ÀB", "\x00y"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 60]))), "en", "s", 1) for i in range(300)]
    rows += [(900, None, None, None, None), (901, "", "", "", 0), (902, " .,\n", "en", "s", 4), (903, "w" * 9000 + " b" * 30, "en", "s", 1)]
    target = ["Other x1 x1 日本語", None, "", "it's other"]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).withColumn("id", F.lit("clash"))
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance_ranks(docs, benchmark, longest_run=longest_run)
    assert sorted(map(tuple, found.collect())) == plain_ranks(rows, target, longest_run)
    drawn = resampling.resampled_documents(docs, benchmark, longest_run=longest_run)
    assert drawn.columns == docs.columns and drawn.count() == found.where("rank is not null").count() > 0


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(i, ("cat " if i % 2 else "dog ") * 30, "en", "s", 1) for i in range(400)]
    docs, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([("cat " * 10000,)], "text string")
    drawn = resampling.importance_ranks(docs, target).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 41)) and all(r.doc_id % 2 for r in drawn)


def test_draw_of_nothing_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 20), (None, "a " * 20), (5, "a " * 20), (5, "b " * 25)], "doc_id long, text string")
    assert resampling.importance_ranks(docs.limit(0), docs).collect() == []
    found = resampling.importance_ranks(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]


def test_crc_of_columns():
    rng = random.Random(4)
    features = [rng.randbytes(n) for n in [0, 1, 1, 3, 3, 3, 50, 5000, 4096]]
    assert resampling.crc32(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.crc32([]).tolist() == []
