"""Near duplicates, benchmark leaks and fingerprints against plain versions of the same rules."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from callgraph.llm import near_duplicates, words
from callgraph.llm.components import join_unevenly, shards_of_large_keys
from callgraph.llm.decontamination import alignment_scores, benchmark_matches
from callgraph.llm.fingerprints import changed_paragraphs, compare_with_edits, fingerprints, likeness
from callgraph.llm.near_duplicates import near_duplicate_groups
from callgraph.llm.words import shingle_sets, text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = "doc_id long, text string, component_id string, node int"


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """Smallest reachable id by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, x in sets:
        for j, y in sets:
            if x & y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


def copies():
    """Made-up texts: chains of edits, copies, a passage that all quote, and odd rows."""
    rng = random.Random(3)
    passage, rows = made_up(rng, 60), []
    for i in range(12):
        words = made_up(rng, rng.choice([8, 40, 120])).split()
        for _ in range(6):
            rows.append((len(rows) + 10, " ".join(words) + ("\n" + passage if i % 3 == 0 else "")))
            words[rng.randrange(len(words))] = "EDIT" + str(rng.random())
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "two words"), (904, "Two  words"), (905, "two"),
             (906, "word " * 30000), (907, "word " * 20000), (908, "Ünïcode ÀB c d e"), (909, "ünïcode Àb c d e"),
             (3, rows[5][1]), (3, rows[5][1]), (910, rows[5][1]), (None, "two words")]
    return [(*r, "clash", 1) for r in rows]


def test_shingle_sets_match_plain_sets():
    texts = [r[1] for r in copies()]
    sets = [row for _, data, offsets in text_blocks(pa.array(texts, pa.string()).slice(2))
            for row in shingle_sets(data, offsets, 5)]
    assert [len(s) for s in sets] == [len(shingles(t)) for t in texts[2:]]


def test_groups_match_all_pairs(spark):
    rows = copies()
    found = near_duplicate_groups(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(tuple(r) for r in found if r[0] is not None) == plain_groups(rows)
    assert [r[2] for r in found if r[0] is None] == [None]


def test_an_id_with_several_texts_joins_their_groups(spark):
    rng = random.Random(5)
    a, b = made_up(rng, 30), made_up(rng, 30)
    rows = [(1, a), (2, b), (7, a), (7, b), (8, made_up(rng, 30))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (7, 1), (7, 1), (8, 8)]


def test_no_documents_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], ROWS)).collect() == []


def plain_alignment(a, b):
    h, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
            best = max(best, h[i][j])
    return best


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(1)
    items, windows = rng.integers(2, 6, (40, 9)), rng.integers(2, 6, (40, 14))
    expected = [plain_alignment(a, b) for a, b in zip(items.tolist(), windows.tolist())]
    assert alignment_scores(items, windows).tolist() == expected


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = [made_up(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[5], edited[20:22], edited[30] = "other", ["shorter"], "WORDS"
    around = [made_up(rng, 50) for _ in range(4)]
    docs = [(1, f"{around[0]} {items[0].upper()}! {around[1]}"), (2, f"{around[2]}\n{' '.join(edited)}, {around[3]}"),
            (3, around[0] + around[2]), (4, None), (5, ""), (6, "two words"), (7, items[2]), (7, items[2]),
            (8, " ".join(items[3].split()[:10]))]
    tests = [*enumerate(items), (0, items[0]), (8, None), (9, "two words"), (10, "")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id int, text string"),
                              spark.createDataFrame(tests, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1), (6, 9), (7, 2), (7, 2)]
    assert {r.doc_id: r.score for r in found}[1] == 1.0
    empty = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_matches(spark.createDataFrame(docs, "doc_id int, text string"), empty).collect() == []


def test_a_heavily_edited_item_is_found_beside_a_verbatim_copy(spark):
    item = made_up(random.Random(8), 40)
    edited = " ".join("edit" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, item), (2, edited), (3, edited), (4, edited)], "doc_id int, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(0, item)], "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.score) for r in found) == [(1, 1.0), (2, 0.625), (3, 0.625), (4, 0.625)]


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(9)
    texts = [None, "", "a", "ÄÖ\n\nß", *("\n".join(made_up(rng, 20) for _ in range(9)) for _ in range(60)), "x " * 30000]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    found = sorted(compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    whole = [t or "" for t in texts]
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(whole, whole[1:] + whole[:1])]
    assert [r.edited_sha256 for r in found] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert [r.fingerprint for r in found] == fingerprints(whole)
    assert [r.edited_fingerprint for r in found] == fingerprints(edited)
    after = fingerprints(whole[1:] + whole[:1])
    assert [r.near_next for r in found] == [likeness(r.fingerprint, n) for r, n in zip(found, after)]
    assert all(r.near_edited > 0.5 > r.near_next for r in found[4:-2])


def test_likeness_of_texts_with_few_phrases():
    rng = random.Random(11)
    for n in range(4, 60, 4):
        words = made_up(rng, n).split()
        one, other = fingerprints([" ".join(words), " ".join(words[:n * 3 // 4] + made_up(rng, n // 4).split())])
        assert 0.5 < likeness(one, other) < 0.95
    for word in "abcdefgh":
        one, other = fingerprints([f"{word} " * 4000, f"{word} " * 3000 + made_up(rng, 1000)])
        assert 0.5 < likeness(one, other) < 0.95
    one, other = fingerprints(["\n".join("abcd"), "\n".join("abcx")])
    assert likeness(one, other) == 0.75


def test_one_document_and_none(spark):
    one = compare_with_edits(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).collect()
    assert [r.edited_sha256 for r in one] == [hashlib.sha256(b"abca").hexdigest()]
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_branches_locate_the_edit():
    one, other = fingerprints(["a\nb\n\nc\nd", "a\nb\n\nc\nD"])
    assert changed_paragraphs(one, other) == ([(1, 1)], [(1, 1)]) and changed_paragraphs(one, one) == ([], [])
    longer, above, apart, none = fingerprints(["a\nb\n\nc\nd\ne", "new\n\na\nb\n\nc\nd", "a\n\nb\n\nc\nd", ""])
    assert changed_paragraphs(one, longer) == ([], [(1, 2)]) and changed_paragraphs(longer, one) == ([(1, 2)], [])
    assert changed_paragraphs(one, above) == ([], [(0, 0)]) and changed_paragraphs(one, apart) == ([], [])
    assert changed_paragraphs(one, none) == ([(0, 0), (0, 1), (1, 0), (1, 1)], [(0, 0)])
    assert len({f.split(":")[0] for f in fingerprints(["a b", "a  b", "A b", "a\nb", "a\n\nb", "a\n \nb"])}) == 6


def test_uneven_join_equals_a_plain_join(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id % 900) as key")
    table = spark.range(0, 900, 2).selectExpr("id as key", "id * 2 as value")
    large = shards_of_large_keys(rows, "key").collect()
    assert [r.key for r in large] == [7] and large[0].shards >= 16
    table = table.union(spark.sql("select 7L, 14L"))
    found = join_unevenly(rows, table, "key").select("id", "key", "value").collect()
    assert sorted(found) == sorted(rows.join(table, "key").select("id", "key", "value").collect())


def test_only_the_most_frequent_shingles_reach_the_driver(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMMON", 100)
    counts = spark.range(3000).selectExpr("id as shingle", "if(id < 60, 5000, if(id < 1000, 40, 2)) as n")
    found = near_duplicates._most_frequent(counts)
    assert {r.shingle for r in found} >= set(range(60)) and 70 < len(found) < 140
    assert near_duplicates._most_frequent(counts.limit(0)) == []


def test_short_items_match_whole_lines(spark):
    docs = [(1, "some text\n Blue  whale!\nmore"), (2, "a blue whale swims"), (3, "yes"), (4, "no\n\nyes"), (5, "blue\nwhale")]
    tests = [(0, "blue whale"), (1, "Yes."), (2, "?"), (3, "yes")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id int, text string"),
                              spark.createDataFrame(tests, "item_id int, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1.0, 2), (3, 1, 1.0, 0), (3, 3, 1.0, 0), (4, 1, 1.0, 1), (4, 3, 1.0, 1)]


def test_words_of_long_texts_hash_as_in_short_ones(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé \n", weights=[9, 9, 2, 1, 1], k=rng.randrange(300))) for _ in range(50)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    hashes, bounds = words.word_hashes(data, offsets)
    assert np.diff(bounds).tolist() == [len(t.split()) for t in texts]
    assert len(set(hashes.tolist())) == len({w for t in texts for w in t.split()})
    monkeypatch.setattr(words, "_powers", [])
    monkeypatch.setattr(words, "BLOCK_BYTES", 7)
    again, same = words.word_hashes(data, offsets)
    assert again.tolist() == hashes.tolist() and same.tolist() == bounds.tolist()
