"""Mixing, line cleaning, counts, licences, quality, personal data and URLs."""

import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from callgraph.llm import licenses, line_dedup, mixture, personal_data, quality, token_counts, url_filter
from callgraph.sources.workspace import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 50), "en", rng.choice(["a", "a", "a", "b", "c", "É", None]), 0) for i in range(600)]
    rows += [(1000, None, None, "a", None), (1001, "w", None, "z", 1), (5, rows[5][1], "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixture.mix_sources(docs, mixture.alternating_weight()).toPandas()
    sources = mix.groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources.source_size).all()
    assert ((sources.taken - sources.target).abs() <= 1).all()
    assert (mix.taken <= 2 * mix["size"]).all() and len(mix) == len(rows)
    assert abs(sources.target.sum() - 1.5 * mix["size"].sum()) < 1e-6
    level = [t / w for t, s, w in zip(sources.target, sources.source_size, [5, 2, 1, 5, 2, 1]) if t < 2 * s - 1e-6]
    assert max(level) - min(level) < 1e-6
    again = mixture.mix_sources(docs.repartition(7), mixture.alternating_weight()).toPandas()
    order = ["doc_id", "size", "taken"]
    assert mix.sort_values(order)[order].values.tolist() == again.sort_values(order)[order].values.tolist()


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, f" a{i}  b c\nd e", "en", "s" + str(i % 4), 9) for i in range(40)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("taken", F.lit("clash"))
    taken = mixture.mix_sources(docs, mixture.alternating_weight()).agg(F.sum("taken")).first()[0]
    mixed = mixture.mixed_documents(docs, mixture.alternating_weight()).collect()
    assert sum(len(r.text.split()) for r in mixed) == taken == 300
    assert {r.text for r in mixed if len(r.text.split()) == 5} <= {r[1] for r in rows}


def test_mix_of_nothing(spark):
    assert mixture.mix_sources(spark.createDataFrame([], DOCS), mixture.alternating_weight()).collect() == []


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    menu = "Home | About"
    rows = [(i, f"{menu}\nown line {i}\n\n  {menu} ", "en", "site", 0) for i in range(30)]
    rows += [(100 + i, "a page\nthat many copy", "en", "site", 0) for i in range(20)]
    rows += [(200, menu, "en", "other", 0), (201, None, "en", "site", 0), (202, "", None, None, 0), (203, menu, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("host", F.lit("clash"))
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "own line 3\n" and found[3].dropped_lines == 2
    assert {found[i].text for i in range(100, 120)} == {"a page\nthat many copy"}
    assert [found[i].text for i in (200, 201, 202, 203)] == [menu, None, "", menu]
    assert line_dedup.drop_boilerplate_lines(spark.createDataFrame([], DOCS)).collect() == []


def test_lines_compare_without_white_space_around_them(spark):
    ends = ["", "\r", "\t", "  ", "\x0b"]
    rows = [(i, f"Menu{ends[i % 5]}\n\t\nown line {i}", "en", "site", 0) for i in range(30)] + [(99, "long line " * 50_000, "en", "site", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("dropped_lines", F.lit("clash"))
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate_lines(docs.union(docs.limit(1))).collect()}
    assert found == {i: (f"\t\nown line {i}", 1) for i in range(30)} | {99: (rows[-1][1], 0)}


def test_boilerplate_of_a_section_goes_too(spark):
    every = {"site menu": 1, "half": 2, "section menu": 11, "small section": 20, "notice": 50, "quotation": 200}
    rows = [(i, "\n".join([f"own line {i}", *(line for line, n in every.items() if i % n == 0)]), "en", "large", 0)
            for i in range(2000)]
    rows += [(5000 + i, f"own line {i}" + "\nquotation" * (i < 4), "en", "small", 0) for i in range(20)]
    found = line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS))
    left = {r.text for r in found.select("source", F.explode(F.split("text", "\n")).alias("text")).collect()}
    assert {line for line in left if not line.startswith("own line")} == {"quotation"}
    assert found.agg(F.sum("dropped_lines")).first()[0] == sum(-(-2000 // n) for n in every.values() if n <= 50)


def test_token_counts_follow_changes(spark):
    tokenizers, store = [token_counts.vocabulary()], fresh_dir(spark, "token-counts-test")
    def change(*rows):
        return spark.createDataFrame(rows, "source string, lang string, text string, sign int")
    assert token_counts.token_totals(spark, store).collect() == []
    load = change(("a", "en", "Hello world", 1), ("a", "en", "gone", 1), ("b", None, None, 1), ("b", "en", "x", 1))
    assert token_counts.commit_changes(store, "load", load, tokenizers)
    assert token_counts.commit_changes(store, "revise", change(
        ("a", "en", "Hello world", -1), ("a", "en", "Hello world again", 1), ("a", "en", "gone", -1), ("b", "en", "x", -1)), tokenizers)
    assert not token_counts.commit_changes(store, "load", load, tokenizers)
    totals = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_totals(spark, store).collect()}
    assert totals == {("a", "en"): (1, 3), ("b", None): (1, 0)}


def test_long_runs_are_counted_in_pieces(spark):
    texts = [" " * 5_000_000 + "end", "x" * 250_000, "word " * 60_000, None]
    for text in texts[:3]:
        parts = [*token_counts.pieces(text)]
        assert "".join(parts) == text and max(len(run) for part in parts for run in re.findall(r"\s+|\S+", part)) <= 100_000
    changes = spark.createDataFrame([("a", "en", t, 1) for t in texts], "source string, lang string, text string, sign int")
    row = token_counts.signed_counts(changes, [token_counts.vocabulary()]).first()
    assert row.documents == 4 and row.tokens > 60_000
    assert token_counts.signed_counts(changes.limit(0), [token_counts.vocabulary()]).collect() == []


def test_licences_by_sentences_in_order(spark):
    known = licenses.SENTENCES
    full = f"MIT\n\n{known['mit-grant'].replace(' to deal', chr(10) + 'to deal')}:\n\n{known['mit-notice']}."
    texts = [full, "x\nreleased under the   MIT license\ny", f"{known['bsd-endorse']}. {known['bsd-use']}:", None, "",
             "Not released under the MIT License at all", "All rights reserved. " * 3]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").withColumn("licenses", F.lit(1))
    found = [r.licenses for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], ["BSD-2-Clause"], [], [], [], ["LicenseRef-all-rights-reserved"]]


def test_every_licence_rule_on_its_notice_wrapped_or_not(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
              "compliance with the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/")
    notices = [("GPL-3.0-or-later", gpl), ("Apache-2.0", apache)]
    notices += [(name, ". ".join(licenses.SENTENCES[s] for s in order) + ".") for name, order in licenses.RULES]
    rows = []
    for name, text in notices:
        first, *rest = text.split("\n\n")
        rows.append((text, [name]))
        for width in (24, 70):
            wrapped = "\n\n".join(["\n".join("# " + line for line in textwrap.wrap(first, width)), *rest])
            rows += [(wrapped, [name]), (f"Copyright of a sample\n{wrapped}\nmore text", [name])]
    rows += [("This work is licensed under the GNU General\nPublic License, version 3", ["GPL-3.0-only"]),
             ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]), ("// SPDX-License-Identifier: MIT\ncode", ["MIT"]),
             ("   GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright", ["GPL-2.0-only"]),
             ("      Apache License\n   Version 2.0, January 2004\n", ["Apache-2.0"]), ("x\nCC BY 4.0\ny", ["CC-BY-4.0"]),
             ("All rights\n\nreserved", []), ("All. Rights. Reserved.", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id int, text string")
    found = [r.licenses for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]
    assert [(t, f) for (t, _), f in zip(rows, found)] == rows


def test_wrapped_and_single_lines_keep_their_order(spark):
    text = "Released under the MIT License\nAll rights\nreserved\nLicensed under CC BY-NC 4.0\nand more"
    row = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert row.license_sentences == ["mit", "reserved", "cc-by-nc"]


def test_quality_on_the_hold_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = quality.quality_of_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "quality", "score").collect()
    for label, least in ((0, 0.9), (1, 0.98)):
        of = [r.predicted == label for r in rows if r.quality == label]
        assert len(of) > 50 and sum(of) / len(of) >= least


def test_quality_of_odd_texts(spark):
    network = quality.fit([b"good text", b"#### %%%%"], [1, 0])
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "long " * 50000)], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in quality.with_quality(docs.withColumn("score", F.lit("clash")), network).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert quality.with_quality(docs.limit(0), network).collect() == []
    for labels in ([], [0, 0]):  # nothing to learn from
        network = quality.fit([b"some text", b"other"][:len(labels)], labels)
        assert all(r.score > 0.99 for r in quality.with_quality(docs, network).collect())


def plain_spans(text):
    """The same rules as plain patterns."""
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_certain_spans_match_the_plain_patterns():
    rng = random.Random(2)  # made-up strings near the patterns
    texts = ["a@b.c@d.e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1", "..a@@b.c.", "4111 1111 1111 1111-", "+1 (22) 333-4444-+5555555555"]
    texts += ["".join(rng.choices("a1.@+- (5é", k=40)) for _ in range(5000)]
    assert [personal_data.certain_spans(t) for t in texts] == [plain_spans(t) for t in texts]


def test_boosted_candidates_add_to_certain_spans(spark):
    model = personal_data.CandidateModel()
    examples = personal_data.invented_examples(1500, 9)
    hits = [(bool(model.spans(text, [])), label) for _, text, label in examples]
    assert sum(h for h, label in hits if label) / sum(label for _, label in hits) > 0.9
    assert sum(label for h, label in hits if h) / sum(h for h, _ in hits) > 0.95
    # Made-up contact data.
    text = 'Mail a.b@c.example, token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" from 10.0.0.1'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string").withColumn("spans", F.lit(0))
    rows = {r.doc_id: r for r in personal_data.with_personal_data(docs, model).collect()}
    assert rows[1].certain_spans == "email:5:18,ip:76:84" and rows[2].spans == rows[3].spans == ""
    assert personal_data.redacted(text, rows[1].spans) == 'Mail [email], token = "[secret]" from [ip]'


def test_many_numbers_and_certain_spans_in_one_text():
    # Made-up numbers; the address lies inside what looks like a phone number.
    model = personal_data.CandidateModel()
    text = "phone 030 123456, 10.0.0.1 and " + "12 345 6789 " * 20_000
    certain = personal_data.certain_spans(text)
    spans = model.spans(text, certain)
    assert (6, 3, 16) in spans and not any(a < 26 and 18 < b for a, _, b in spans)


def test_long_keys_and_phone_numbers_of_any_grouping():
    # Made-up phone numbers and keys.
    model, rng = personal_data.CandidateModel(), random.Random(4)
    key = "".join(rng.choices("ABCDEFGHabcdefghkmnpqrstuvwxyz0123456789", k=700))
    for kind, found in [("phone", "01 23 45 67 89"), ("phone", "030 123456"), ("phone", "555-1234"), ("phone", "(212) 555-0123"),
                        ("secret", key[:200]), ("secret", key[:201]), ("secret", key)]:
        text = f"my {'phone' if kind == 'phone' else 'token'}: {found} today"
        start = text.index(found)
        assert (kind, start, start + len(found)) in personal_data.candidates(text)
        assert model.spans(text, []) == [(start, personal_data.KINDS.index(kind), start + len(found))], found
    assert sorted(model.spans("call 212 555 1234 310 555 9876 now", [])) == [(5, 3, 17), (18, 3, 30)]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTP://WWW.Example.ORG/es/A?q#f", "www.example.org", "/es/A", "example.org/es/", "block"),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.com/fr/x", "a.com", "/fr/x", "com/fr/", "allow"), ("http://a.com?x/de/", "a.com", "", None, "allow"),
    ("x://casino-bets.example.net/win", "casino-bets.example.net", "/win", None, "block"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_urls(spark, url_model, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id int, url string, rule string")
    row = url_filter.judge_urls(pages, url_model).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filter.fit_url_model(url_filter.example_urls(spark))


def test_urls_that_the_model_has_not_seen(spark):
    urls = url_filter.example_urls(spark).withColumn("part", F.pmod(F.crc32("host"), F.lit(4))).cache()
    right = 0
    for part in range(4):
        model = url_filter.fit_url_model(urls.where(F.col("part") != part))
        pages = urls.where(F.col("part") == part).withColumn("url", F.concat(F.lit("http://"), "host", "path"))
        # Columns with the names that the model itself uses stay as they are.
        pages = pages.withColumn("features", F.lit("mine")).withColumn("letters", F.lit(7))
        found = url_filter.judge_urls(pages, model, rules=[]).collect()
        assert all(r.features == "mine" and r.letters == 7 for r in found)
        right += sum((r.verdict == "block") == bool(r.label) for r in found)
    assert right / urls.count() > 0.85
    assert url_filter.judge_urls(pages.limit(0), model).collect() == []
