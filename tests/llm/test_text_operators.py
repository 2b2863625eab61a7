"""Corpus operators against brute force, exact round trips and planted cases, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from routeseq.llm import bpe, chat, corpus_tables, decontamination, fingerprints, html_text, licenses, pii, toxicity, warc
from routeseq.llm.near_duplicates import near_duplicates
from tests.conftest import data_dir, spark

WORDS = [f"w{i}" for i in range(400)]


def docs_of(spark, texts):
    """Documents with a column whose name clashes with added ones, and one with nulls only."""
    rows = [(i, t, "kept", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, evidence string, nothing string")


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = corpus_tables.tokenizer_path()
    texts = [None, "", " ", "it's  we'll\n\n 's", "a<|endoftext|>b", "é中😀​\x1c", "x" * 50_000, " don't 'tis ''s 12ab", "same", "same"]
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs_of(spark, texts), path), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "") and found[i].n_tokens == len(found[i].ids)
    assert bpe.encode(docs_of(spark, texts).limit(0), path).count() == 0


def test_bpe_uses_its_words_beside_special_tokens():
    import pyarrow as pa

    from routeseq.llm.arrays import runs

    table = bpe.WordTable(corpus_tables.tokenizer_path())
    texts = ["some plain words", "", "a<|endoftext|>b", "\u0378", "more plain words", "<|endof", "text|>"]
    [(_, _, data, offsets)] = runs(pa.array(texts))
    ids, sizes = table.encode_run(data, offsets)
    expected = [table.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]
    assert table.used > 0


def test_near_duplicates_equal_brute_force(spark):
    base = WORDS[:120]
    copies = [" ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(10, 110, 5)]
    passage = " ".join(WORDS[200:260])
    texts = [None, "", " \n", "one", "ONE", "two words", " ".join(base), *copies, " ".join(base).upper()]
    texts += [f"{passage} {' '.join(f'own{i}x{j}' for j in range(40))}" for i in range(30)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs_of(spark, texts), width=3, similarity=0.85).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_leaks_are_found_exact_and_edited(spark):
    item = " ".join(WORDS[i * 7 % 400] + "abc"[i % 3] * (i % 5) for i in range(40))
    edited = item.replace(item.split()[11], "changed").replace(item.split()[25] + " ", "")
    clean = " ".join(WORDS[300:380])
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "")], "item_id int, text string")
    found = decontamination.find_leaks(docs_of(spark, [None, "", clean, f"{clean} {item} {clean}", item.upper(), f"{clean}\n{edited}"]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 1), (4, 1), (5, 1)}
    assert decontamination.find_leaks(docs_of(spark, [item]), benchmark.limit(0)).count() == 0


def test_leaks_are_found_after_long_words(spark):
    item = " ".join(f"{w}é" for w in WORDS[100:120])
    long = " ".join(f"https://example.org/{'x' * n}" for n in range(40, 60))
    texts = [f"{long} {item} {long}", f"{'A' * 100_000} {item}\n\n{'B' * 100_000}", f"{long}   {item.replace(' ', '  ' * 40)}"]
    found = decontamination.find_leaks(docs_of(spark, texts), spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.distance) for r in found) == [(0, 0), (1, 0), (2, 0)]
    for r in found:
        assert " ".join(texts[r.doc_id].encode()[r.start : r.end].decode().split()) == item


def test_short_items_are_found_in_mid_text(spark):
    items = spark.createDataFrame([(1, "Photosynthesis"), (2, "Blue whale."), (3, "Treaty of Utrecht")], "item_id int, text string")
    around = " ".join(WORDS[:50])
    texts = [f'{around} "photosynthesis", {around}', f"{around} the blue whale {around}", f"{around} (Treaty of\nUtrecht) {around}", f"{around} treaty of", f"utrecht {around}"]
    found = decontamination.find_leaks(docs_of(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 3)]


def edited(text, share, rng):
    """``text`` with so many of its signs replaced, left out or doubled."""
    signs = list(text)
    for i in rng.sample(range(len(signs)), int(share * len(signs))):
        signs[i] = rng.choice([rng.choice("etaoinsr的是不了"), "", signs[i] * 2])
    return "".join(signs)


def test_recall_of_edited_items(spark):
    # Invented items, in Latin letters and in a script without blanks, each with edits all over it.
    rng = random.Random(8)
    chinese = "的一是不了在人有我他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可她里后小么"
    items = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(40)) for _ in range(40)]
    items += ["".join(rng.choices(chinese, k=120)) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for share in (0.0, 0.06, 0.1, 0.15, 0.19):
        texts = [f"{chinese}, {edited(item, share, rng)}{chinese} and so on" for item in items]
        leaked = [de_distance(item, text) <= 0.2 * len(item) for item, text in zip(items, texts)]
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs_of(spark, texts), benchmark).collect()}
        for part in (range(40), range(40, 80)):
            due = [i for i in part if leaked[i]]
            assert len(due) > 30 and sum((i, i) in found for i in due) >= 0.9 * len(due), share
        assert all(i == j for i, j in found)


def de_distance(item, text):
    """The least edit distance between ``item`` and any stretch of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)


def test_exact_copies_with_other_white_space(spark):
    item = " ".join(WORDS[10:50])
    texts = [item.replace(" ", "\u00a0"), item.replace(" ", "\u3000\n"), item.replace(" ", "\u2009 \t")]
    found = decontamination.find_leaks(docs_of(spark, texts), spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert {(r.doc_id, r.distance) for r in found} == {(0, 0), (1, 0), (2, 0)}


def test_conversations_fold_and_come_back(spark):
    tricky = "\\### a: </turn> #### \\\\"  # made up for the test
    events = [
        (1, 0, "message", None, "user", tricky),
        (1, 1, "message", None, "assistant", "Hel"),
        (1, 2, "delta", None, None, "lo"),
        (1, 3, "regenerate", 1, None, None),
        (1, 4, "delta", None, None, tricky),
        (1, 5, "edit", 0, None, "first " + tricky),
        (1, 6, "edit", 9, None, "nobody"),
        (2, 0, "delta", None, None, "alone"),
        (None, 0, "message", None, None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq int, kind string, target int, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(log)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "first " + tricky), ("assistant", tricky)]
    assert back[1].loss_text == tricky and back[2].loss_text == "alone"
    assert [tuple(t) for t in back[None].turns] == [("", "")]


def test_long_conversations_are_handed_on_early(spark, monkeypatch):
    monkeypatch.setattr(chat, "BATCH_CHARS", 50)
    log = spark.range(60).selectExpr("id % 20 as conv_id", "id as seq", "'message' as kind", "null as target", "'user' as role", "repeat(id, 20) as text")
    found = {r.conv_id: [t.text for t in r.turns] for r in chat.read_back(chat.format_conversations(log)).collect()}
    assert found == {c: [str(i) * 20 for i in (c, c + 20, c + 40)] for c in range(20)}


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = ["a b c\nd e f", "d e f\na b c", "a b c", "d e f", None, "", "a b c\nd e g"]
    lanes = fingerprints.fingerprints(docs_of(spark, texts), ["doc_id"])
    got = {r.doc_id: r.lanes for r in lanes.collect()}
    assert got[0] == got[1] != got[6] and got[4] == got[5]
    both = lanes.filter("doc_id = 2").select(F.col("lanes").alias("a")).join(lanes.filter("doc_id = 3").select(F.col("lanes").alias("b")))
    row = both.select(fingerprints.plus("a", "b").alias("sum"), fingerprints.minus(fingerprints.plus("a", "b"), F.col("b")).alias("back")).first()
    assert row["sum"] == got[0] and row.back == got[2]


def test_toxicity_on_held_out_rows(spark):
    scored = corpus_tables.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.75 * (n[1, 1] + n[1, 0]) and n[0, 1] <= 0.02 * n[0, 0]


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = docs_of(spark, [None, "", "a b"])
    assert {r.toxicity for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()} == {0.5}


def test_personal_data_rules_and_redaction(spark):
    # Made-up addresses and numbers for the test.
    text = "é a.b@c.de, 10.0.0.255 and 1.2.3.999 call +1 (988) 555-2485 card 4111 1111 1111 1111 or 4111 1111 1111 1112"
    docs = docs_of(spark, [None, "", text, "1" * 60_000])
    spans = {(r.doc_id, r.kind, text[r.start : r.end]) for r in pii.find_spans(docs).filter("rule").collect()}
    assert spans == {(2, "email", "a.b@c.de"), (2, "ip", "10.0.0.255"), (2, "phone", "+1 (988) 555-2485"), (2, "card", "4111 1111 1111 1111")}
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[2] == "é <email>, <ip> and 1.2.3.999 call <phone> card <card> or 4111 1111 1111 1112" and clean[0] is None


def test_personal_data_that_the_rules_miss(spark):
    # Made-up addresses and numbers for the test.
    known = [f"Call +1 ({200 + i}) 555-{1000 + 7 * i} or write to user{i}@mail{i}.example.org today" for i in range(80)]
    wrong = [f"On 2021-03-{i % 28 + 1:02} it was {i}.{i + 25} of {1000 + i} by host 10.{300 + i}.1.{i}, see someone@home" for i in range(80)]
    missed = {"phone": "(415) 555-2671", "email": "jane.doe (at) example (dot) org"}
    texts = [*known, *wrong, *(f"You reach us under {m} at any time" for m in missed.values())]
    spans = pii.find_spans(docs_of(spark, texts)).filter("not rule").collect()
    assert {(r.kind, texts[r.doc_id][r.start : r.end]) for r in spans} == set(missed.items())


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://www.b.org/x", "é\r\n\r\nWARC/1.1\r\n"), (2, "http://a.org", None), (3, None, ""), (4, "http://b.org/x", "same"), (9, "bad[url", "same")]
    captures = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured", F.lit("2024-01-01T00:00:00Z"))
    found = warc.archive(captures)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found.collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        refers = {2: 3, 4: 9}.get(page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[page] == ("revisit" if refers else "response", refers, len(data), digest)
    history = warc.capture_history(found).orderBy("range", "place").collect()
    assert [r.url_key for r in history] == sorted(r.url_key for r in history) and len(history) == 5


def test_archives_of_odd_captures(spark):
    row = "page_id long, url string, html string, captured string"
    assert warc.archive(spark.createDataFrame([], row)).count() == 0
    # No id, repeated rows, and one id with two payloads.
    pages = [(None, "http://a.org", "x", None), (None, None, None, None), (1, "u", "same", "t"), (1, "u", "same", "t"), (1, "u", "other", "t"), (2, "v", "same", "t")]
    found = warc.archive(spark.createDataFrame(pages, row)).collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found)
    assert got == [(0, "response", 0, 0), (0, "response", 0, 1), (1, "response", 0, 5), (1, "revisit", 2, 4), (1, "revisit", 2, 4), (2, "response", 0, 4)]


def test_archive_files_are_cut_by_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "concat(id, repeat('x', 1000)) as html", "'t' as captured")
    warc.write_archive(pages, f"{scratch}/warc")
    found = warc.read_archive(spark, f"{scratch}/warc").groupBy("file").agg(F.sum("payload_bytes").alias("held")).collect()
    assert len(found) >= 20 and max(r.held for r in found) < 3 * 20_000
    assert sum(r.held for r in found) == pages.selectExpr("sum(length(html))").first()[0]


def test_page_text_without_what_the_site_repeats(spark):
    page = '<nav>Menu</nav><div>Our shop &amp; team</div><div id="c"><p>Text <b>num</b>ber {}.<p>End</div><div class="comments">I agree</div>'
    article = "<html><header>Top</header><article><h1>A</h1>\n b&nbsp;<i>c</i>d<br>e<aside>x</aside><script>'</p>'</script></article><p>after"
    rows = [*((i, "http://h.org/a", page.format(i)) for i in range(8)), (90, "http://h.org/b", article), (91, None, None), (92, "http://h.org", "a < b <p")]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Text number 3." and texts[90] == "A b cd e" and texts[91] == "" and texts[92].startswith("a < b")


def test_page_text_that_few_or_copied_pages_share(spark):
    large = [(i, "http://large.org", f"<div>Our shop</div><div><h2>{'Summary' if i < 8 else f'Part {i}'}</h2><p>Text {i}</div>") for i in range(40)]
    copied = [(100 + i, "http://copied.org", "<div><p>The same on all copies</div>") for i in range(8)]
    pages = spark.createDataFrame(large + copied, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert texts[3] == "Summary Text 3" and texts[30] == "Part 30 Text 30"
    assert {texts[100 + i] for i in range(8)} == {"The same on all copies"}


def test_what_a_site_repeats_in_its_articles(spark):
    page = "<article><h2>Summary</h2><p>What only article {0} says, at some length</p><div>Write to our <b>editors</b></div><p>End {0}</article>"
    # Made-up versions of one article, which differ in a word.
    version = "<article><p>Version {}</p><p>All versions share this long paragraph</p></article>"
    rows = [*((i, "http://h.org", page.format(i)) for i in range(8)), *((100 + i, "http://versions.org", version.format(i)) for i in range(8))]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Summary What only article 3 says, at some length End 3"
    assert texts[103] == "Version 3 All versions share this long paragraph"


def test_article_sections_named_after_their_subject(spark):
    page = """<article><h1 id="cookie-recipes">Title</h1><section id="related-work"><h2 id="search-algorithms">Search</h2><p>One</section>
    <section id="login"><p class="social-effects">Two</section><div class="box comments">I agree</div><div id="sidebar">Links</div></article>"""
    pages = spark.createDataFrame([(1, "http://h.org", page)], "page_id long, url string, html string")
    assert html_text.extract_text(pages).first().text == "Title Search One Two"


def test_names_of_the_page_and_of_wrappers(spark):
    page = '<html><body class="single no-sidebar"><div id="wrap"><nav>Menu</nav><div class="post"><p>Text {}</div></div></body></html>'
    wrapped = page.replace('<div class="post"><p>Text {}</div>', "<article><p>Article {}</article>")
    rows = [(i, "http://h.org", (page if i % 2 else wrapped).format(i)) for i in range(40)]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # What encloses an article recurs on every page, but the article stays.
    assert texts == {i: f"{'Text' if i % 2 else 'Article'} {i}" for i in range(40)}


def test_comments_and_notices_with_compound_names(spark):
    page = """<article><p>One</p><div class="comment-list"><p>I agree</div><div id="cookieNotice">We use cookies</div><ul class="share-buttons"><li>Share</ul>
    <div class="related-work">Two</div><section class="notice-periods">Three</section><div class="ad-slot__inner">Buy</div></article>"""
    pages = spark.createDataFrame([(1, "http://h.org", page)], "page_id long, url string, html string")
    assert html_text.extract_text(pages).first().text == "One Two Three"


def test_own_columns_of_pages_and_documents_stay(spark):
    names = ["host", "page", "key", "pieces", "template", "done", "body_hash"]
    pages = spark.createDataFrame([(1, "http://h.org", "<p>Text", *names)], ["page_id", "url", "html", *names])
    assert html_text.extract_text(pages).first().asDict() == {"page_id": 1, "url": "http://h.org", "text": "Text", **{n: n for n in names}}
    # A made-up address for the test.
    names = ["body", "spans", "document", "span_key", "kind", "start"]
    docs = spark.createDataFrame([(1, "mail a.b@c.de", *names), (2, None, *names)], ["doc_id", "text", *names])
    rows = [r.asDict() for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert rows == [{"doc_id": i, "text": t, **{n: n for n in names}} for i, t in ((1, "mail <email>"), (2, None))]
    assert pii.redact(docs.limit(0)).count() == 0 and html_text.extract_text(pages.limit(0)).count() == 0


def test_long_lists_of_long_texts_are_compared_in_blocks(spark, monkeypatch):
    from routeseq.llm import near_duplicates as nd

    # Groups that share half of their words: lists stay open after the first comparison with a hub.
    common = " ".join(WORDS[:100])
    texts = [f"{common} {' '.join(f'g{g}w{i}' for i in range(90))} {' '.join(f'm{m}{g}x{i}' for i in range(4))}" for g in range(8) for m in range(6)]
    whole = {r.doc_id: r.component_id for r in nd.near_duplicates(docs_of(spark, texts)).collect()}
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 700)
    assert {r.doc_id: r.component_id for r in nd.near_duplicates(docs_of(spark, texts)).collect()} == whole == {i: i // 6 * 6 for i in range(48)}


def test_license_notices(spark):
    texts = [None, "", "I have a driving license and like it very much indeed.", "x\nLicensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 2."]
    found = {(r.doc_id, r.line_number, r.license) for r in licenses.find_licenses(docs_of(spark, texts)).collect()}
    assert found == {(3, 1, "Apache-2.0"), (4, 0, "GPL-2.0")}


def test_license_versions_are_told_apart(spark):
    lesser = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    use = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    third = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    expected = {
        lesser.format("2.1"): ["LGPL-2.1"],
        lesser.format("3"): ["LGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY 3.0.": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": [],
        use: ["BSD"],
        f"{use}\n1. One.\n2. Two.\n3. {third}": ["BSD", "BSD-3-Clause"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "# SPDX-License-Identifier: Apache-1.1": [],
    }
    found = licenses.find_licenses(docs_of(spark, list(expected))).orderBy("doc_id", "line_number").collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(expected))] == list(expected.values())


def test_license_notices_wrapped_commented_and_inline(spark):
    apache = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    mit = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 */"""
    free = "// This is free and unencumbered software released into the public\n// domain.\n"
    inline = f"{' '.join(WORDS)} Released under the MIT License. {' '.join(WORDS)} It is licensed under CC BY-SA 4.0, {' '.join(WORDS)}"
    texts = [apache, mit, free, inline, "Released under the BSD License.", "Released under the MIT License.\n" * 3]
    found = licenses.find_licenses(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.line_number, r.license) for r in found) == [
        (0, 2, "Apache-2.0"),
        (1, 1, "MIT"),
        (2, 0, "Unlicense"),
        (3, 0, "CC-BY-SA-4.0"),
        (3, 0, "MIT"),
        *((5, i, "MIT") for i in range(3)),
    ]
    assert {r.line for r in found if r.doc_id == 5} == {"Released under the MIT License."}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert out.filter("not restored").isEmpty() and 0.7 * docs.count() < out.count() < docs.count()


def test_spans_are_learned_from_all_proposals(spark, monkeypatch):
    # Made-up addresses, more than a sample of twenty thousand would hold.
    docs = docs_of(spark, [" ".join(f"{a}{b}@example.org" for a in "abcdefghij" for b in "abcdefghij")] * 250)
    kept = []
    monkeypatch.setattr(pii, "stored", lambda df, label, whole=pii.stored: kept.append(whole(df, label)) or kept[-1])
    pii.find_spans(docs).count()
    assert kept[-1].agg({"weight": "sum"}).first()[0] == 25_000
