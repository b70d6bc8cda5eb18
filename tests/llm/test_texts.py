"""Toxicity, page text, licenses, benchmark leaks and the language model on small rows made for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmenta.llm import decontamination, html_text, kneser_ney, license_scan, toxicity
from tests.llm.corpus import WORD, documents, odd_rows, words


def test_toxicity_on_documents_held_out(spark):
    # made-up "bad" words stand for insults
    rng = random.Random(1)
    common, bad = words(rng, 2000), ["badone", "badtwo", "badthree"]
    rows = [(i, " ".join(rng.choices(common, k=40) + (rng.sample(bad, 1 + i // 2 % 3) if i % 2 else []))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, rows), labels)
    assert model.thresholds == sorted(model.thresholds) and set(bad) <= set(model.weights)
    got = toxicity.score_toxicity(documents(spark, rows + odd_rows()), model).select("row.doc_id", "severity", "toxic").collect()
    new = [r for r in got if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum(r.toxic for r in new if r.doc_id % 2 == 0) <= 2
    assert sum(r.toxic for r in new if r.doc_id % 2) >= 35
    mean = [np.mean([r.severity for r in new if r.doc_id % 2 and r.doc_id // 2 % 3 == k]) for k in range(3)]
    assert mean[0] < mean[2]
    assert all(r.severity == 0 and not r.toxic for r in got if r.doc_id in (900, 901, 902))
    assert len(got) == len(rows) + len(odd_rows())
    nothing = toxicity.fit(documents(spark, rows), labels.limit(0))
    assert toxicity.score_toxicity(documents(spark, rows), nothing).where("toxic").count() == 0


def test_only_near_copies_are_left_out_of_a_fit():
    rng = random.Random(3)
    common = words(rng, 30)  # so few that unrelated texts have most words in common
    texts = [" ".join(rng.choices(common, k=60)) for _ in range(300)]
    copies = [t + " and a few words more" for t in texts[:40]]
    keep = toxicity.first_of_copies(np.array([toxicity.signature(t) for t in texts + copies]))
    assert keep[:300].all() and not keep[300:].any()


PAGES = [
    ("<html><body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>Some &amp; more\n text<br>here.<p>Second <b>part</b>"
     "</article><footer>&copy; someone</footer>", "Title\nSome & more text here.\nSecond part"),
    ("<body><div class='site-header'>Site name</div><div id=main><p>" + "Long text of the article, part one. " * 5 + "</p><p>"
     + "And part two of it. " * 9 + "</p></div><div class=sidebar><p>Read also</p></div><ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
     "<div class='comment-list'><p>I disagree with all of this, and at length.</p></div></body>",
     " ".join(["Long text of the article, part one."] * 5) + "\n" + " ".join(["And part two of it."] * 9)),
    ("<article><p>Kept<script>var a='</p>';</script></p><form>Mail <input></form><aside>Ad</aside></article>", "Kept"),
    ("plain text only", "plain text only"), ("<p>cut off <b", "cut off"), ("", ""), (None, ""), ("<body><script>x()</script></body>", ""),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAGES)], "page_id int, html string")
    got = pages.select("page_id", html_text.extract_text(F.col("html")).alias("text")).collect()
    assert {r.page_id: r.text for r in got} == {i: t for i, (_, t) in enumerate(PAGES)}


def test_article_in_wrapped_sections():
    text = [[f"Section {i}, paragraph {k}: " + "some words of the article, " * 6 + "end." for k in range(5)] for i in range(3)]
    rows = "".join("<div class=row><div class=col>" + "".join(f"<p>{p}</p>" for p in section) + "</div></div>" for section in text)
    links = "<div><ul>" + "<li><a href=x>Another page</a></li>" * 9 + "</ul></div>"
    assert html_text.main_text(f"<body>{links}<div class=content>{rows}</div>{links}</body>") == "\n".join(p for section in text for p in section)


def test_deeply_nested_page():
    assert html_text.main_text("<div>" * 100_000 + "deep" + "</span>" * 100_000) == "deep"


@pytest.mark.parametrize("page,text", [
    ("<body><ul><li class='nav-item'>Home<li class='nav-item'>About</ul><article><p>Text of it.</article>", "Text of it."),
    ("<article><p class='notice'>Read this first<p>Text of it.<p>More.</article>", "Text of it.\nMore."),
    ("<body><form action=x><input><article><h1>Title</h1><p>Text of it.</p><form>Mail <input></form></article></form>", "Title\nText of it."),
    ("<article><h2 id='share-prices'>Prices</h2><section id='related-work'><p>Text with <math><mi>x</mi></math>.</p></section></article>", "Prices\nText with x."),
    ("<main><article>" + "<p>One more sentence of a longer article.</p>" * 5 + "</article><div><h2>More stories</h2><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div></main>",
     "\n".join(["One more sentence of a longer article."] * 5)),
])
def test_parts_that_belong_to_the_article(page, text):
    assert html_text.main_text(page) == text


def test_license_notices(spark):
    rows = [(1, "text\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "licensed under CC BY-NC 4.0"),
            (3, "This work is licensed under the GNU General Public License, version 2."), (4, "A driving licence is needed."),
            (5, "This text is licensed under the GNU General Public License, version 3.")] + odd_rows()
    got = license_scan.scan_licenses(documents(spark, rows)).select("row.doc_id", "notices").collect()
    found = {r.doc_id: [(n.license, n.missing, n.added) for n in r.notices] for r in got}
    assert found[1] == [("Apache-2.0", [], [])] and found[2] == [("CC-BY-NC-4.0", [], [])] and found[3] == [("GPL-2.0", [], [])]
    assert found[4] == [] and found[5] == [("GPL-3.0", ["work"], ["text"])] and found[900] == [] and len(got) == len(rows)


def test_license_headers_texts_and_tags():
    scanner, texts = license_scan.Scanner(), license_scan.license_texts()
    gnu = ("{0} This program is free software: you can redistribute it and/or modify\n{0} it under the terms of the GNU {1} as published by\n"
           "{0} the Free Software Foundation, either version {2} of the License, or\n{0} (at your option) any later version.\n")

    def found(text):
        return [n["license"] for n in scanner.notices(text)]

    for name, title, version in (("GPL-2.0", "General Public License", 2), ("LGPL-3.0", "Lesser General Public License", 3),
                                 ("AGPL-3.0", "Affero General Public License", 3)):
        header = gnu.format("#", title, version)
        assert found("x = 1\n" + header + "y = 2") == found(header.replace("\n#", "")) == [name]
    assert found("// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) */ more") == ["MIT", "GPL-2.0"]
    assert found("Released under the MIT License. All rights reserved. Some words. Licensed under CC BY 4.0.") == ["MIT", "all-rights-reserved", "CC-BY-4.0"]
    for name, text in texts.items():
        assert found("Some words before.\n" + text + "\nSome words after.") == [name]
    assert found(texts["MIT"] + "\nwords between " * 20 + texts["ISC"]) == ["MIT", "ISC"]
    assert found("It is a public right to ask for permission and a licence.") == []


def test_the_license_that_saves_most_bytes_wins():
    texts = {"Long-1": "you may copy this work and share it with all who ask for it as long as this very text goes along",
             "Short-1": "you may copy this work and share it"}
    scanner = license_scan.Scanner({name: (text,) for name, text in texts.items()}, texts)
    for name, text in texts.items():
        (notice,) = scanner.notices("Before. " + text + ". After.")
        assert notice["license"] == name and notice["missing"] == notice["added"] == []
        assert notice["saved"] == scanner.saved(notice["notice"], name)[1] > 0
        assert scanner.saved(notice["notice"], name)[0] == max(scanner.saved(notice["notice"], other)[0] for other in texts)


def test_benchmark_texts_with_edits(spark):
    rng = random.Random(2)
    item = " ".join(words(rng, 40))
    edited = item[:30] + item[33:90] + "xy" + item[90:]
    far = "".join(c if i % 4 else "#" for i, c in enumerate(item))
    rows = [(1, "before " + item + " after"), (2, "x " * 300 + edited.replace(" ", "\n ")), (3, far), (4, item[: len(item) // 2])] + odd_rows()
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short"), (None, item), (10, " ".join(words(rng, 30)))], "item_id long, text string")
    for pass_chars in (decontamination.PASS_CHARS, 10):
        got = decontamination.find_leaks(documents(spark, rows), benchmark, pass_chars=pass_chars).select("row.doc_id", "leaks").collect()
        found = {r.doc_id: [tuple(x) for x in r.leaks] for r in got}
        assert found[1] == [(7, 0)] and found[2] == [(7, 5)] and len(got) == len(rows)
        assert not any(v for k, v in found.items() if k not in (1, 2))
    # half an item, cut off by the end of the last text, is no match
    index = decontamination.build_index([(7, item)])
    assert [decontamination.matches(["x" * n + item[: len(item) * k // 8]], index) for n in (0, 50) for k in range(1, 8)] == [[[]]] * 14
    assert decontamination.find_leaks(documents(spark, rows), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_parts_of_benchmark_texts(spark):
    rng = random.Random(5)
    item, other = " ".join(words(rng, 80)), " ".join(words(rng, 80))
    rows = [(1, "before " + item[100:250] + " after"), (2, item), (3, other), (4, item[:40])]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, rows), benchmark).select("row.doc_id", "leaks", "parts").collect()}
    (part,) = got[1].parts
    assert got[1].leaks == [] and part.item_id == 7 and 90 <= part.first <= 132 and 218 <= part.first + part.length <= 260
    assert len(got[2].leaks) == 1 and not (got[2].parts or got[3].parts or got[4].parts)


def test_language_model(spark):
    rng = random.Random(4)
    chain = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = []
    for i in range(300):
        w = [rng.randrange(40)]
        for _ in range(60):
            w.append(rng.choice(chain[w[-1]]))
        rows.append((i, " ".join(f"W{x}" for x in w)))
    rows += [r for r in odd_rows() if r[0] is not None]
    got = {r.doc_id: r for r in kneser_ney.score_held_out(documents(spark, rows)).collect()}
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + [None] for i, t, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if zlib.crc32(str(i).encode()) % 5 != 1 for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, r in got.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(i).encode()) % 5 == 1, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[i]))
    new = [r for i, r in got.items() if r.held_out and i < 300]
    assert sum(r.score for r in new) > 0.6 * sum(r.base_score for r in new)


def test_counts_beyond_32_bits(scratch):
    words = np.array([5, 1 << 60], np.uint64)
    kneser_ney._write(scratch, "words-0", words, np.array([1, 2]), np.array([5_000_000_000, 3]))
    found = kneser_ney.Arrays(kneser_ney.Model(scratch, 1), "words", 2).look_up(words)
    assert found.tolist() == [[1, 2], [5_000_000_000, 3]]


def test_probabilities_of_all_words_sum_to_one(spark, scratch):
    text = "a b a c a b d e a b c d a a b e f g a h i b b c"
    model = kneser_ney.train(documents(spark, [(1, text), (2, "a b j k"), (3, None)]), f"{scratch}/model")
    scorer = kneser_ney.Scorer(model)
    (known,) = kneser_ney.hashed_words(pa.array([" ".join(sorted(set(text.split()) | {"j", "k"}))]))
    every = np.append(known.hashes, [kneser_ney.END, np.uint64(12345)])  # the last one is unknown
    for context in (*known.hashes[:3], kneser_ney.START, np.uint64(999)):
        assert scorer.tokens(np.full(len(every), context), every)[0].sum() == pytest.approx(1)
    empty = kneser_ney.train(documents(spark, []), f"{scratch}/none")
    assert kneser_ney.Scorer(empty).documents(pa.array(["x y"])).to_pylist()[0]["n_known"] == 0
