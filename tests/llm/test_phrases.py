"""Phrase mining against plain counting, on small texts made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from segmenta.llm import phrases
from tests.llm.corpus import words

SCHEMA = "text string, lang string, n int, phrase string, size int, score int"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], SCHEMA)


def _plain(rows, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.update((lang, *w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang in totals:
        mine = {p[1:]: n for p, n in counts.items() if p[0] == lang}
        some = {p: a for p, a in mine.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in some.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in some.items()):
                continue
            score, _, left, right = min((2000000 * a // (mine[p[:k]] + mine[p[k:]]), k, mine[p[:k]], mine[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("range_chars,held", [(phrases.RANGE_CHARS, phrases.HELD), (3000, 700), (300, 60)])
def test_same_phrases_as_plain_counting(spark, range_chars, held):
    rng = random.Random(range_chars)
    vocabulary = words(rng, 25) + ["A", "É", "\x01", "a b", "日本"]
    rows = [("".join(rng.choice(vocabulary) + rng.choices([" ", "\t  ", ". ", ",", "\x0b"], [20, 3, 1, 1, 1])[0] for _ in range(rng.randint(1, 90))),
             rng.choice(["en", "en", "en", "de", None, "a\nb"])) for _ in range(250)]
    rows += [("one common line of five words.", "en")] * 150 + [(None, "en"), ("", None), (" .\t", "fr"), ("w " * 3000, "de"), ("x" * 30_000, "en")]
    got = phrases.collocations(_docs(spark, rows), least=8, most=60, range_chars=range_chars, held=held).collect()
    want = _plain(rows, 8, 60)
    assert sorted(tuple(r) for r in got) == want and len(want) > 50


def test_words_of_pieces():
    got, left, text = phrases.split_words(phrases.pa.array(["", "A b. c", "d", "..", "e,f G\th", " "]))
    assert (got.to_pylist(), left.tolist(), text.tolist()) == (list("abcdefgh"), [2, 1, 1, 1, 1, 3, 2, 1], [1, 1, 1, 2, 4, 4, 4, 4])


def test_quicksort_counts_weighted_suffixes():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 4, 500) for _ in range(3)]
    numbers = rng.integers(1, 5, 500)
    want = Counter()
    for *w, n in zip(*columns, numbers):
        for k in range(1, 4):
            if all(w[:k]):
                want[tuple(int(x) for x in w[:k])] += int(n)
    assert dict(phrases.frequent(columns, numbers, 20)) == {p: n for p, n in want.items() if n >= 20}


def test_no_phrases(spark):
    assert phrases.collocations(_docs(spark, [])).count() == 0
    assert phrases.collocations(_docs(spark, [("a b c", "en"), (None, None)])).count() == 0
