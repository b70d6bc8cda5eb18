"""Token alignment against plain Python over the public tokenizers, on small texts made for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from segmenta.llm import token_alignment as ta

ODD = ["", None, " ", "two  spaces", "a▁b", "<s> </s><unk> <|endoftext|> <0x41>", "\x00\x01\n\t\r", "日本語😀é", "é 　 x", "a" * 5000,
       "12345 6789.0", "Naïve café's they've", "﻿x", "1" + "ab" * 3000]


@pytest.fixture(scope="module")
def files():
    return ta.read_tokenizers(os.environ["TOKENIZER_DIR"])


def _plain(texts, files):
    """One row a text and the documents of each pair, token by token."""
    first = tokenizers.Tokenizer.from_str(files.first.decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files.second)
    letters = ta._byte_of_letter()
    names = {i: t for t, i in first.get_vocab().items()}
    held = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[(i, bytes(letters[c] for c in names[i])) for i in a],
                 [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        groups = []
        if text and all(b"".join(t for _, t in side) == whole for side in sides):
            ends = []
            for side in sides:
                at, own = 0, []
                for _, token in side:
                    at += len(token)
                    own.append(at)
                ends.append(own)
            common = sorted(set(ends[0]) & set(ends[1]))
            groups = [[[i for (i, _), e in zip(side, own) if low < e <= high] for side, own in zip(sides, ends)]
                      for low, high in zip([0, *common], common)]
        held.append(groups)
    counts = Counter(p for groups in held for p in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = []
    for groups in held:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows, counts


@pytest.mark.parametrize("most_sent", [ta.MOST_SENT, 0])
def test_same_links_as_plain_alignment(spark, files, most_sent, monkeypatch):
    rng = random.Random(1)
    words = ["".join(rng.choices(["a", "é", "tion", "qu", "ß", "er", "日", "the"], k=rng.randint(1, 5))) for _ in range(60)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    texts += texts[-3:]
    monkeypatch.setattr(ta, "SLICE_BYTES", 700)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, pairs string")
    got = ta.align_tokenizers(docs, files, most_sent)
    rows, counts = _plain(texts, files)
    assert [tuple(r)[1:] for r in got.documents.orderBy("doc_id").collect()] == rows
    assert {(r.a, r.b): r.n for r in got.pairs.collect()} == counts


def test_no_documents(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    got = ta.align_tokenizers(none, files)
    assert got.documents.count() == got.pairs.count() == 0
    got = ta.align_tokenizers(spark.createDataFrame([(None, None)], none.schema), files)
    assert [tuple(r) for r in got.documents.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
