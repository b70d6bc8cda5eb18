"""Targets, quotas and draws of the source mix."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from segmenta.llm import source_mix
from tests.llm.corpus import documents, odd_rows


def brute_targets(sizes: dict, weights, most: float) -> dict:
    """Share by weight, cut at the limit, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(full.values())


def corpus(seed: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    many = {"a": 10, "b": 400, "c": 900, "é": 60, "z": 300, None: 200}
    return [(i, "w " * rng.randint(0, 60), s) for i, s in enumerate(s for s, n in many.items() for _ in range(n))]


def test_words_taken_meet_the_targets(spark):
    rows = corpus()
    got = source_mix.words_taken(documents(spark, rows)).collect()
    sizes, taken, source = {}, {}, {r[0]: r[2] for r in rows}
    for r in got:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken <= 3 * r.size
    want = brute_targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    again = source_mix.words_taken(documents(spark, rows).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_quotas_split_exactly_and_at_random(spark):
    quotas = spark.createDataFrame([(1, 1000), (2, 37), (3, 0), (4, 500)], "no int, owed long")
    rows = source_mix.split_quotas(quotas, 4, 9).collect()
    total = lambda key: {k: sum(r.quota for r in rows if r[key] == k) for k in {r[key] for r in rows}}
    assert total("no") == {1: 1000, 2: 37, 3: 0, 4: 500}
    assert set(total("shard").values()) <= {96, 97} and len(total("shard")) == 16
    assert len({r.quota for r in rows if r.no == 1}) > 3


def test_shards_keep_their_size_as_the_corpus_grows(spark):
    assert [source_mix.tree_levels(n) for n in (0, 10**9, 2 * 10**9 + 10**8, 16 * 10**12)] == [6, 6, 7, 19]
    rows = corpus()
    got = source_mix.words_taken(documents(spark, rows), levels=9).agg(F.sum("taken"), F.sum("size")).first()
    assert abs(got[0] - got[1]) <= 60 * 6


def test_mix_holds_the_rows_that_are_taken(spark):
    docs = documents(spark, corpus() + odd_rows())
    mixed = source_mix.mix(docs)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_copy"]
    words = mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0]
    assert words == source_mix.words_taken(docs).agg(F.sum("taken")).first()[0]
    assert source_mix.mix(documents(spark, [])).count() == 0
    assert source_mix.words_taken(documents(spark, [(1, None), (2, "")])).agg(F.sum("taken")).first()[0] == 0
