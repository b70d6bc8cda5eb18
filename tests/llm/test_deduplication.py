"""Deduplication operators against brute force on small corpora with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from segmenta.llm import components, exact_dedup, line_dedup, ngram_join, substring_dedup
from tests.llm.corpus import WORD, documents, odd_rows, words


def near_copies(seed: int = 3) -> list[tuple]:
    """Texts, copies with a few words changed, and passages that several texts share."""
    rng = random.Random(seed)
    passage, rows = words(rng, 70), []
    for i in range(25):
        text = words(rng, rng.randint(1, 200))
        if i % 3 == 0:
            text[len(text) // 2 : len(text) // 2] = passage
        rows.append((i * 4, " ".join(text)))
        for k in range(rng.choice([0, 0, 1, 3])):
            copy = list(text)
            for _ in range(k * len(copy) // 90):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((i * 4 + k + 1, "\n".join(copy).upper() if k == 1 else " ".join(copy)))
    rng.shuffle(rows)
    return rows


def brute_classes(rows: list[tuple]) -> dict:
    sets = {}
    for i, text, *_ in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("part_sets", [4096, 7])
def test_near_duplicate_classes(spark, part_sets):
    rows = near_copies() + [r for r in odd_rows() if r[0] is not None]
    got = ngram_join.near_duplicate_classes(documents(spark, rows), part_sets).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_classes(rows)


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    assert ngram_join.near_duplicate_classes(documents(spark, [])).count() == 0
    got = ngram_join.near_duplicate_classes(documents(spark, [(None, "a b c d e f"), (5, "a b c d e f"), (None, "alone")]))
    assert sorted((r.component_id or -1) for r in got.collect()) == [-1, 5, 5]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 299), (299, 300)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {299: 299, 300: 299}


def test_passages_of_fifty_words_go_from_all_but_the_first(spark):
    rows = near_copies(5) + [r for r in odd_rows() if r[0] is not None]
    texts, seen, want = dict(r[:2] for r in rows), {}, {}
    for i in sorted(texts):
        w = WORD.findall(texts[i] or "")
        keep, own = [True] * len(w), [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        for k, g in enumerate(own):
            if g in seen:
                keep[k : k + 50] = [False] * 50
        seen |= {g: i for g in own if g not in seen}
        left = " ".join(x for x, k in zip(w, keep) if k)
        want[i] = (len(w), keep.count(False), hashlib.sha256(left.encode()).hexdigest())
    got = substring_dedup.remove_repeated_passages(documents(spark, rows)).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("h")).collect()
    assert len(got) == len(rows) and sum(x[1] for x in want.values()) > 100
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert substring_dedup.remove_repeated_passages(documents(spark, [])).count() == 0


def test_later_line_passages_go(spark):
    a, b, c, d, e = "first line", "second", "third", "fourth", "fifth"
    rows = [(1, "\n".join([a, b, c, d])), (2, "\n".join([e, a, b, c, d, e])), (3, "\n".join([a, b])), (4, "x\n\n\n\n\n\ny"),
            (5, "\n".join("zzzzzz")), (6, "\n".join([a, b, c, e]))] + odd_rows()
    got = line_dedup.remove_repeated_lines(documents(spark, rows)).select("row.doc_id", "kept_text", "n_lines", "n_removed").collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: (r.kept_text, r.n_removed) for r in got}
    assert kept[1] == (rows[0][1], 0) and kept[2] == (f"{e}\n{e}", 4) and kept[3] == (rows[2][1], 0)
    assert kept[4] == (rows[3][1], 0) and kept[5] == ("z\nz\nz", 3) and kept[6] == (e, 3)
    assert kept[900] == (None, 0) and kept[901] == ("", 0) and kept[903] == ("one line", 0) and kept[None][1] == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_groups_even_where_digests_are_equal(spark, scratch, digest):
    rows = [(4, "a b"), (3, "ab"), (2, "a  b"), (1, "ba"), (7, "a\tb "), (8, "ab ")] + odd_rows()
    documents(spark, rows).repartition(3).write.parquet(f"{scratch}/docs")
    got = exact_dedup.exact_groups(spark, f"{scratch}/docs", digest=digest).collect()
    squeeze = lambda text: "".join(WORD.findall(text or ""))
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), i is None, i or 0, i))
    want = sorted((str(i), str(min(groups[squeeze(t)])[3]), len(groups[squeeze(t)]), hashlib.sha256(squeeze(t).encode()).hexdigest()) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_state_goes_on_with_new_files(spark, scratch):
    documents(spark, [(5, "same"), (6, "other")]).write.parquet(f"{scratch}/docs")
    exact_dedup.update_state(spark, f"{scratch}/docs", f"{scratch}/state")
    documents(spark, [(2, "same"), (9, "new")]).write.mode("append").parquet(f"{scratch}/docs")
    state = exact_dedup.update_state(spark, f"{scratch}/docs", f"{scratch}/state").collect()
    assert sorted((r.keep_id, r.group_size) for r in state) == [(2, 2), (6, 1), (9, 1)]
