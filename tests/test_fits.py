"""The fits, profiles and reports over whole tables against a plain NumPy k-means."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from segmenta.functions.text import normalize_categories
from segmenta.operators import seeding
from segmenta.plans import single_fit, sweep, tables


def plain_kmeans(x, start, metric="EU", by_error=False, max_iter=20, tol=0.01):
    """Final centres, the cluster of every point in the last iteration, iterations, converged and the last error."""
    centres, last = dict(start), None
    for turn in range(1, max_iter + 1):
        ids = np.array(sorted(centres))
        gap = x[:, None] - np.array([centres[i] for i in ids])[None]
        label = ids[(np.abs(gap).sum(-1) if metric == "MH" else np.sqrt((gap**2).sum(-1))).argmin(1)]
        means = {int(i): x[label == i].mean(0) for i in ids if (label == i).any()}
        error = sum(((x[label == i] - m) ** 2).sum() for i, m in means.items())
        new = {i: np.floor(m * 1e6 + 0.5) / 1e6 for i, m in means.items()}
        if by_error:
            done = last is not None and abs(last - error) <= 1e-9 * last
        else:
            done = len(new) == len(centres) and sum(((new[i] - centres[i]) ** 2).sum() for i in new) < tol
        centres, last = new, error
        if done:
            break
    return centres, label, turn, done, last


@pytest.fixture(scope="module")
def points(spark, small_tables):
    return tables.points(spark, small_tables).orderBy("line_id").collect()


@pytest.fixture(scope="module")
def features(points):
    return np.array([(p.rating, p.popularity) for p in points])


@pytest.fixture(scope="module")
def seeds(spark, small_tables):
    return seeding.seed_centres(tables.points(spark, small_tables, tables.SEED_COLUMNS), 6)


def top(points, label, cluster, of, n=None):
    """The values of a cluster with their counts, most frequent first."""
    counts = Counter(v for p, own in zip(points, label) if own == cluster for v in of(p))
    return sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:n]


def expected_profile(points, label, categories=None):
    kinds = (("category", lambda p: p.categories, categories), ("city", lambda p: [p.city], 5), ("state", lambda p: [p.state], 5))
    return {(int(c), kind, i + 1): found for c in set(label) for kind, of, n in kinds for i, found in enumerate(top(points, label, c, of, n))}


def assert_clusters(rows, centres, label):
    assert sorted(r.cluster_id for r in rows) == sorted(centres)
    for r in rows:
        assert (r.rating, r.popularity) == pytest.approx(tuple(centres[r.cluster_id]), abs=2e-6)
        assert r.size == (label == r.cluster_id).sum()


def test_single_fit_and_its_profile(spark, small_tables, points, features, seeds):
    centres, label, turns, done, _ = plain_kmeans(features, {i: seeds[i] for i in range(4)})
    (fit,) = single_fit.fit_kmeans(spark, small_tables).collect()
    assert (fit.iterations, fit.converged, fit.effective_k) == (turns, done, len(centres))
    assert fit.sse == pytest.approx(((features - np.array([centres[i] for i in label])) ** 2).sum(), rel=1e-6)
    want = expected_profile(points, label)
    got = single_fit.cluster_profile(spark, small_tables).collect()
    assert {(r.cluster_id, r.dimension, r["rank"]): (r.value, r.n) for r in got} == want
    blocks = {r.cluster_id: r.text.split("\n\n") for r in single_fit.cluster_report_text(spark, small_tables).collect()}
    assert set(blocks) == set(centres)
    for i, (head, *sections) in blocks.items():
        assert head.split("\n")[1] == f"Cluster Size: {(label == i).sum()}"
        for kind, section in zip(("category", "city", "state"), sections, strict=True):
            assert section.split("\n")[1:] == [f"{v}: {n}" for (c, k, _), (v, n) in want.items() if (c, k) == (i, kind)]


def test_one_fit_for_each_k(spark, small_tables, features, seeds):
    rows = single_fit.fit_each_k(spark, small_tables).collect()
    assert {r.k for r in rows} == {2, 3, 4, 5, 6}
    for k in range(2, 7):
        centres, label, *_ = plain_kmeans(features, {i: seeds[i] for i in range(k)})
        assert_clusters([r for r in rows if r.k == k], centres, label)


def test_sweep_winners_profiles_and_reports(spark, small_tables, points, features, scratch):
    best = {}
    for run in next(tables.runs(spark, small_tables)):
        centres, label, *_, error = plain_kmeans(features, run.centres, run.metric, by_error=True, max_iter=100)
        best[run.k] = min(best.get(run.k, (np.inf,)), (float(f"{error:.9g}"), run.run_id, centres, label), key=lambda b: b[:2])
    rows = sweep.kmeans_sweep(spark, small_tables, output_dir=scratch).collect()
    assert {r.k: r.run_id for r in rows} == {k: b[1] for k, b in best.items()}
    profile = sweep.sweep_profile(spark, small_tables).collect()
    texts = {r.k: r.text for r in sweep.sweep_report_text(spark, small_tables).collect()}
    assert set(texts) == set(best)
    for k, (_, run_id, centres, label) in best.items():
        assert_clusters([r for r in rows if r.k == k], centres, label)
        assert {(r.cluster_id, r.dimension, r["rank"]): (r.value, r.n) for r in profile if r.k == k} == expected_profile(points, label, 5)
        assert texts[k].startswith(f"k={k}: run {run_id}, {len(centres)} clusters\n")
        assert all(f"Cluster Size: {(label == i).sum()}\n" in texts[k] for i in centres)


def test_a_fit_on_the_sample_covers_all_points(spark, small_tables, features):
    rows = single_fit.sample_fit_kmeans(spark, small_tables).collect()
    ids = np.array([r.cluster_id for r in rows])
    label = ids[((features[:, None] - np.array([(r.rating, r.popularity) for r in rows])[None]) ** 2).sum(-1).argmin(1)]
    for r in rows:
        own = features[label == r.cluster_id]
        assert r.full_size == len(own) and (r.full_mean_rating, r.full_mean_popularity) == pytest.approx(tuple(own.mean(0)))


def test_listing_categories_in_the_joined_form(spark):
    rows = spark.createDataFrame([("A, B,C, ",), ("",), (None,)], "categories string")
    assert [r[0] for r in rows.select(normalize_categories("categories")).collect()] == ["A@B,C@", "", None]
