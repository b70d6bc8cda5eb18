"""Assignment, Lloyd iterations, the single fit and the sweep on small points."""

from __future__ import annotations

import numpy as np
import pytest

from segmenta.functions.distance import EUCLIDEAN, MANHATTAN
from segmenta.operators import lloyd
from segmenta.operators.assign import assign_nearest, assign_runs
from segmenta.plans import sweep, tables
from segmenta.sources.runs import Run


def features_frame(spark, pairs):
    return spark.createDataFrame([(i, float(x), float(y), 0) for i, (x, y) in enumerate(pairs)],
                                 "line_id long, rating double, popularity double, review_count int")


SIX = [(1.0, 1.0), (2.0, 1.0), (1.5, 2.5), (4.0, 8.0), (5.0, 8.0), (4.5, 11.0)]


def test_metric_changes_the_nearest_centre(spark):
    df = features_frame(spark, [(0, 0)])
    centres = {0: (3.0, 3.0), 1: (0.0, 5.0)}
    assert assign_nearest(df, centres, EUCLIDEAN).first()["cluster_id"] == 0
    assert assign_nearest(df, centres, MANHATTAN).first()["cluster_id"] == 1


def test_ties_go_to_the_lowest_cluster_id(spark):
    df = features_frame(spark, [(1.5, 1.0)])
    assert assign_nearest(df, {0: (1.0, 1.0), 1: (2.0, 1.0)}).first()["cluster_id"] == 0
    assert assign_nearest(df, {3: (2.0, 1.0), 5: (2.0, 1.0)}).first()["cluster_id"] == 3
    many = assign_runs(df, [Run(7, 2, EUCLIDEAN, {0: (2.0, 1.0), 1: (2.0, 1.0)}),
                            Run(8, 2, MANHATTAN, {2: (1.0, 1.0), 4: (2.0, 1.0)})])
    assert sorted((r["run_id"], r["cluster_id"]) for r in many.collect()) == [(7, 0), (8, 2)]


def test_single_fit_follows_the_iterations(spark):
    df = features_frame(spark, SIX)
    fit = lloyd.fit_runs_together(df, [Run(0, 2, EUCLIDEAN, {0: (1.0, 1.0), 1: (2.0, 1.0)})],
                                  stop=lloyd.STOP_MOVEMENT, max_iter=20, tol=0.01)[0]
    assert fit.iterations == 3 and fit.converged
    assert fit.centres == {0: (1.5, 1.5), 1: (4.5, 9.0)}
    assert fit.sse_history[0] == pytest.approx(60.4375)
    assert fit.sse_history[1] == pytest.approx(8.5)
    assert fit.sse == pytest.approx(8.5)
    assert {c: s.size for c, s in fit.clusters.items()} == {0: 3, 1: 3}


def test_first_iteration_movement(spark):
    df = features_frame(spark, SIX)
    fit = lloyd.fit_runs_together(df, [Run(0, 2, EUCLIDEAN, {0: (1.0, 1.0), 1: (2.0, 1.0)})],
                                  stop=lloyd.STOP_FIXED, max_iter=1)[0]
    assert fit.centres == {0: (1.25, 1.75), 1: (3.875, 7.0)}
    assert fit.movement == pytest.approx(40.140625)


def test_ten_point_demo(spark):
    df = features_frame(spark, [(i, i + 1) for i in range(1, 11)])
    fit = lloyd.fit_runs_together(df, [Run(0, 2, EUCLIDEAN, {0: (7.0, 8.0), 1: (2.0, 3.0)})],
                                  stop=lloyd.STOP_MOVEMENT, max_iter=20, tol=0.01)[0]
    assert fit.centres == {0: (7.5, 8.5), 1: (2.5, 3.5)}
    assert {c: s.size for c, s in fit.clusters.items()} == {0: 6, 1: 4}
    assert fit.sse == pytest.approx(45.0)


SWEEP_POINTS = [(1, 0), (2, 0), (1, 10), (2, 10)]
SWEEP_RUNS = [
    Run(0, 2, EUCLIDEAN, {0: (1.0, 0.0), 1: (2.0, 0.0)}),
    Run(1, 2, MANHATTAN, {0: (1.0, 0.0), 1: (1.0, 10.0)}),
    Run(2, 2, EUCLIDEAN, {0: (2.0, 0.0), 1: (2.0, 10.0)}),
    Run(3, 3, EUCLIDEAN, {0: (1.0, 0.0), 1: (2.0, 0.0), 2: (1.0, 10.0)}),
    Run(4, 3, EUCLIDEAN, {0: (1.0, 0.0), 1: (1.0, 10.0), 2: (5.0, 500.0)}),
]


def test_sweep_runs_and_winners(spark):
    fits = {f.run_id: f for f in sweep.fit_all(features_frame(spark, SWEEP_POINTS), SWEEP_RUNS)}
    assert fits[0].centres == {0: (1.0, 5.0), 1: (2.0, 5.0)} and fits[0].sse == pytest.approx(100.0)
    assert fits[1].centres == {0: (1.5, 0.0), 1: (1.5, 10.0)} and fits[1].sse == pytest.approx(1.0)
    assert fits[2].sse == pytest.approx(1.0)
    assert fits[3].centres == {0: (1.0, 0.0), 1: (2.0, 0.0), 2: (1.5, 10.0)} and fits[3].sse == pytest.approx(0.5)
    assert fits[4].effective_k == 2 and fits[4].sse == pytest.approx(1.0)
    assert all(f.converged for f in fits.values())
    best = sweep.winners(list(fits.values()))
    assert {k: f.run_id for k, f in best.items()} == {2: 1, 3: 3}


def test_unknown_metric_is_rejected(spark):
    with pytest.raises(ValueError):
        sweep.fit_all(features_frame(spark, SWEEP_POINTS), [Run(0, 2, "XX", {0: (1.0, 0.0), 1: (2.0, 0.0)})])


def _numpy_fit(x, centres, metric, max_iter=100, rel_tol=1e-9):
    """A plain in-memory fit with the sweep's rules, as a brute-force reference."""
    centres = dict(centres)
    history = []
    sizes = {}
    for t in range(1, max_iter + 1):
        ids = sorted(centres)
        c = np.array([centres[i] for i in ids])
        diff = x[:, None, :] - c[None, :, :]
        d = np.sqrt((diff ** 2).sum(-1)) if metric == EUCLIDEAN else np.abs(diff).sum(-1)
        label = np.array(ids)[d.argmin(axis=1)]
        new, sse, sizes = {}, 0.0, {}
        for i in ids:
            members = x[label == i]
            if len(members):
                mean = members.mean(axis=0)
                sse += ((members - mean) ** 2).sum()
                new[i] = tuple(float(v) for v in np.round(mean + 0.0, 6))
                sizes[i] = len(members)
        history.append(sse)
        centres = new
        if t >= 2 and abs(history[-1] - history[-2]) <= rel_tol * history[-1]:
            return centres, sizes, history, t, True
    return centres, sizes, history, max_iter, False


def test_batched_fit_matches_brute_force_and_separate_fits(spark, small_tables):
    pts = tables.points(spark, small_tables)
    runs = next(tables.runs(spark, small_tables))[:6]
    x = np.array([(r["rating"], r["popularity"]) for r in pts.select("rating", "popularity").collect()])
    together = {f.run_id: f for f in sweep.fit_all(pts, runs)}
    for run in runs:
        centres, sizes, history, iterations, converged = _numpy_fit(x, run.centres, run.metric)
        fit = together[run.run_id]
        assert fit.iterations == iterations and fit.converged == converged
        assert {c: s.size for c, s in fit.clusters.items()} == sizes
        for cid, centre in centres.items():
            assert fit.centres[cid] == pytest.approx(centre, abs=2e-6)
        assert fit.sse == pytest.approx(history[-1], rel=1e-9)
    alone = sweep.fit_all(pts, [runs[2]])[0]
    assert alone.centres == together[runs[2].run_id].centres
    assert alone.sse_history == pytest.approx(together[runs[2].run_id].sse_history, rel=1e-12)


def _numpy_single_fit(x, centres, max_iter=20, tol=0.01):
    """A plain in-memory single fit with the movement rule, as a brute-force reference."""
    centres = dict(centres)
    for t in range(1, max_iter + 1):
        ids = sorted(centres)
        c = np.array([centres[i] for i in ids])
        d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(-1))
        label = np.array(ids)[d.argmin(axis=1)]
        new, sizes = {}, {}
        for i in ids:
            members = x[label == i]
            if len(members):
                new[i] = tuple(float(v) for v in np.round(members.mean(axis=0), 6))
                sizes[i] = len(members)
        dropped = len(new) < len(centres)
        movement = sum(sum((a - b) ** 2 for a, b in zip(new[i], centres[i])) for i in new)
        centres = new
        if movement < tol and not dropped:
            return centres, sizes, t, True
    return centres, sizes, max_iter, False


def test_single_fit_matches_brute_force(spark, tables_01):
    from segmenta.operators.seeding import seed_centres
    from segmenta.plans import single_fit

    pts = tables.points(spark, tables_01)
    x = np.array([(r["rating"], r["popularity"]) for r in pts.select("rating", "popularity").collect()])
    centres, sizes, iterations, converged = _numpy_single_fit(x, seed_centres(pts, 4))
    fit = single_fit.fit_single(pts, 4)
    assert fit.iterations == iterations and fit.converged == converged
    assert {c: s.size for c, s in fit.clusters.items()} == sizes
    for cid, centre in centres.items():
        assert fit.centres[cid] == pytest.approx(centre, abs=2e-6)
    assert sum(sizes.values()) == len(x)


def test_runs_split_over_several_scans_fit_the_same(spark, small_tables):
    from segmenta.operators import lloyd

    pts = tables.points(spark, small_tables)
    runs = next(tables.runs(spark, small_tables))[:7]
    one_scan = lloyd.fit_runs_together(pts, runs)
    passes = []
    grouped = lloyd.fit_runs_together(pts, runs, runs_per_scan=3, on_pass=passes.append)
    for a, b in zip(one_scan, grouped):
        assert (a.run_id, a.iterations, a.converged, a.centres) == (b.run_id, b.iterations, b.converged, b.centres)
        assert a.sse_history == pytest.approx(b.sse_history, rel=1e-12)
    assert len(passes) == max(f.iterations for f in grouped)


def test_groups_of_points_give_the_clusters_of_single_points(spark):
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), int(c) if c else None) for a, b, c in zip(rng.normal(size=6000), rng.exponential(size=6000), rng.integers(0, 9, 6000))]
    rows += [(float(a), float(b), 1) for a in range(5) for b in range(5)] * 3
    points = spark.createDataFrame(rows, "rating double, popularity double, review_count int")
    # equal centres, a missing one, and ties between whole regions
    runs = [Run(0, 3, "EU", {0: (0.0, 1.0), 1: (0.0, 1.0), 3: (1.0, 0.5)}), Run(1, 2, "MH", {0: (0.0, 0.0), 1: (1.0, 1.0)}),
            Run(2, 4, "EU", {0: (-1.0, 0.2), 1: (1.0, 0.2), 2: (0.0, 3.0), 3: (4.0, 4.0)})]
    packed = lloyd.pack_points(points, extra_means=["review_count"])
    assert packed.count() < len(rows) / 50
    got = lloyd.lloyd_pass(packed, runs, extra_means=["review_count"])
    want = lloyd.cluster_stats(assign_runs(points, runs), ["run_id", "cluster_id"], extra_means=["review_count"]).collect()
    assert sum(map(len, got.values())) == len(want)
    for r in want:
        c = got[r.run_id][r.cluster_id]
        assert c.size == r["size"] and c.centre == pytest.approx((r.rating, r.popularity), abs=2e-6)
        assert (c.spread, c.extras["review_count"]) == pytest.approx((r.spread, r.avg_review_count), rel=1e-12)


def test_passes_need_no_more_tasks_when_there_are_more_shuffle_partitions(spark):
    rng = np.random.default_rng(5)
    points = spark.createDataFrame([(float(a), float(b)) for a, b in rng.normal(size=(6000, 2))], "rating double, popularity double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    packed = lloyd.pack_points(points).persist()
    try:
        assert packed.selectExpr("sum(whole.n)").first()[0] == 6000
        assert packed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        packed.unpersist()
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_best_labels_are_the_nearest_final_centres(spark, small_tables, scratch):
    pts = tables.points(spark, small_tables)
    best = sweep.winners(sweep.fit_all(pts, next(tables.runs(spark, small_tables))))
    rows = pts.select("line_id", "rating", "popularity").collect()
    x = np.array([(r["rating"], r["popularity"]) for r in rows])
    expected = {}
    for k, fit in best.items():
        ids = sorted(fit.centres)
        c = np.array([fit.centres[i] for i in ids])
        diff = x[:, None, :] - c[None, :, :]
        d = np.sqrt((diff ** 2).sum(-1)) if fit.run.metric == "EU" else np.abs(diff).sum(-1)
        for r, label in zip(rows, np.array(ids)[d.argmin(axis=1)]):
            expected[(r["line_id"], k)] = int(label)
    labels = sweep.label_points_best(spark, small_tables, output_dir=scratch)
    assert {(r["line_id"], r["k"]): r["cluster_id"] for r in labels.collect()} == expected
    assert labels.count() == len(expected)
