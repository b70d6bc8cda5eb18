"""Segments of current businesses, scores of clusterings, generated sweeps and preparation from text folders."""

from __future__ import annotations

import os

import numpy as np
import pytest

from segmenta.operators import lloyd, seeding
from segmenta.operators.assign import assign_runs
from segmenta.operators.silhouette import silhouettes
from segmenta.plans import businesses, prepare, single_fit, sweep, tables
from segmenta.sources.runs import Run, run_groups, runs_frame
from tests.fixtures import CENSUS, LISTINGS


def _features(spark, pairs):
    rows = [(i, float(a), float(b), 1) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "line_id long, rating double, popularity double, review_count int")


def test_silhouettes_equal_all_pairs_of_points(spark):
    pairs = [(1, 0), (1, 0), (1, 2), (5, 1), (4, 1), (4, 2), (3, 40)]
    starts = {2: [(1, 0), (5, 1)], 3: [(1, 0), (5, 1), (3, 40)], 1: [(1, 0)]}
    points = _features(spark, pairs)
    fits = lloyd.fit_runs_together(points, [Run(k, k, "EU", dict(enumerate(c))) for k, c in starts.items()])
    got = silhouettes(points, fits)
    assert got[1] is None
    x = np.array(pairs, float)
    gaps = ((x[:, None] - x[None]) ** 2).sum(-1)
    for fit in fits[:2]:
        centres = np.array([fit.assignment_centres[i] for i in sorted(fit.assignment_centres)])
        label = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        scores = []
        for i, own in enumerate(label):
            same = [j for j in range(len(x)) if label[j] == own and j != i]
            if not same:
                scores.append(0.0)
                continue
            a = gaps[i, same].mean()
            b = min(gaps[i, label == c].mean() for c in set(label) - {own})
            scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
        assert got[fit.run_id] == pytest.approx(np.mean(scores))


def test_one_k_is_the_best(spark, small_tables):
    rows = single_fit.score_each_k(spark, small_tables).collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5, 6]
    assert [r["silhouette"] for r in rows if r["best"]] == [max(r["silhouette"] for r in rows)]
    assert all(-1 <= r["silhouette"] <= 1 and r["sse"] >= 0 for r in rows)


def test_category_lift_adds_up(spark, small_tables):
    rows = single_fit.cluster_category_lift(spark, small_tables).collect()
    total = tables.points(spark, small_tables, ["line_id"]).count()
    sizes = {r["cluster_id"]: r["size"] for r in single_fit.kmeans_single_fit(spark, small_tables).collect()}
    in_all = {}
    for r in rows:
        in_all[r["category"]] = in_all.get(r["category"], 0) + r["n"]
    for r in rows:
        assert r["category"] == r["category"].lower()
        assert r["share"] == pytest.approx(r["n"] / sizes[r["cluster_id"]])
        assert r["overall_share"] == pytest.approx(in_all[r["category"]] / total)
        assert r["lift"] == pytest.approx(r["share"] / r["overall_share"])


def test_segments_label_each_current_business_once(spark, small_tables, scratch):
    rows = businesses.segment_businesses(spark, small_tables, output_dir=scratch).collect()
    current = prepare.dedupe_listings(spark, small_tables)
    known = current.join(prepare.area_population(spark, small_tables), "zip", "left_semi")
    assert sorted((r["business_id"], r["line_id"]) for r in rows) == sorted(map(tuple, known.select("business_id", "line_id").collect()))
    assert spark.read.parquet(f"{scratch}/report").count() == len({r["cluster_id"] for r in rows})
    assert spark.read.parquet(f"{scratch}/quarantine_counts").count() > 0


def test_generated_runs_have_the_centres_of_their_own_seed(spark, small_tables):
    points = tables.points(spark, small_tables, tables.SEED_COLUMNS).persist()
    runs = seeding.seeded_runs(points, first_id=50, n=6)
    assert [r.run_id for r in runs] == list(range(50, 56))
    for i, run in enumerate(runs):
        assert run.centres == seeding.seed_centres(points, run.k, seed=i)


def test_more_configurations_never_fit_worse(spark, small_tables, scratch):
    rows = sweep.sweep_generated_runs(spark, small_tables, n=8, output_dir=scratch).collect()
    stored = {r["k"]: r["sse"] for r in sweep.best_run_per_k(spark, small_tables).collect()}
    assert {r["k"] for r in rows} >= set(stored)
    assert all(sweep.sse_key(r["sse"]) <= sweep.sse_key(stored.get(r["k"])) for r in rows)
    assert spark.read.parquet(f"{scratch}/runs").count() == tables.run_specs(spark, small_tables).count() + 8


def test_any_number_of_runs_is_read_in_groups(spark):
    table = runs_frame(spark, [Run(i * 3, 3, "EU", {0: (1.0, float(i))}) for i in range(10_001)])
    groups = list(run_groups(table, 4000))
    assert [len(g) for g in groups] == [4000, 4000, 2001]
    assert [r.run_id for g in groups for r in g] == list(range(0, 30_003, 3))
    assert list(run_groups(table.limit(0))) == []


def test_a_run_without_centres_leaves_the_others_alone(spark):
    points = _features(spark, [(1, 0), (5, 1)])
    empty, good = lloyd.fit_runs_together(points, [Run(0, 3, "EU"), Run(1, 1, "EU", {0: (1.0, 0.0)})])
    assert (empty.effective_k, empty.sse) == (0, None)
    assert good.clusters[0].size == 2
    assert assign_runs(points, [Run(0, 3, "EU")]).count() == 0
    assert lloyd.fit_runs_together(points.limit(0), [good.run])[0].effective_k == 0


def test_recorded_runs_count_only_for_the_same_inputs(spark, scratch):
    points = _features(spark, [(1, 0), (2, 0), (5, 1), (5, 3)])
    run = Run(0, 2, "EU", {0: (1.0, 0.0), 1: (5.0, 1.0)})
    passes = []
    first = sweep.resumable_sweep(points, [[run]], scratch, on_pass=passes.append).collect()
    done = len(passes)
    assert sweep.resumable_sweep(points, [[run]], scratch, on_pass=passes.append).collect() == first
    assert len(passes) == done
    moved = Run(0, 2, "EU", {0: (1.0, 0.0), 1: (2.0, 0.0)})
    sweep.resumable_sweep(points, [[moved]], scratch, on_pass=passes.append)
    assert len(passes) > done
    more = sweep.resumable_sweep(points.union(points), [[run]], scratch).collect()
    assert sum(r["size"] for r in more) == 8


def _folder(path, files):
    os.makedirs(path)
    for i, text in enumerate(files):
        with open(f"{path}/{i}.txt", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return path


def test_points_from_text_folders(spark, scratch):
    census = _folder(f"{scratch}/census", ["\n".join(CENSUS[:3]), "", "\r\n".join(CENSUS[3:]) + "\n"])
    one = _folder(f"{scratch}/one", ["\n".join(LISTINGS)])
    many = _folder(f"{scratch}/many", ["\r".join(LISTINGS[:4]), "", *LISTINGS[4:]])
    first = prepare.prepare_points_from_folders(spark, one, census)
    assert "line_id" not in first.columns
    assert sorted(r["business_id"] for r in first.collect()) == ["b1", "b2", "b3", "b4", "b5", "b6"]
    assert sorted(map(str, first.collect())) == sorted(map(str, prepare.prepare_points_from_folders(spark, many, census).collect()))
    assert prepare.prepare_points_from_folders(spark, _folder(f"{scratch}/none", [""]), census).count() == 0
