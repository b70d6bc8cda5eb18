"""Agreement of runs against counting all pairs of points."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from segmenta.plans import sweep, tables


def test_agreement_by_all_pairs(spark, small_tables):
    got = {(r.k, r.metric): r for r in sweep.seed_sensitivity(spark, small_tables).collect()}
    points = tables.points(spark, small_tables, tables.FIT_COLUMNS).persist()
    (runs,) = list(tables.runs(spark, small_tables))
    key = max(got, key=lambda g: got[g].runs)
    fits = sweep.fit_all(points, [r for r in runs if (r.k, r.metric) == key])
    together = []
    for f in fits:
        rows = sweep.winner_assignment(points, {0: f}).select("line_id", "cluster_id").orderBy("line_id").collect()
        cluster = np.array([r.cluster_id for r in rows])
        together.append((cluster[:, None] == cluster)[np.triu_indices(len(cluster), 1)])
    found = []
    for a, b in combinations(together, 2):
        first, second, total = int(a.sum()), int(b.sum()), len(a)
        expected = first * second / total
        found.append(1.0 if first == second == total else (int((a & b).sum()) - expected) / ((first + second) / 2 - expected))
    assert got[key].mean_agreement == pytest.approx(np.mean(found)) and got[key].min_agreement == pytest.approx(min(found))
    assert got[key].runs == len(fits) and got[key].max_sse == pytest.approx(max(f.sse for f in fits))
    assert all(r.min_agreement is None or r.min_agreement <= r.mean_agreement <= 1 for r in got.values())
    assert sweep.agreement(0, 0, 0, 10) == sweep.agreement(10, 10, 10, 10) == sweep.agreement(0, 0, 0, 0) == 1
