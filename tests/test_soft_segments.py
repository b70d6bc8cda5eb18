"""Soft clusters against the same fit in NumPy."""

from __future__ import annotations

import numpy as np

from segmenta.operators import mixture


def test_same_memberships_as_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(2, 0.5, 150), rng.normal(4, 0.4, 120), [3.0] * 20, [5.0]]).round(1)
    y = np.concatenate([rng.normal(0, 1, 150), rng.normal(6, 2, 120), [3.0] * 20, [9000.0]]).round(1)
    start = np.concatenate([np.zeros(150), np.ones(140), [2]]).astype(int)
    points = spark.createDataFrame([(i, float(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(x, y, start))],
                                   "line_id long, rating double, popularity double, cluster_id int")
    segments, levels = mixture.fit_mixture(points)
    share, want, points_xy = np.eye(3)[start], [], np.stack([x, y], axis=1)
    while len(want) < 2 or want[-1] - want[-2] >= 1e-6 and len(want) < 100:
        density = np.empty_like(share)
        for k in range(3):
            n = share[:, k].sum()
            mean = share[:, k] @ points_xy / n
            away = points_xy - mean
            cov = (share[:, k, None] * away).T @ away / n + 1e-6 * np.eye(2)
            density[:, k] = np.log(n / len(x)) - np.log(2 * np.pi) - np.linalg.slogdet(cov)[1] / 2 - np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away) / 2
        total = np.logaddexp.reduce(density, axis=1)
        share = np.exp(density - total[:, None])
        want.append(total.mean())
    assert np.allclose(levels, want, atol=1e-8) and len(levels) > 3
    assert all(b > a - 1e-9 for a, b in zip(levels, levels[1:]))
    got = np.zeros_like(share)
    for r in mixture.soft_labels(points, segments).collect():
        got[r.line_id, r.cluster_id] = r.membership
    assert np.allclose(got, share, atol=1e-6)
    assert mixture.fit_mixture(points.limit(0)) == (None, [])
