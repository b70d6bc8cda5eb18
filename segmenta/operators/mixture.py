"""Soft clusters: a mixture of normal distributions over two features, fitted by expectation and maximisation.

Points with equal features are counted once. Every round is one pass over the distinct feature pairs: each task works out
their memberships under the current segments and returns a few sums, from which the next segments follow. Sums are taken
around the current means, so that large values lose no digits. Memberships are never stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Added to both variances, so that a segment of equal points keeps a density.
FLOOR = 1e-6
MAX_ROUNDS, LEAST_RISE = 100, 1e-6


@dataclass
class Segments:
    """A row for each segment: its number, share of all points, means, and variances and covariance."""

    ids: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    cov: np.ndarray  # variance of x, covariance, variance of y

    def memberships(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's degree of membership in each segment, and the logarithm of its density in the mixture."""
        dx, dy = x[:, None] - self.mean[:, 0], y[:, None] - self.mean[:, 1]
        xx, xy, yy = self.cov.T
        det = xx * yy - xy**2
        with np.errstate(divide="ignore"):
            log = np.log(self.weight) - np.log(2 * np.pi) - np.log(det) / 2 - (yy * dx**2 - 2 * xy * dx * dy + xx * dy**2) / (2 * det)
        top = log.max(axis=1, keepdims=True)
        share = np.exp(log - top)
        total = share.sum(axis=1, keepdims=True)
        return share / total, (top + np.log(total))[:, 0]


def _sums(segments: Segments):
    """For each task: the log density of its points, then six sums for each segment."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(1 + 6 * len(segments.ids))
        for batch in batches:
            x, y, n = (batch[c].to_numpy() for c in ("rating", "popularity", "n"))
            share, log = segments.memberships(x, y)
            share *= n[:, None]
            dx, dy = x[:, None] - segments.mean[:, 0], y[:, None] - segments.mean[:, 1]
            out[0] += log @ n
            out[1:] += np.concatenate([(share * v).sum(axis=0) for v in (1, dx, dy, dx * dx, dx * dy, dy * dy)])
        yield pa.RecordBatch.from_arrays([pa.array([out.tolist()])], names=["sums"])

    return summed


def _next(segments: Segments, sums: np.ndarray, total: float) -> Segments:
    n, *moments = sums.reshape(6, -1)
    some = n > 0  # a segment that lost all its points stays where it was
    sx, sy, xx, xy, yy = (np.divide(m, n, out=np.zeros_like(m), where=some) for m in moments)
    cov = np.stack([xx - sx**2 + FLOOR, xy - sx * sy, yy - sy**2 + FLOOR], axis=1)
    return Segments(segments.ids, n / total, segments.mean + np.stack([sx, sy], axis=1), np.where(some[:, None], cov, segments.cov))


def fit_mixture(assigned: DataFrame, max_rounds: int = MAX_ROUNDS, least_rise: float = LEAST_RISE) -> tuple[Segments | None, list[float]]:
    """Fit the segments that start as the clusters ``cluster_id`` of points with rating and popularity.

    Also returns the mean log density of every round. It ends when that rises by less than ``least_rise``.
    """
    pairs = assigned.groupBy("rating", "popularity").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = (assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("x"), F.avg("popularity").alias("y"), F.var_pop("rating").alias("xx"),
                                                    F.covar_pop("rating", "popularity").alias("xy"), F.var_pop("popularity").alias("yy")).orderBy("cluster_id").collect())
        if not first:
            return None, []
        ids, n, x, y, xx, xy, yy = (np.array(c) for c in zip(*first))
        total = float(n.sum())
        segments = Segments(ids, n / total, np.stack([x, y], axis=1), np.stack([xx + FLOOR, xy, yy + FLOOR], axis=1))
        levels: list[float] = []
        while True:
            sums = np.sum([r.sums for r in pairs.mapInArrow(_sums(segments), "sums array<double>").collect()], axis=0)
            levels.append(float(sums[0]) / total)
            if len(levels) == max_rounds or len(levels) > 1 and levels[-1] - levels[-2] < least_rise:
                return segments, levels
            segments = _next(segments, sums[1:], total)
    finally:
        pairs.unpersist()


def soft_labels(points: DataFrame, segments: Segments) -> DataFrame:
    """``(line_id, cluster_id, membership)`` for every point and segment."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, _ = segments.memberships(batch["rating"].to_numpy(), batch["popularity"].to_numpy())
            k = len(segments.ids)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["line_id"].to_numpy(), k)), pa.array(np.tile(segments.ids, len(share)).astype(np.int32)),
                                              pa.array(share.ravel())], names=["line_id", "cluster_id", "membership"])

    return points.select("line_id", "rating", "popularity").mapInArrow(label, "line_id long, cluster_id int, membership double")
