"""How well clusterings separate the points: the mean silhouette over squared Euclidean distance.

The mean squared distance from a point to a cluster is its squared distance to
the cluster's mean plus the cluster's own variance. So no two points meet: one
scan scores all clusterings, from the few numbers that each fit has per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators.assign import FEATURES, assign_runs
from segmenta.operators.lloyd import RunFit
from segmenta.sources.runs import Run

_CLUSTERS = "run_id int, clusters array<struct<id int, x double, y double, size double, spread double>>"

_SQUARED = "(rating - c.x) * (rating - c.x) + (popularity - c.y) * (popularity - c.y)"
#: Mean distance to the others of the point's own cluster; null if it is alone there.
_WITHIN = f"""element_at(transform(filter(clusters, c -> c.id = cluster_id),
              c -> if(c.size > 1, (c.size * ({_SQUARED}) + c.spread) / (c.size - 1), null)), 1)"""
#: Smallest mean distance to the points of another cluster.
_BETWEEN = f"array_min(transform(filter(clusters, c -> c.id <> cluster_id), c -> {_SQUARED} + c.spread / c.size))"


def silhouettes(points: DataFrame, fits: Sequence[RunFit]) -> dict[int, float | None]:
    """Per run_id, the mean score of all points in the fit's last assignment; None where there is one cluster only.

    Points alone in their cluster score 0. Equal points are scored once and weighed by their number.
    """
    several = [f for f in fits if f.effective_k > 1]
    scores: dict[int, float | None] = {f.run_id: None for f in fits}
    if not several:
        return scores
    clusters = points.sparkSession.createDataFrame(
        [(f.run_id, [(i, *c.mean, float(c.size), c.spread) for i, c in f.clusters.items()]) for f in several], _CLUSTERS)
    pairs = points.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"))
    runs = [Run(f.run_id, f.run.k, f.run.metric, f.assignment_centres) for f in several]
    scored = (assign_runs(pairs, runs).join(F.broadcast(clusters), "run_id")
              .select("run_id", "n", F.expr(_WITHIN).alias("a"), F.expr(_BETWEEN).alias("b"))
              .withColumn("score", F.expr("CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0D ELSE (b - a) / greatest(a, b) END")))
    for row in scored.groupBy("run_id").agg((F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean")).collect():
        scores[row["run_id"]] = row["mean"]
    return scores
