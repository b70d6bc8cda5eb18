"""Nearest-centre assignment for one centre list or for many runs at once.

Centres are inlined as literals, so assignment is a projection: no join, no
shuffle, and it stays inside whole-stage codegen. Many runs are assigned in
one scan: the runs, as one constant array, are exploded next to each point
and each row picks its nearest centre; the fan-out is the (small, fixed)
number of runs, never a pairing of data rows. Distances are projected once
per row and centre before the arg-min (see ``with_nearest``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.functions.distance import (
    EUCLIDEAN,
    check_metric,
    distance,
    distance_names,
    euclidean,
    manhattan,
    nearest_among,
    with_nearest,
)
from segmenta.sources.runs import Run

FEATURES = ("rating", "popularity")


def assign_nearest(points: DataFrame, centres: Mapping[int, Sequence[float]], metric: str = EUCLIDEAN,
                   features: Sequence[str] = FEATURES, cluster_col: str = "cluster_id") -> DataFrame:
    """Points with the id of their nearest centre; ties go to the lowest id."""
    if not centres:
        raise ValueError("at least one centre is needed")
    distances = {i: distance(features, c, metric) for i, c in centres.items()}
    kept = [c for c in points.columns if c != cluster_col]
    return with_nearest(points, distances, kept, cluster_col)


def runs_literal(runs: Sequence[Run], features: Sequence[str] = FEATURES) -> tuple[Column, int]:
    """All runs as one constant array of ``(run_id, metric, c0, c1, ...)`` structs, and its width.

    ``c<j>`` holds feature j of every centre, indexed by cluster id; a
    dropped id is null. The whole array is a single folded literal, so the
    generated code depends only on the width and is reused across iterations.
    Runs without centres are left out: they assign nothing.
    """
    for r in runs:
        check_metric(r.metric)
    runs = [r for r in runs if r.centres]
    width = max((max(r.centres) + 1 for r in runs), default=1)
    items = []
    for r in runs:
        item = {"run_id": r.run_id, "metric": r.metric}
        for j in range(len(features)):
            item[f"c{j}"] = [float(r.centres[c][j]) if c in r.centres else None for c in range(width)]
        items.append(item)
    schema = T.ArrayType(T.StructType(
        [T.StructField("run_id", T.IntegerType()), T.StructField("metric", T.StringType())]
        + [T.StructField(f"c{j}", T.ArrayType(T.DoubleType())) for j in range(len(features))]))
    return F.from_json(F.lit(json.dumps(items)), schema), width


def distance_to(features: Sequence[str], run: str, j: int) -> Column:
    """Distance of a point to centre j of the exploded run struct; +inf where there is no centre j.

    Stated as SQL text: the expression is the same every iteration, and one
    parsed string costs one call into the JVM instead of one per operator.
    """
    diffs = [f"(`{f}` - get(`{run}`.c{i}, {j}))" for i, f in enumerate(features)]
    squares = " + ".join(f"{d} * {d}" for d in diffs)
    absolutes = " + ".join(f"abs({d})" for d in diffs)
    return F.expr(f"coalesce(CASE WHEN `{run}`.metric = '{EUCLIDEAN}' THEN sqrt({squares}) ELSE {absolutes} END, "
                  "CAST('Infinity' AS DOUBLE))")


def assign_runs(points: DataFrame, runs: Sequence[Run], features: Sequence[str] = FEATURES,
                keep: Sequence[str] | None = None) -> DataFrame:
    """One row per point and run with the run's nearest centre under the run's metric.

    The runs are one literal array exploded next to each point; each row
    then computes its distances to at most ``width`` centres with one small
    expression, so plan size and generated code do not grow with the number
    of runs. ``keep`` lists the point columns to carry along (default: all).
    """
    cols = list(points.columns if keep is None else keep)
    carried = list(dict.fromkeys([*cols, *features]))
    literal, width = runs_literal(runs, features)
    exploded = points.select(*carried, F.explode(literal).alias("_r"))
    distances = {j: distance_to(features, "_r", j) for j in range(width)}
    names = distance_names(distances)
    staged = exploded.select(F.col("_r.run_id").alias("run_id"), *carried,
                             *[distances[j].alias(n) for j, n in names.items()])
    return staged.select("run_id", nearest_among(names).alias("cluster_id"), *cols)


def seed_distances(points: DataFrame, centres: Mapping[int, Sequence[float]],
                   features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per point and centre with its Euclidean and Manhattan distance."""
    per_centre = F.array(*[
        F.struct(F.lit(i).cast("int").alias("cluster_id"),
                 euclidean(features, c).alias("euclidean"),
                 manhattan(features, c).alias("manhattan"))
        for i, c in sorted(centres.items())
    ])
    return (points.select("line_id", F.explode(per_centre).alias("_d"))
            .select("line_id", "_d.cluster_id", "_d.euclidean", "_d.manhattan"))
