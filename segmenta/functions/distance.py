"""Distances and nearest-centre expressions over numeric feature columns.

Centres are small driver-side values (a few per run), so they are inlined as
literals: assignment is then a plain projection inside whole-stage codegen,
with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EUCLIDEAN = "EU"
MANHATTAN = "MH"
METRICS = (EUCLIDEAN, MANHATTAN)


def check_metric(metric: str) -> str:
    """Return the metric code, or raise for anything but ``EU`` and ``MH``."""
    if metric not in METRICS:
        raise ValueError(f"unknown distance metric {metric!r}; expected one of {METRICS}")
    return metric


def _diffs(features: Sequence[str], centre: Sequence[float]) -> list[Column]:
    if len(features) != len(centre):
        raise ValueError(f"centre {tuple(centre)} does not have {len(features)} coordinates")
    return [F.col(f) - F.lit(float(c)) for f, c in zip(features, centre)]


def euclidean(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Square root of the summed squared differences."""
    total = None
    for d in _diffs(features, centre):
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def squared_euclidean(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Summed squared differences."""
    total = None
    for d in _diffs(features, centre):
        total = d * d if total is None else total + d * d
    return total


def manhattan(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Summed absolute differences."""
    total = None
    for d in _diffs(features, centre):
        total = F.abs(d) if total is None else total + F.abs(d)
    return total


def distance(features: Sequence[str], centre: Sequence[float], metric: str) -> Column:
    """Distance under a metric code."""
    if check_metric(metric) == EUCLIDEAN:
        return euclidean(features, centre)
    return manhattan(features, centre)


def nearest_of(distances: Mapping[int, Column]) -> Column:
    """Id of the smallest distance; ties go to the lowest id.

    ``least`` gives the minimum, and the first id whose distance equals it
    wins. This compiles to far less code than comparing ``(distance, id)``
    structs, which matters when many runs are assigned in one projection.
    """
    if not distances:
        raise ValueError("at least one centre is needed")
    ids = sorted(distances)
    if len(ids) == 1:
        return F.lit(ids[0]).cast("int")
    smallest = F.least(*[distances[i] for i in ids])
    chosen = F.when(distances[ids[0]] == smallest, F.lit(ids[0]))
    for i in ids[1:-1]:
        chosen = chosen.when(distances[i] == smallest, F.lit(i))
    return chosen.otherwise(F.lit(ids[-1])).cast("int")


def nearest_centre(features: Sequence[str], centres: Mapping[int, Sequence[float]],
                   metric: str = EUCLIDEAN) -> Column:
    """Id of the nearest centre; ties, including equal centres, go to the lowest id."""
    if not centres:
        raise ValueError("at least one centre is needed")
    return nearest_of({i: distance(features, c, metric) for i, c in centres.items()})


def with_nearest(df: DataFrame, distances: Mapping[int, Column], keep: Sequence[str],
                 cluster_col: str = "cluster_id") -> DataFrame:
    """``keep`` plus the id of the smallest distance; ties go to the lowest id.

    Distances are first projected as columns of their own and the arg-min is
    taken over those columns in a second projection. The optimizer does not
    merge the two, because each distance is read more than once, so every
    distance is computed once per row instead of once per comparison.
    """
    if not distances:
        raise ValueError("at least one centre is needed")
    names = distance_names(distances)
    staged = df.select(*keep, *[distances[i].alias(n) for i, n in names.items()])
    return staged.select(*keep, nearest_among(names).alias(cluster_col))


def distance_names(distances: Mapping[int, Column]) -> dict[int, str]:
    """Column names under which ``with_nearest`` projects each centre's distance."""
    return {i: f"_dist{i}" for i in sorted(distances)}


def nearest_among(names: Mapping[int, str]) -> Column:
    """Id of the smallest of the named distance columns; ties go to the lowest id."""
    return F.expr(_nearest_sql(names))


def _nearest_sql(names: Mapping[int, str]) -> str:
    """SQL text of ``nearest_of`` over distance columns named by id."""
    ids = sorted(names)
    if len(ids) == 1:
        return f"CAST({ids[0]} AS INT)"
    smallest = "least(" + ", ".join(f"`{names[i]}`" for i in ids) + ")"
    branches = " ".join(f"WHEN `{names[i]}` = {smallest} THEN {i}" for i in ids[:-1])
    return f"CAST(CASE {branches} ELSE {ids[-1]} END AS INT)"
