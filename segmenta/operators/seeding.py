"""Reproducible initial centres and sweep configurations.

Every draw is an MD5 of ``'<seed>:<key>'`` (see ``segmenta.functions.hashing``),
so results do not depend on partitioning. Candidate centres are the distinct
feature pairs; the work is a partial aggregate plus a top-k, and only the k
chosen centres reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.distance import METRICS
from segmenta.functions.hashing import seeded_md5, unit_fraction
from segmenta.operators.ordering import with_global_position
from segmenta.sources.runs import RUN_SCHEMA, Run, runs_frame

FEATURES = ("rating", "popularity")


def sample_points(points: DataFrame, fraction: float = 0.1, seed: int = 1,
                  id_col: str = "business_id") -> DataFrame:
    """Points whose seeded hash falls below ``fraction``; repeats of a business share its fate.

    Returns ``line_id``, the id, the features and the digest ``h``.
    """
    h = seeded_md5(seed, F.col(id_col))
    return (points.select("line_id", id_col, *FEATURES, h.alias("h"))
            .filter(unit_fraction("h") < F.lit(fraction)))


def distinct_feature_pairs(points: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct feature tuples with ``n``, the number of points holding each."""
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias("n"))


def _smallest_keyed_pairs(candidates: DataFrame, k: int, features: Sequence[str]) -> list[tuple[float, ...]]:
    keyed = candidates.groupBy(*features).agg(F.min("h").alias("key"))
    rows = keyed.orderBy("key", *features).limit(k).collect()
    return [tuple(float(r[f]) for f in features) for r in rows]


def seed_centres(points: DataFrame, k: int, seed: int = 1, fraction: float = 0.1,
                 features: Sequence[str] = FEATURES, id_col: str = "business_id") -> dict[int, tuple[float, ...]]:
    """k distinct feature pairs with the smallest keys, as ``{cluster_id: centre}``.

    A pair's key is the smallest digest among its points. The sample of
    ``sample_points`` holds every digest below the cut, so when it has k
    distinct pairs they are the overall answer; otherwise the whole table is used.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hashed = points.select(*features, seeded_md5(seed, F.col(id_col)).alias("h"))
    chosen = _smallest_keyed_pairs(hashed.filter(unit_fraction("h") < F.lit(fraction)), k, features)
    if len(chosen) < k:
        chosen = _smallest_keyed_pairs(hashed, k, features)
    if len(chosen) < k:
        raise ValueError(f"only {len(chosen)} distinct points; cannot choose {k} centres")
    return dict(enumerate(chosen))


def seed_centroids(points: DataFrame, k: int = 4, seed: int = 1, fraction: float = 0.1) -> DataFrame:
    """``(cluster_id, rating, popularity)`` for the k reproducible initial centres."""
    centres = seed_centres(points, k, seed, fraction)
    rows = [(i, c[0], c[1]) for i, c in sorted(centres.items())]
    return points.sparkSession.createDataFrame(rows, "cluster_id int, rating double, popularity double")


def _draw(seed: int, label: str, run_id: int, modulus: int) -> int:
    digest = hashlib.md5(f"{seed}:{label}:{run_id}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16) % modulus


def run_draws(n: int = 50, k_range: tuple[int, int] = (3, 6), metrics: Sequence[str] = METRICS,
              seed: int = 1) -> list[tuple[int, int, str]]:
    """``(run_id, k, metric)`` for runs 0..n-1: k uniform over the inclusive range, metric uniform."""
    lo, hi = k_range
    if lo < 1 or hi < lo:
        raise ValueError(f"bad k range {k_range}")
    return [(r, lo + _draw(seed, "k", r, hi - lo + 1), metrics[_draw(seed, "metric", r, len(metrics))])
            for r in range(n)]


def generate_runs(points: DataFrame, n: int = 50, k_range: tuple[int, int] = (3, 6),
                  metrics: Sequence[str] = METRICS, seed: int = 1) -> DataFrame:
    """n sweep configurations, each a k, a metric and k distinct initial centres drawn from all points.

    Each run ranks the distinct candidate pairs by its own seeded hash and
    keeps its k smallest; ``row_number() <= k`` becomes a per-partition group
    limit before the shuffle, so only a few rows per run move.
    """
    spark = points.sparkSession
    draws = run_draws(n, k_range, metrics, seed)
    max_k = max(k for _, k, _ in draws)
    centres = _draw_seeds(points, draws, max_k, seed)
    runs = []
    for r, k, metric in draws:
        chosen = centres.get(r, [])[:k]
        if len(chosen) < k:
            raise ValueError(f"only {len(chosen)} distinct points; run {r} needs {k} centres")
        runs.append(Run(r, k, metric, dict(enumerate(chosen))))
    return runs_frame(spark, runs)


def _draw_seeds(points: DataFrame, draws: list[tuple[int, int, str]], max_k: int,
                seed: int) -> dict[int, list[tuple[float, float]]]:
    pairs = points.select(*FEATURES).distinct()
    run_ids = F.array(*[F.lit(r) for r, _, _ in draws])
    pair_text = F.concat_ws(":", *[F.col(f).cast("string") for f in FEATURES])
    per_run = (pairs.select(*FEATURES, F.explode(run_ids).alias("run_id"))
               .withColumn("key", F.md5(F.concat(F.lit(f"{seed}:"), F.col("run_id").cast("string"),
                                                 F.lit(":"), pair_text))))
    w = Window.partitionBy("run_id").orderBy("key", *FEATURES)
    top = (per_run.withColumn("rank", F.row_number().over(w))
           .filter(F.col("rank") <= max_k)
           .collect())
    chosen: dict[int, list[tuple[int, tuple[float, float]]]] = {}
    for row in top:
        chosen.setdefault(row["run_id"], []).append((row["rank"], (row["rating"], row["popularity"])))
    return {r: [c for _, c in sorted(v)] for r, v in chosen.items()}


def seed_centres_each(points: DataFrame, ks: Mapping[int, int], fraction: float = 0.1,
                      id_col: str = "business_id") -> dict[int, dict[int, tuple[float, ...]]]:
    """``seed_centres`` for many seeds in one scan: ``ks`` gives each seed's k."""
    seeds = F.explode(F.array(*[F.lit(s) for s in ks])).alias("seed")
    hashed = (points.select(*FEATURES, id_col, seeds)
              .select("seed", *FEATURES, F.md5(F.concat_ws(":", F.col("seed").cast("string"), F.col(id_col))).alias("h")))
    order = Window.partitionBy("seed").orderBy("key", *FEATURES)
    chosen: dict[int, dict[int, tuple[float, ...]]] = {}
    for candidates in (hashed.where(unit_fraction("h") < F.lit(fraction)), hashed):
        top = (candidates.groupBy("seed", *FEATURES).agg(F.min("h").alias("key"))
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(ks.values())))
        chosen = {s: {} for s in ks}
        for row in top.orderBy("seed", "place").collect():
            if row["place"] <= ks[row["seed"]]:
                chosen[row["seed"]][row["place"] - 1] = tuple(float(row[f]) for f in FEATURES)
        if all(len(chosen[s]) == k for s, k in ks.items()):
            return chosen
    raise ValueError(f"too few distinct points to choose {max(ks.values())} centres")


def seeded_runs(points: DataFrame, first_id: int = 0, n: int = 50, k_range: tuple[int, int] = (3, 6)) -> list[Run]:
    """n configurations whose k, metric and centres follow from their number, 0 to n - 1, and the points alone."""
    def draw(i: int, what: str) -> int:
        return int(hashlib.md5(f"{i}:{what}".encode()).hexdigest()[:8], 16)

    low, high = k_range
    ks = {i: low + draw(i, "k") % (high - low + 1) for i in range(n)}
    centres = seed_centres_each(points, ks)
    return [Run(first_id + i, k, METRICS[draw(i, "metric") % len(METRICS)], centres[i]) for i, k in ks.items()]


def union_runs(base: DataFrame, *more: DataFrame) -> DataFrame:
    """All rows of ``base`` unchanged, then each further run table renumbered after the largest run_id.

    The renumbering keeps the order of the run_ids, whatever their number.
    """
    columns = RUN_SCHEMA.fieldNames()
    result = base.select(*columns)
    for extra in more:
        last = result.agg(F.max("run_id")).first()[0]
        start = -1 if last is None else int(last)
        renumbered = (with_global_position(extra.select(*columns), "run_id")
                      .withColumn("run_id", (F.col("position") + start).cast("int")))
        result = result.unionByName(renumbered.select(*columns))
    return result


def validate_runs(run_specs: DataFrame) -> DataFrame:
    """Per run: seed count, distinct seed count, whether the metric code is known, and overall ``ok``."""
    seeds = F.coalesce(F.col("seeds"), F.array().cast(RUN_SCHEMA["seeds"].dataType))
    n_seeds = F.size(seeds)
    distinct = F.size(F.array_distinct(seeds))
    metric_ok = F.coalesce(F.col("metric").isin(*METRICS), F.lit(False))
    return run_specs.select(
        "run_id",
        n_seeds.cast("int").alias("n_seeds"),
        distinct.cast("int").alias("distinct_seeds"),
        metric_ok.alias("metric_ok"),
        (metric_ok & (n_seeds == F.col("k")) & (distinct == F.col("k"))).alias("ok"),
    )

