"""Lloyd iterations for many runs at once.

One iteration is one scan of the points, packed once into small groups of
neighbours: every group is assigned under every unfinished run, as a whole or,
on a border between clusters, point by point (the runs travel as one constant
array, so the generated code is the same every iteration), and a partially
aggregated ``groupBy(run_id, cluster_id)`` returns counts, means and squares. Only those per-cluster numbers (runs x k rows) reach the
driver, which decides the next centres and which runs are finished.

The error of a clustering is the sum of squared Euclidean distances of its
points to their cluster's mean, for Manhattan runs too; it is computed from
the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.distance import distance_names, nearest_among
from segmenta.operators.assign import FEATURES, distance_to, runs_literal
from segmenta.sources.runs import Run

# How a fit decides it is done.
STOP_MOVEMENT = "movement"   # summed squared centre movement below tol, with no centre dropped
STOP_SSE = "sse"             # relative change of the error at most rel_tol, from the second iteration
STOP_FIXED = "fixed"         # exactly max_iter iterations

# Most runs assigned in one scan: each group of points is expanded once per run in the scan.
RUNS_PER_SCAN = 64

# Different points in a group that is assigned as a whole where it can be, and bands that groups are cut from.
GROUP_SIZE = 128
BANDS = 64

# Most points whose groups one task of a pass scans; fewer where cores would idle.
POINTS_PER_TASK = 500_000


def cluster_stats(assigned: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES,
                  extra_means: Sequence[str] = (), precision: int | None = 6) -> DataFrame:
    """Per cluster: ``size``, the unrounded ``mean_<f>``, the centre ``<f>`` (rounded half up to
    ``precision`` decimals), ``spread`` (summed squared distance to the mean) and ``avg_<extra>``."""
    aggs = ["count(1) AS size"]
    for f in features:
        aggs.append(f"avg(`{f}`) AS `mean_{f}`")
        aggs.append(f"var_pop(`{f}`) AS `var_{f}`")
    for e in extra_means:
        aggs.append(f"avg(`{e}`) AS `avg_{e}`")
    grouped = assigned.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
    centre = [f"round(`mean_{f}`, {precision}) AS `{f}`" if precision is not None else f"`mean_{f}` AS `{f}`"
              for f in features]
    spread = " + ".join(f"`var_{f}`" for f in features)
    return grouped.selectExpr(*[f"`{k}`" for k in keys], *centre, "size", *[f"`mean_{f}`" for f in features],
                              f"size * ({spread}) AS spread", *[f"`avg_{e}`" for e in extra_means])


@dataclass
class ClusterState:
    """One cluster after an iteration."""

    size: int
    mean: tuple[float, ...]
    centre: tuple[float, ...]
    spread: float
    extras: dict[str, float] = field(default_factory=dict)


@dataclass
class RunFit:
    """The state and outcome of fitting one run."""

    run: Run
    centres: dict[int, tuple[float, ...]]
    iterations: int = 0
    converged: bool = False
    finished: bool = False
    sse_history: list[float] = field(default_factory=list)
    movement: float | None = None
    clusters: dict[int, ClusterState] = field(default_factory=dict)
    assignment_centres: dict[int, tuple[float, ...]] = field(default_factory=dict)

    @property
    def run_id(self) -> int:
        return self.run.run_id

    @property
    def sse(self) -> float | None:
        """Error of the last iteration around the unrounded cluster means."""
        return self.sse_history[-1] if self.sse_history else None

    @property
    def effective_k(self) -> int:
        return len(self.clusters)

    def sse_to_centres(self) -> float:
        """Error of the last assignment around the final (rounded) centres."""
        total = 0.0
        for c in self.clusters.values():
            gap = sum((m - x) ** 2 for m, x in zip(c.mean, c.centre))
            total += c.spread + c.size * gap
        return total


def prepare_features(points: DataFrame, features: Sequence[str] = FEATURES,
                     extra: Sequence[str] = (), key: str = "line_id") -> DataFrame:
    """The columns a fit needs, spread over at least the cluster's default parallelism.

    Rows are hash-partitioned on ``key`` so a recomputed partition after a
    lost executor holds the same rows in the same order. Input the caller
    already persisted is used as it is, so it is neither moved nor cached twice.
    """
    spark = points.sparkSession
    cols = [c for c in dict.fromkeys([key, *features, *extra]) if c in points.columns]
    slim = points.select(*cols)
    if points.is_cached:
        return slim
    parallelism = spark.sparkContext.defaultParallelism
    if slim.rdd.getNumPartitions() < parallelism:
        slim = slim.repartition(parallelism, key)
    return slim


def pack_points(points: DataFrame, features: Sequence[str] = FEATURES, extra_means: Sequence[str] = ()) -> DataFrame:
    """The points in groups of neighbours: ``(whole, members, radius)``.

    ``members`` are the group's different points and ``whole`` their summary, both with the mean of each feature
    ``x<i>``, its summed squares around it ``q<i>``, the number of points ``n``, and sum and count of each extra.
    No member is farther from the mean than ``radius`` under either metric. Points are ordered by bands of the first
    feature, then by the others, so groups are compact; how they are cut never changes a result.
    They are few and small next to the points, so they lie in no more partitions than a pass needs tasks.
    """
    first, *others = features
    cuts, total = points.agg(F.percentile_approx(first, [i / BANDS for i in range(1, BANDS)], 4 * BANDS), F.count(F.lit(1))).first()
    bands = sorted(set(cuts or []))
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, -(-total // POINTS_PER_TASK))
    band = F.size(F.filter(F.array(*[F.lit(b) for b in bands]).cast("array<double>"), lambda b: b < F.col(first)))
    extras = [a for i, e in enumerate(extra_means) for a in (F.sum(e).cast("double").alias(f"s{i}"), F.count(e).alias(f"c{i}"))]
    order = ["band", *others, first]
    different = (points.groupBy(*features).agg(F.count(F.lit(1)).alias("n"), *extras).withColumn("band", band)
                 .repartitionByRange(*order).sortWithinPartitions(*order))
    xs, sums = range(len(features)), [f"{c}{i}" for i in range(len(extra_means)) for c in "sc"]
    member = F.struct(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                      *[F.lit(0.0).alias(f"q{i}") for i in xs], "n", *sums)
    groups = (different.select(F.expr(f"monotonically_increasing_id() div {GROUP_SIZE}").alias("part"), member.alias("m"))
              .groupBy("part").agg(F.collect_list("m").alias("members"), F.sum("m.n").alias("n"), *[F.sum(f"m.{c}").alias(c) for c in sums],
                                   *[F.expr(f"sum(m.n * m.x{i}) / sum(m.n)").alias(f"x{i}") for i in xs]))
    squares = [F.expr(f"aggregate(members, 0D, (a, m) -> a + m.n * (m.x{i} - x{i}) * (m.x{i} - x{i}))").alias(f"q{i}") for i in xs]
    radius = "array_max(transform(members, m -> " + " + ".join(f"abs(m.x{i} - x{i})" for i in xs) + "))"
    return groups.select("*", *squares).select(F.struct(*[f"x{i}" for i in xs], *[f"q{i}" for i in xs], "n", *sums).alias("whole"),
                                               "members", F.expr(radius).alias("radius")).coalesce(tasks)


def lloyd_pass(packed: DataFrame, runs: Sequence[Run], features: Sequence[str] = FEATURES,
               extra_means: Sequence[str] = (), precision: int | None = 6) -> dict[int, dict[int, ClusterState]]:
    """One assign-and-average pass for all ``runs`` in one scan of ``pack_points``; returns per-run cluster states.

    By the triangle inequality a group belongs to one centre as a whole when every other is farther from its mean by
    more than twice the radius. Only the members of groups on a border are assigned one by one.
    """
    xs = range(len(features))
    literal, width = runs_literal(runs, features)
    near = packed.select("*", F.explode(literal).alias("_r")).select("*", *[F.col(f"whole.x{i}").alias(f) for i, f in enumerate(features)])
    distances = {j: distance_to(features, "_r", j) for j in range(width)}
    names = distance_names(distances)
    near = near.select("whole", "members", "radius", "_r", *[distances[j].alias(n) for j, n in names.items()])
    least = f"least({', '.join(names.values())}, CAST('Infinity' AS DOUBLE))"
    rivals = " + ".join(f"int({n} <= {least} * (1 + 1e-9) + 2.000001 * radius)" for n in names.values())
    parts = (near.select("_r", F.explode(F.expr(f"CASE WHEN {rivals} = 1 THEN array(whole) ELSE members END")).alias("p"))
             .select("_r", "p", *[F.col(f"p.x{i}").alias(f) for i, f in enumerate(features)]))
    assigned = (parts.select("_r", "p", *[distances[j].alias(n) for j, n in names.items()])
                .select("_r", "p", nearest_among(names).alias("cluster_id")))
    # squares are summed around the centre, which is near the mean, to keep their digits
    gaps = [f"(p.x{i} - get(_r.c{i}, cluster_id))" for i in xs]
    stats = (assigned.select(F.col("_r.run_id").alias("run_id"), "cluster_id", "p.*", *[F.expr(g).alias(f"g{i}") for i, g in enumerate(gaps)])
             .groupBy("run_id", "cluster_id")
             .agg(F.sum("n").alias("size"), *[F.expr(f"sum(n * x{i}) / sum(n)").alias(f"mean{i}") for i in xs],
                  F.expr(" + ".join(f"greatest(0D, sum(q{i} + n * g{i} * g{i}) - sum(n * g{i}) * sum(n * g{i}) / sum(n))" for i in xs)).alias("spread"),
                  *[F.expr(f"sum(s{i}) / sum(c{i})").alias(f"extra{i}") for i in range(len(extra_means))])
             .select("*", *[(F.col(f"mean{i}") if precision is None else F.round(f"mean{i}", precision)).alias(f"centre{i}") for i in xs]))
    out: dict[int, dict[int, ClusterState]] = {r.run_id: {} for r in runs}
    for row in stats.collect():
        out[row["run_id"]][row["cluster_id"]] = ClusterState(
            size=int(row["size"]),
            mean=tuple(float(row[f"mean{i}"]) for i in xs),
            centre=tuple(float(row[f"centre{i}"]) for i in xs),
            spread=float(row["spread"]),
            extras={e: row[f"extra{i}"] for i, e in enumerate(extra_means)},
        )
    return out


def _advance(fit: RunFit, states: dict[int, ClusterState], stop: str, max_iter: int,
             tol: float, rel_tol: float) -> None:
    previous = fit.centres
    fit.iterations += 1
    fit.assignment_centres = dict(previous)
    fit.clusters = states
    fit.sse_history.append(sum((c.spread for c in states.values()), 0.0))
    dropped = any(cid not in states for cid in previous)
    fit.movement = sum(sum((a - b) ** 2 for a, b in zip(states[cid].centre, previous[cid])) for cid in states)
    fit.centres = {cid: s.centre for cid, s in sorted(states.items())}
    if stop == STOP_MOVEMENT:
        fit.converged = fit.movement < tol and not dropped
    elif stop == STOP_SSE:
        if fit.iterations >= 2:
            now, before = fit.sse_history[-1], fit.sse_history[-2]
            fit.converged = abs(now - before) <= rel_tol * now
    elif stop != STOP_FIXED:
        raise ValueError(f"unknown stop rule {stop!r}")
    fit.finished = fit.converged or fit.iterations >= max_iter or not fit.centres


def fit_runs_together(points: DataFrame, runs: Sequence[Run], stop: str = STOP_SSE, max_iter: int = 100,
                      tol: float = 0.01, rel_tol: float = 1e-9, precision: int | None = 6,
                      features: Sequence[str] = FEATURES, extra_means: Sequence[str] = (),
                      on_finish: Callable[[RunFit], None] | None = None,
                      on_pass: Callable[[int], None] | None = None,
                      persist: bool = True, runs_per_scan: int = RUNS_PER_SCAN) -> list[RunFit]:
    """Fit every run from its own centres and metric; unfinished runs share each iteration's scan.

    Centres without points are dropped and the others keep their ids; a run
    without any centre ends with no clusters and no error. Each
    run stops by ``stop`` (see the module constants) or at ``max_iter``;
    ``on_finish`` is called as each run finishes, e.g. to record it durably,
    and ``on_pass`` with the pass number after every iteration. The groups of
    points that passes scan are persisted for the loop. Runs
    are independent, so more than ``runs_per_scan`` unfinished runs take
    several scans per iteration, which keeps each point's fan-out bounded.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if runs_per_scan < 1:
        raise ValueError("runs_per_scan must be at least 1")
    fits = [RunFit(run=r, centres=dict(r.centres)) for r in runs]
    for f in fits:
        f.finished = not f.centres
        if f.finished and on_finish is not None:
            on_finish(f)
    packed = pack_points(prepare_features(points, features, extra_means), features, extra_means)
    if persist:
        packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    passes = 0
    try:
        while True:
            active = [f for f in fits if not f.finished]
            if not active:
                break
            states: dict[int, dict[int, ClusterState]] = {}
            for start in range(0, len(active), runs_per_scan):
                group = [Run(f.run_id, f.run.k, f.run.metric, f.centres) for f in active[start:start + runs_per_scan]]
                states.update(lloyd_pass(packed, group, features, extra_means, precision))
            for f in active:
                _advance(f, states[f.run_id], stop, max_iter, tol, rel_tol)
                if f.finished and on_finish is not None:
                    on_finish(f)
            passes += 1
            if on_pass is not None:
                on_pass(passes)
    finally:
        if persist:
            packed.unpersist()
    return fits


def fit_summary_frame(spark: SparkSession, fits: Sequence[RunFit]) -> DataFrame:
    """``(run_id, k, metric, sse, iterations, converged, effective_k)`` per fitted run."""
    rows = [(f.run_id, f.run.k, f.run.metric, f.sse, f.iterations, f.converged, f.effective_k) for f in fits]
    return spark.createDataFrame(
        rows, "run_id int, k int, metric string, sse double, iterations int, converged boolean, effective_k int")
