"""The sweep: many (k, metric, seeds) configurations fitted together, the best kept per k.

Per-configuration views (assignment to the initial seeds, one update step,
counts and rankings per cluster) are single scans of the points. The fit
runs every unfinished configuration in the same scan per iteration; winners
are chosen per requested k by the error compared at nine significant digits,
ties to the lowest run_id. Profiles of the winners take one more scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.distance import EUCLIDEAN, check_metric
from segmenta.operators import lloyd, profile, report
from segmenta.operators.assign import assign_nearest, assign_runs, seed_distances as seed_distance_rows
from segmenta.operators.seeding import seeded_runs
from segmenta.plans import tables
from segmenta.session import lasting_dir, new_output_dir
from segmenta.sources.points import read_points
from segmenta.sources.runs import Run, run_groups, runs_frame

RUN_KEYS = ["run_id", "cluster_id"]
WINNER_KEYS = ["k", "cluster_id"]
MAX_ITER = 100
REL_TOL = 1e-9
SSE_DIGITS = 9


# Views against the initial seeds of every configuration.

def seed_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's Euclidean and Manhattan distance to each initial centre of the first configuration."""
    run = tables.first_run(spark, tables_dir)
    return seed_distance_rows(tables.points(spark, tables_dir, tables.FIT_COLUMNS), run.centres)


def assign_nearest_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's Euclidean-nearest initial centre of the first configuration."""
    run = tables.first_run(spark, tables_dir)
    return assign_nearest(tables.points(spark, tables_dir, tables.FIT_COLUMNS), run.centres, EUCLIDEAN) \
        .select("line_id", "cluster_id")


def _assigned(spark: SparkSession, tables_dir: str, keep: Sequence[str]) -> DataFrame:
    return _assigned_to_all(tables.points(spark, tables_dir, ["line_id", "rating", "popularity", *keep]),
                            tables.runs(spark, tables_dir), keep)


def _assigned_to_all(points: DataFrame, groups: Iterable[Sequence[Run]], keep: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [assign_runs(points, runs, keep=keep) for runs in list(groups) or [[]]])


def assign_runs_to_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's nearest initial centre in every configuration, under its metric."""
    return _assigned(spark, tables_dir, ["line_id"]).select("line_id", "run_id", "cluster_id")


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean features and size of each cluster of the seed assignment."""
    stats = lloyd.cluster_stats(_assigned(spark, tables_dir, ["rating", "popularity"]), RUN_KEYS, precision=None)
    return stats.select(*RUN_KEYS, F.col("mean_rating").alias("rating"),
                        F.col("mean_popularity").alias("popularity"), "size")


def lloyd_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assign-and-average pass per configuration and the squared movement of each centre."""
    stats = lloyd.cluster_stats(_assigned(spark, tables_dir, ["rating", "popularity"]), RUN_KEYS, precision=6)
    seeds = F.broadcast(tables.run_specs(spark, tables_dir)
                        .select("run_id", F.posexplode("seeds").alias("cluster_id", "seed"))
                        .select("run_id", F.col("cluster_id").cast("int"),
                                F.col("seed.rating").alias("seed_rating"),
                                F.col("seed.popularity").alias("seed_popularity")))
    shift = ((F.col("rating") - F.col("seed_rating")) ** 2 + (F.col("popularity") - F.col("seed_popularity")) ** 2)
    return (stats.join(seeds, RUN_KEYS)
            .select(*RUN_KEYS, "rating", "popularity", "size", shift.alias("shift")))


def clustering_sse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration: squared Euclidean error of the seed assignment around its cluster means."""
    stats = lloyd.cluster_stats(_assigned(spark, tables_dir, ["rating", "popularity"]), RUN_KEYS, precision=None)
    return stats.groupBy("run_id").agg(F.sum("spread").alias("sse"))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean rating and mean raw review count of each cluster of the seed assignment."""
    return profile.cluster_summary(_assigned(spark, tables_dir, ["rating", "review_count"]), RUN_KEYS)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned category occurrences per cluster of the seed assignment."""
    return profile.category_counts(_assigned(spark, tables_dir, ["categories"]), RUN_KEYS)


def category_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category items exactly as split, per cluster of the seed assignment."""
    pts = read_points(tables.lines(spark, tables_dir, "point_lines"), raw_categories=True,
                      columns=["line_id", "rating", "popularity"])
    assigned = _assigned_to_all(pts, tables.runs(spark, tables_dir), ["raw_categories"])
    return profile.category_counts(assigned, RUN_KEYS, column="raw_categories")


def city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per cluster of the seed assignment and city."""
    return profile.city_counts(_assigned(spark, tables_dir, ["city"]), RUN_KEYS)


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per cluster of the seed assignment and state."""
    return profile.state_counts(_assigned(spark, tables_dir, ["state"]), RUN_KEYS)


def rank_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All categories of each seed-assignment cluster, ranked by frequency."""
    return profile.rank_categories(_assigned(spark, tables_dir, ["categories"]), RUN_KEYS)


def top_categories(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent categories of each seed-assignment cluster."""
    return profile.top_categories(_assigned(spark, tables_dir, ["categories"]), RUN_KEYS, n)


def top_cities(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n cities with most businesses in each seed-assignment cluster."""
    return profile.top_cities(_assigned(spark, tables_dir, ["city"]), RUN_KEYS, n)


def top_states(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n states with most businesses in each seed-assignment cluster."""
    return profile.top_states(_assigned(spark, tables_dir, ["state"]), RUN_KEYS, n)


# Fitting every configuration.

def fit_all(points: DataFrame, runs: Sequence[Run], max_iter: int = MAX_ITER, rel_tol: float = REL_TOL,
            on_finish=None, on_pass=None) -> list[lloyd.RunFit]:
    """Fit every configuration to convergence; the metric code of each is checked first."""
    for r in runs:
        check_metric(r.metric)
    return lloyd.fit_runs_together(points, runs, stop=lloyd.STOP_SSE, max_iter=max_iter, rel_tol=rel_tol,
                                   extra_means=["review_count"], on_finish=on_finish, on_pass=on_pass)


def fit_groups(points: DataFrame, groups: Iterable[Sequence[Run]]) -> Iterator[lloyd.RunFit]:
    """The fits of all configurations, one group after another."""
    for runs in groups:
        yield from fit_all(points, runs)


def sse_key(sse: float | None) -> float:
    """The error rounded to nine significant digits, so equal clusterings tie."""
    return float("inf") if sse is None else float(f"{sse:.{SSE_DIGITS}g}")


def winners(fits: Iterable[lloyd.RunFit]) -> dict[int, lloyd.RunFit]:
    """Per requested k, the fit with the smallest error; ties to the lowest run_id."""
    best: dict[int, lloyd.RunFit] = {}
    for f in fits:
        other = best.get(f.run.k)
        if other is None or (sse_key(f.sse), f.run_id) < (sse_key(other.sse), other.run_id):
            best[f.run.k] = f
    return dict(sorted(best.items()))


def _best(spark: SparkSession, tables_dir: str) -> dict[int, lloyd.RunFit]:
    """The winners among the stored configurations; only what the fit reads is kept for its length."""
    with tables.parsed_points(spark, tables_dir, tables.FIT_COLUMNS) as pts:
        return winners(fit_groups(pts, tables.runs(spark, tables_dir)))


def fit_runs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per configuration: k, metric, final error, iterations, converged and effective_k, written as a table."""
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "fits")
    lloyd.fit_summary_frame(spark, []).write.mode("overwrite").parquet(f"{out}/fits")
    with tables.parsed_points(spark, tables_dir, tables.FIT_COLUMNS) as pts:
        for runs in tables.runs(spark, tables_dir):
            lloyd.fit_summary_frame(spark, fit_all(pts, runs)).write.mode("append").parquet(f"{out}/fits")
    return spark.read.parquet(f"{out}/fits")


def best_run_per_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested k, the fitted configuration with the lowest error."""
    rows = [(k, f.run_id, f.run.metric, f.sse, f.effective_k) for k, f in _best(spark, tables_dir).items()]
    return spark.createDataFrame(rows, "k int, run_id int, metric string, sse double, effective_k int")


def _shared_pairs(points: DataFrame, fits: Sequence[lloyd.RunFit]) -> dict[tuple[int, int], int]:
    """For every two runs: how many pairs of points share a cluster in both.

    Points are grouped by their clusters in all the runs first, so what two runs have in common is counted on few rows.
    """
    runs = [Run(f.run_id, f.run.k, f.run.metric, f.assignment_centres) for f in fits]
    pairs = (points.groupBy("rating", "popularity").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id")))
    labels = (assign_runs(pairs, runs, keep=["line_id", "n"]).groupBy("line_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("run_id", "cluster_id"))).alias("labels"))
              .groupBy("labels").agg(F.sum("n").alias("n")))
    both = (labels.select("labels", "n", F.posexplode("labels").alias("i", "a"))
            .select("n", "a", F.explode(F.expr("slice(labels, i + 2, size(labels))")).alias("b"))
            .groupBy("a", "b").agg(F.sum("n").cast("decimal(19, 0)").alias("n"))
            .groupBy("a.run_id", F.col("b.run_id").alias("other")).agg(F.sum(F.expr("n * (n - 1)")).alias("n")))
    return {(r.run_id, r.other): int(r.n) // 2 for r in both.collect()}


def agreement(shared: int, first: int, second: int, total: int) -> float:
    """The adjusted Rand index, from pairs of points: those that share a cluster in both runs, in each, and all."""
    if first == second and first in (0, total):
        return 1.0
    expected = first * second / total
    return (shared - expected) / ((first + second) / 2 - expected)


def seed_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per k and metric: how well the runs from different seeds agree, and the range of their errors."""
    rows = []
    with tables.parsed_points(spark, tables_dir, tables.FIT_COLUMNS) as pts:
        groups: dict[tuple[int, str], list[lloyd.RunFit]] = {}
        for f in fit_groups(pts, tables.runs(spark, tables_dir)):
            groups.setdefault((f.run.k, f.run.metric), []).append(f)
        for (k, metric), fits in sorted(groups.items()):
            sizes = {f.run_id: [c.size for c in f.clusters.values()] for f in fits}
            within = {i: sum(n * (n - 1) // 2 for n in s) for i, s in sizes.items()}
            points = sum(sizes[fits[0].run_id])
            shared = _shared_pairs(pts, fits) if len(fits) > 1 else {}
            found = [agreement(shared.get((a, b), 0), within[a], within[b], points * (points - 1) // 2) for a, b in combinations(sorted(sizes), 2)]
            errors = [f.sse for f in fits]
            rows.append((k, metric, len(fits), sum(found) / len(found) if found else None, min(found, default=None), min(errors), max(errors)))
    return spark.createDataFrame(rows, "k int, metric string, runs int, mean_agreement double, min_agreement double, min_sse double, max_sse double")


WINNER_SCHEMA = ("k int, run_id int, cluster_id int, rating double, popularity double, size long, "
                 "avg_rating double, avg_reviews double")


def winner_rows(best: dict[int, lloyd.RunFit]) -> list[tuple]:
    """One tuple per non-empty cluster of each winner, in ``WINNER_SCHEMA`` order."""
    return [(k, f.run_id, cid, c.centre[0], c.centre[1], c.size, c.mean[0],
             None if c.extras.get("review_count") is None else float(c.extras["review_count"]))
            for k, f in best.items() for cid, c in sorted(f.clusters.items())]


def winner_assignment(points: DataFrame, best: dict[int, lloyd.RunFit], final: bool = False) -> DataFrame:
    """Points labelled per k by that k's winner: the last iteration's centres, or the final ones."""
    runs = [Run(k, f.run.k, f.run.metric, f.centres if final else f.assignment_centres) for k, f in best.items()]
    return assign_runs(points, runs).withColumnRenamed("run_id", "k")


def _winner_profile(spark: SparkSession, tables_dir: str, best: dict[int, lloyd.RunFit]) -> DataFrame:
    assigned = winner_assignment(tables.points(spark, tables_dir, tables.PROFILE_COLUMNS), best)
    return profile.profile(assigned, WINNER_KEYS, categories_top=5, cities_top=5, states_top=5)


def kmeans_sweep(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit all configurations; per requested k the winning run's clusters with size and means.

    Writes the winners' top five categories, cities and states and the per-k
    text report to ``output_dir``.
    """
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "sweep")
    best = _best(spark, tables_dir)
    spark.createDataFrame(winner_rows(best), WINNER_SCHEMA).write.mode("overwrite").parquet(f"{out}/clusters")
    clusters = spark.read.parquet(f"{out}/clusters")
    _winner_profile(spark, tables_dir, best).write.mode("overwrite").parquet(f"{out}/profile")
    report.sweep_report(clusters, spark.read.parquet(f"{out}/profile")) \
        .write.mode("overwrite").parquet(f"{out}/report")
    return clusters


def sweep_profile(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top five categories, cities and states of each k's winning clusters, written as a table."""
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "sweep-profile")
    _winner_profile(spark, tables_dir, _best(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


def sweep_report_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One plain-text report block per requested k for its winning run."""
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "sweep-report")
    best = _best(spark, tables_dir)
    clusters = spark.createDataFrame(winner_rows(best), WINNER_SCHEMA)
    report.sweep_report(clusters, _winner_profile(spark, tables_dir, best)).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def label_points_best(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every point labelled, per k, with the nearest final centre of that k's winner.

    The points are parsed once for the fit and the labelling; the labels are
    written as a table to ``output_dir`` and returned read back from it.
    """
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "labels")
    with tables.parsed_points(spark, tables_dir, tables.FIT_COLUMNS) as pts:
        best = winners(fit_groups(pts, tables.runs(spark, tables_dir)))
        winner_assignment(pts.select("line_id", "rating", "popularity"), best, final=True) \
            .select("line_id", "k", "cluster_id").write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def sweep_generated_runs(spark: SparkSession, tables_dir: str, n: int = 50, output_dir: str | None = None) -> DataFrame:
    """Fit the stored configurations together with n generated ones; per k, the winning run's clusters.

    Writes the merged configurations, and the winners' top five categories,
    cities and states, to ``output_dir``.
    """
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "generated-sweep")
    stored = tables.run_specs(spark, tables_dir)
    last = stored.agg(F.max("run_id")).first()[0]
    with tables.parsed_points(spark, tables_dir, [*tables.FIT_COLUMNS, "business_id"]) as pts:
        generated = seeded_runs(pts, first_id=0 if last is None else last + 1, n=n)
        stored.unionByName(runs_frame(spark, generated)).write.mode("overwrite").parquet(f"{out}/runs")
        best = winners(fit_groups(pts, run_groups(spark.read.parquet(f"{out}/runs"))))
    _winner_profile(spark, tables_dir, best).write.mode("overwrite").parquet(f"{out}/profile")
    runs = spark.createDataFrame([(k, f.run.metric, f.sse) for k, f in best.items()], "k int, metric string, sse double")
    return spark.createDataFrame(winner_rows(best), WINNER_SCHEMA).join(F.broadcast(runs), "k").select(
        "k", "run_id", "metric", "sse", "cluster_id", "rating", "popularity", "size", "avg_rating", "avg_reviews")


# A sweep that survives being stopped.

_CLUSTER_RECORD = ("array<struct<cluster_id:int, rating:double, popularity:double, size:bigint, "
                   "mean_rating:double, mean_popularity:double, avg_reviews:double, spread:double>>")
_CENTRE_RECORD = "array<struct<cluster_id:int, rating:double, popularity:double>>"
FINISHED_SCHEMA = (f"inputs string, run_id int, k int, metric string, iterations int, converged boolean, "
                   f"sse_history array<double>, clusters {_CLUSTER_RECORD}, assignment_centres {_CENTRE_RECORD}")


def _points_digest(points: DataFrame) -> str:
    """A text that changes with the points a fit reads, whatever their order."""
    digest = F.xxhash64("rating", "popularity", "review_count").cast("decimal(38,0)")
    return str(tuple(points.agg(F.count(F.lit(1)), F.sum(digest)).first()))


def _inputs(points_digest: str, run: Run) -> str:
    """What a finished fit depends on."""
    return hashlib.md5(f"{points_digest} {run.k} {run.metric} {sorted(run.centres.items())}".encode()).hexdigest()


def _record(fit: lloyd.RunFit, inputs: str) -> tuple:
    clusters = [(cid, c.centre[0], c.centre[1], c.size, c.mean[0], c.mean[1],
                 None if c.extras.get("review_count") is None else float(c.extras["review_count"]), c.spread)
                for cid, c in sorted(fit.clusters.items())]
    centres = [(cid, c[0], c[1]) for cid, c in sorted(fit.assignment_centres.items())]
    return (inputs, fit.run_id, fit.run.k, fit.run.metric, fit.iterations, fit.converged,
            list(fit.sse_history), clusters, centres)


def _restore(row, run: Run) -> lloyd.RunFit:
    clusters = {c["cluster_id"]: lloyd.ClusterState(
        size=int(c["size"]), mean=(c["mean_rating"], c["mean_popularity"]), centre=(c["rating"], c["popularity"]),
        spread=c["spread"], extras={"review_count": c["avg_reviews"]}) for c in row["clusters"]}
    fit = lloyd.RunFit(run=run, centres={cid: s.centre for cid, s in clusters.items()},
                       iterations=row["iterations"], converged=row["converged"], finished=True,
                       sse_history=list(row["sse_history"]), clusters=clusters)
    fit.assignment_centres = {c["cluster_id"]: (c["rating"], c["popularity"]) for c in row["assignment_centres"]}
    return fit


def _recorded(spark: SparkSession, path: str, runs: Sequence[Run]) -> list:
    """The records of a group of runs; none where nothing was written yet."""
    try:
        records = spark.read.schema(FINISHED_SCHEMA).parquet(path)
    except AnalysisException:
        return []
    return records.where(F.col("run_id").between(runs[0].run_id, runs[-1].run_id)).collect()


def resumable_sweep(points: DataFrame, groups: Iterable[Sequence[Run]], state_dir: str, on_pass=None) -> DataFrame:
    """The sweep's winner clusters, fitted so that a stopped sweep resumes where it left off.

    Each run is recorded under ``state_dir/finished`` the moment it finishes,
    with a digest of its points, k, metric and centres. Later calls fit only the
    runs without a record of the same inputs; all of a group share each scan.
    """
    spark = points.sparkSession
    finished = f"{state_dir.rstrip('/')}/finished"
    digest = _points_digest(points)

    def record(fit: lloyd.RunFit) -> None:
        spark.createDataFrame([_record(fit, _inputs(digest, fit.run))], FINISHED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(finished)

    def fits() -> Iterator[lloyd.RunFit]:
        for runs in groups:
            known = {row["inputs"]: row for row in _recorded(spark, finished, runs)}
            pending = [r for r in runs if _inputs(digest, r) not in known]
            yield from (_restore(known[_inputs(digest, r)], r) for r in runs if _inputs(digest, r) in known)
            if pending:
                yield from fit_all(points, pending, on_finish=record, on_pass=on_pass)

    return spark.createDataFrame(winner_rows(winners(fits())), WINNER_SCHEMA)


def kmeans_sweep_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The sweep's winner clusters, recorded run by run so a stopped sweep can resume, in a later session too."""
    state = state_dir or lasting_dir(spark, "sweep-state", tables_dir)
    with tables.parsed_points(spark, tables_dir, tables.FIT_COLUMNS) as pts:
        return resumable_sweep(pts, tables.runs(spark, tables_dir), state)
