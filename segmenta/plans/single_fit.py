"""The single Euclidean k-means fit and what is built from it.

Seeds come from ``seed_centres``; each iteration is one scan of the
persisted features; the fit stops after the first iteration whose summed
squared centre movement is below ``tol`` with no centre dropped, or at
``max_iter``. Profiles and reports are computed once, after the loop, over
the last assignment (the last iteration's input centres).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.distance import EUCLIDEAN
from segmenta.operators import lloyd, mixture, profile, report, seeding
from segmenta.operators.assign import assign_nearest
from segmenta.operators.silhouette import silhouettes
from segmenta.plans import tables
from segmenta.session import new_output_dir
from segmenta.sources.listings import read_text_lines
from segmenta.sources.points import read_points, rejected_counts
from segmenta.sources.runs import Run

CLUSTER_SCHEMA = "cluster_id int, rating double, popularity double, size long"


def fit_single(points: DataFrame, k: int = 4, max_iter: int = 20, tol: float = 0.01, seed: int = 1,
               stop: str = lloyd.STOP_MOVEMENT, centres: dict | None = None) -> lloyd.RunFit:
    """Fit one Euclidean clustering from reproducible seeds (or the given ``centres``)."""
    start = centres if centres is not None else seeding.seed_centres(points, k, seed)
    run = Run(0, k, EUCLIDEAN, start)
    return lloyd.fit_runs_together(points, [run], stop=stop, max_iter=max_iter, tol=tol)[0]


def clusters_frame(spark: SparkSession, fit: lloyd.RunFit) -> DataFrame:
    """``(cluster_id, rating, popularity, size)`` of a fit's final clusters."""
    rows = [(cid, c.centre[0], c.centre[1], c.size) for cid, c in sorted(fit.clusters.items())]
    return spark.createDataFrame(rows, CLUSTER_SCHEMA)


def last_assignment(points: DataFrame, fit: lloyd.RunFit) -> DataFrame:
    """Points labelled as in the fit's last iteration."""
    return assign_nearest(points, fit.assignment_centres, EUCLIDEAN)


def kmeans_single_fit(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20, tol: float = 0.01,
                      output_dir: str | None = None) -> DataFrame:
    """Cluster all valid points into k groups by rating and popularity.

    Also writes the malformed-line counts and the text report to ``output_dir``.
    """
    return cluster_lines(tables.lines(spark, tables_dir, "point_lines"), k, max_iter, tol, output_dir)


def cluster_text_folder(spark: SparkSession, folder: str, k: int = 4, max_iter: int = 20, tol: float = 0.01,
                        output_dir: str | None = None) -> DataFrame:
    """As ``kmeans_single_fit``, for a folder of text files with a nine-field line for each business."""
    return cluster_lines(tables.spread(read_text_lines(spark, folder)), k, max_iter, tol, output_dir)


def cluster_lines(lines: DataFrame, k: int, max_iter: int, tol: float, output_dir: str | None = None) -> DataFrame:
    """Fit and describe the clusters of nine-field lines ``(line_id, value)``; earlier output is replaced."""
    spark = lines.sparkSession
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "single-fit")
    rejects = Observation()
    with tables.parsed_lines(lines, tables.SEED_COLUMNS, rejects) as pts:
        rejected_counts(spark, rejects).write.mode("overwrite").parquet(f"{out}/malformed")
        fit = fit_single(pts, k, max_iter, tol)
    clusters = clusters_frame(spark, fit)
    write_report(clusters, last_assignment(read_points(lines, columns=tables.PROFILE_COLUMNS), fit), f"{out}/report")
    clusters.write.mode("overwrite").parquet(f"{out}/clusters")
    return spark.read.parquet(f"{out}/clusters")


def fit_kmeans(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20,
               tol: float = 0.01) -> DataFrame:
    """One row: iterations, converged, effective_k and the error around the final centres."""
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter, tol)
    return spark.createDataFrame(
        [(fit.iterations, fit.converged, fit.effective_k, fit.sse_to_centres())],
        "iterations int, converged boolean, effective_k int, sse double")


def kmeans_five_steps(spark: SparkSession, tables_dir: str, k: int = 4, steps: int = 5) -> DataFrame:
    """Exactly ``steps`` Euclidean iterations from the reproducible seeds."""
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter=steps, stop=lloyd.STOP_FIXED)
    return clusters_frame(spark, fit)


def fit_ks(points: DataFrame, ks: Sequence[int], max_iter: int = 20, tol: float = 0.01,
           seed: int = 1) -> list[lloyd.RunFit]:
    """The single fit once per k, with k as run_id; all share each scan."""
    seeds = seeding.seed_centres(points, max(ks), seed)
    runs = [Run(k, k, EUCLIDEAN, {i: seeds[i] for i in range(k)}) for k in ks]
    return lloyd.fit_runs_together(points, runs, stop=lloyd.STOP_MOVEMENT, max_iter=max_iter, tol=tol)


def score_each_k(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """How well the clustering of each k separates the points, and which k does it best.

    Silhouettes are compared at nine significant digits; the smallest k wins a tie.
    """
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fits = fit_ks(pts, ks)
        scores = silhouettes(pts, fits)
    known = [(-float(f"{score:.9g}"), k) for k, score in scores.items() if score is not None]
    best = min(known)[1] if known else None
    return spark.createDataFrame(
        [(f.run_id, f.effective_k, f.sse_to_centres(), scores[f.run_id], f.run_id == best) for f in fits],
        "k int, effective_k int, sse double, silhouette double, best boolean")


def soft_segments(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20, tol: float = 0.01) -> DataFrame:
    """Every point's degree of membership in each segment, at six decimals; the segments start as the single fit's clusters."""
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter, tol)
        segments, _ = mixture.fit_mixture(last_assignment(pts.select("line_id", "rating", "popularity"), fit))
    if segments is None:
        return spark.createDataFrame([], "line_id long, cluster_id int, membership double")
    labels = mixture.soft_labels(tables.points(spark, tables_dir, ["line_id", "rating", "popularity"]), segments)
    return labels.withColumn("membership", F.round("membership", 6))


def cluster_category_lift(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20,
                          tol: float = 0.01) -> DataFrame:
    """Which categories set each cluster apart: their share in the cluster against their share overall."""
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter, tol)
    assigned = last_assignment(tables.points(spark, tables_dir, ["rating", "popularity", "categories"]), fit)
    return profile.category_lift(assigned, {i: c.size for i, c in fit.clusters.items()})


def fit_each_k(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (2, 3, 4, 5, 6),
               max_iter: int = 20, tol: float = 0.01, seed: int = 1) -> DataFrame:
    """The single fit once per k, all k fitted together over one scan per iteration."""
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fits = fit_ks(pts, ks, max_iter, tol, seed)
    rows = [(f.run_id, cid, c.centre[0], c.centre[1], c.size) for f in fits for cid, c in sorted(f.clusters.items())]
    return spark.createDataFrame(rows, "k int, cluster_id int, rating double, popularity double, size long")


def _profile(assigned: DataFrame) -> DataFrame:
    return profile.profile(assigned, ["cluster_id"], categories_top=None, cities_top=5, states_top=5)


def write_report(clusters: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write a text block per cluster: centre, size, all categories, top five cities and states."""
    report.cluster_report(clusters, _profile(assigned)).write.mode("overwrite").parquet(path)


def cluster_profile(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20,
                    output_dir: str | None = None) -> DataFrame:
    """All categories and the top five cities and states of each single-fit cluster, written as a table."""
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "single-fit-profile")
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter)
    _profile(last_assignment(tables.points(spark, tables_dir, tables.PROFILE_COLUMNS), fit)).write.mode("overwrite").parquet(f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


def cluster_report_text(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20,
                        output_dir: str | None = None) -> DataFrame:
    """The text report block of each single-fit cluster; earlier report output is replaced."""
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "single-fit-report")
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        fit = fit_single(pts, k, max_iter)
    write_report(clusters_frame(spark, fit), last_assignment(tables.points(spark, tables_dir, tables.PROFILE_COLUMNS), fit),
                 f"{out}/report")
    report_df = spark.read.parquet(f"{out}/report")
    report_df.select(F.col("text").alias("value")).coalesce(1).write.mode("overwrite").text(f"{out}/report_text")
    return report_df


def sample_fit_kmeans(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20, tol: float = 0.01,
                      fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Fit on the reproducible sample, then label every point with the sample's centres.

    The points are parsed once for the job; the iterations scan only the
    sample, and one final scan over all points gives each cluster's full size
    and the mean of its points (k rows), so the result can be compared with
    the full fit.
    """
    with tables.parsed_points(spark, tables_dir, tables.SEED_COLUMNS) as pts:
        sample = seeding.sample_points(pts, fraction, seed).select("line_id", "rating", "popularity")
        fit = fit_single(sample, k, max_iter, tol, centres=seeding.seed_centres(pts, k, seed, fraction))
        full = (assign_nearest(pts, fit.centres, EUCLIDEAN).groupBy("cluster_id")
                .agg(F.count(F.lit(1)).alias("full_size"),
                     F.avg("rating").alias("full_mean_rating"),
                     F.avg("popularity").alias("full_mean_popularity"))
                .collect())
    rows = {r["cluster_id"]: r for r in full}
    return spark.createDataFrame(
        [(cid, c.centre[0], c.centre[1], c.size,
          *((rows[cid]["full_size"], rows[cid]["full_mean_rating"], rows[cid]["full_mean_popularity"])
            if cid in rows else (None, None, None)))
         for cid, c in sorted(fit.clusters.items())],
        "cluster_id int, rating double, popularity double, sample_size long, full_size long, "
        "full_mean_rating double, full_mean_popularity double")
