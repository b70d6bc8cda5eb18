"""Streaming clustering against arriving points: running counts and online centres.

Both jobs keep their results under ``batch_id=<n>`` partitions written with
dynamic overwrite, so a micro-batch replayed after a restart replaces its
own output instead of adding to it; the stream checkpoint (and, for counts,
the aggregation state) makes every line count once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.distance import EUCLIDEAN
from segmenta.operators.assign import assign_nearest
from segmenta.plans import tables
from segmenta.sources.points import read_points
from segmenta.streaming.source import line_stream, progress_dir, run_until_drained, table_glob, write_batch

CENTRE_SCHEMA = "cluster_id int, rating double, popularity double, weight double"
# The point columns the online jobs read.
FEATURE_COLUMNS = ("line_id", "rating", "popularity")


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    last = df.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return df.filter(F.col("batch_id") == last).drop("batch_id")


def running_cluster_counts(lines: DataFrame, centres: Mapping[int, Sequence[float]], output_dir: str) -> None:
    """Count arriving valid points per nearest (Euclidean) fixed centre; the counts live in stream state."""
    out = output_dir.rstrip("/")
    counts = (assign_nearest(read_points(lines, columns=FEATURE_COLUMNS), centres, EUCLIDEAN)
              .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, f"{out}/counts"))
              .option("checkpointLocation", f"{out}/checkpoint"))
    run_until_drained(writer)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest running counts per cluster."""
    latest = _latest(spark, f"{output_dir.rstrip('/')}/counts")
    if latest is None:
        return spark.createDataFrame([], "cluster_id int, n long")
    return latest.select("cluster_id", "n")


def streaming_cluster_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running point counts per initial centre of the first configuration, fed by ``point_lines``."""
    centres = tables.first_run(spark, tables_dir).centres
    source = table_glob(tables_dir, "point_lines")
    out = output_dir.rstrip("/") if output_dir else progress_dir(
        spark, "cluster-count-stream", source, str(sorted(centres.items())))
    running_cluster_counts(line_stream(spark, source), centres, out)
    return current_counts(spark, out)


def online_kmeans(lines: DataFrame, initial: Mapping[int, Sequence[float]], output_dir: str,
                  decay: float = 1.0) -> None:
    """Move centres with every micro-batch: each becomes the weighted mean of its old self and its new points.

    A centre of weight w that receives n points summing to s becomes
    ``(c * w * decay + s) / (w * decay + n)`` with weight ``w * decay + n``;
    ``decay`` below 1 lets old data fade. Centres are read from the latest
    earlier batch's state, so a replayed batch recomputes the same centres.
    """
    out = output_dir.rstrip("/")
    path = f"{out}/centres"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest(spark, path, before=batch_id)
        if previous is None:
            state = {cid: (float(c[0]), float(c[1]), 0.0) for cid, c in initial.items()}
        else:
            state = {r["cluster_id"]: (r["rating"], r["popularity"], r["weight"]) for r in previous.collect()}
        centres = {cid: (s[0], s[1]) for cid, s in state.items()}
        sums = {r["cluster_id"]: r for r in
                assign_nearest(read_points(batch, columns=FEATURE_COLUMNS), centres, EUCLIDEAN)
                .groupBy("cluster_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sr"), F.sum("popularity").alias("sp"))
                .collect()}
        rows = []
        for cid, (x, y, w) in sorted(state.items()):
            kept = w * decay
            got = sums.get(cid)
            if got is None:
                rows.append((cid, x, y, kept))
                continue
            weight = kept + got["n"]
            rows.append((cid, (x * kept + got["sr"]) / weight, (y * kept + got["sp"]) / weight, weight))
        write_batch(spark.createDataFrame(rows, CENTRE_SCHEMA), batch_id, path)

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint")
    run_until_drained(writer)


def current_centres(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest online centres with their accumulated weights."""
    latest = _latest(spark, f"{output_dir.rstrip('/')}/centres")
    if latest is None:
        return spark.createDataFrame([], CENTRE_SCHEMA)
    return latest.select("cluster_id", "rating", "popularity", "weight")


def streaming_kmeans(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     decay: float = 1.0) -> DataFrame:
    """Online centres fed by ``point_lines``, starting from the first configuration's seeds."""
    initial = tables.first_run(spark, tables_dir).centres
    source = table_glob(tables_dir, "point_lines")
    out = output_dir.rstrip("/") if output_dir else progress_dir(
        spark, "online-kmeans", source, str(sorted(initial.items())), str(decay))
    online_kmeans(line_stream(spark, source), initial, out, decay)
    return current_centres(spark, out)
