"""Plain-text cluster reports built from the cluster and profile tables.

Each block is assembled with ``collect_list`` of ``(rank, line)`` per cluster
and dimension, sorted and joined; a group holds one cluster's ranked values,
already cut to the top n where the report asks for a top n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.operators.profile import CATEGORY, CITY, STATE


def _section_lines(prof: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per cluster, one ``value: n`` line list per dimension, in rank order."""
    line = F.concat(F.col("value"), F.lit(": "), F.col("n").cast("string"))
    per_dim = (prof.groupBy(*keys, "dimension")
               .agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("items"))
               .withColumn("lines", F.transform("items", lambda s: s["line"])))
    empty = F.array().cast("array<string>")
    return (per_dim.groupBy(*keys)
            .agg(*[F.coalesce(F.max(F.when(F.col("dimension") == d, F.col("lines"))), empty).alias(d)
                   for d in (CATEGORY, CITY, STATE)]))


def _blocks(clusters: DataFrame, prof: DataFrame, keys: Sequence[str], facts: Sequence[Column] = ()) -> DataFrame:
    """One text block per cluster: its centre, its size, further facts, then its ranked values by dimension."""
    empty = F.array().cast("array<string>")
    parts = [F.array(
        F.format_string("Centroid: %d\t%.6f\t%.6f", F.col("cluster_id"), F.col("rating"), F.col("popularity")),
        F.concat(F.lit("Cluster Size: "), F.col("size").cast("string")), *facts)]
    for title, dimension in (("Business Types:", CATEGORY), ("Top Cities:", CITY), ("Top States:", STATE)):
        parts += [F.array(F.lit(""), F.lit(title)), F.coalesce(F.col(dimension), empty)]
    return (clusters.join(_section_lines(prof, keys), list(keys), "left")
            .withColumn("text", F.array_join(F.concat(*parts), "\n")))


def cluster_report(clusters: DataFrame, prof: DataFrame) -> DataFrame:
    """``(cluster_id, text)``: the single-fit report block per cluster.

    ``clusters`` holds ``cluster_id, rating, popularity, size``; ``prof`` the
    ranked ``category``, ``city`` and ``state`` values of the last assignment.
    """
    return _blocks(clusters, prof, ["cluster_id"]).select("cluster_id", "text")


def sweep_report(clusters: DataFrame, prof: DataFrame) -> DataFrame:
    """``(k, text)``: for each requested k, the winning run and a block for each of its clusters.

    ``clusters`` holds ``k, run_id, cluster_id, rating, popularity, size,
    avg_rating, avg_reviews``; ``prof`` the top values keyed by ``k, cluster_id``.
    """
    means = F.format_string("Mean rating %.2f, mean reviews %.1f", F.col("avg_rating"), F.col("avg_reviews"))
    per_k = (_blocks(clusters, prof, ["k", "cluster_id"], [means]).groupBy("k", "run_id")
             .agg(F.array_sort(F.collect_list(F.struct("cluster_id", "text"))).alias("blocks")))
    title = F.format_string("k=%d: run %d, %d clusters", F.col("k"), F.col("run_id"), F.size("blocks"))
    return per_k.select("k", F.array_join(F.concat(F.array(title), F.col("blocks.text")), "\n\n").alias("text"))
