"""Jobs in which every business counts once, by its current record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.text import CATEGORY_DELIMITER, distinct_lowered
from segmenta.operators import prepare as ops
from segmenta.operators.itemsets import frequent_sets
from segmenta.plans import prepare, single_fit, tables
from segmenta.session import new_output_dir
from segmenta.sources.points import POINT_COLUMNS


def dedupe_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current point per business_id: the largest review count, ties to the latest line."""
    return ops.dedupe_businesses(tables.points(spark, tables_dir))


def category_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, in lower case: its businesses, the level and spread of their ratings, their mean review count."""
    columns = ["line_id", "business_id", "rating", "review_count", "categories"]
    current = ops.dedupe_businesses(tables.points(spark, tables_dir, columns))
    return (current.select("rating", "review_count", F.explode(distinct_lowered("categories")).alias("category"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
                 F.stddev_pop("rating").alias("rating_stddev"), F.avg("review_count").alias("avg_reviews")))


def category_sets(spark: SparkSession, tables_dir: str, least_share: float = 0.005) -> DataFrame:
    """The sets of two or more categories that at least this share of all businesses combine."""
    current = ops.dedupe_businesses(tables.points(spark, tables_dir, ["line_id", "business_id", "review_count", "categories"]))
    found = frequent_sets(current.select(distinct_lowered("categories").alias("items")), least_share)
    return found.select(F.array_join("items", CATEGORY_DELIMITER).alias("categories"), "size", "n", "share", "lift")


def area_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every postal area with its businesses, their reviews and mean rating, and the reviews per resident.

    Businesses are added up by zip before the join, so a busy area joins as one row.
    """
    areas = ops.area_population(tables.census_areas(spark, tables_dir)).select("zip", "population")
    per_zip = (ops.dedupe_businesses(tables.businesses(spark, tables_dir)).groupBy("zip")
               .agg(F.count(F.lit(1)).alias("businesses"), F.sum("review_count").alias("reviews"),
                    F.avg("rating").alias("avg_rating")))
    reviews = F.coalesce("reviews", F.lit(0))
    return areas.join(per_zip, "zip", "left").select(
        "zip", "population", F.coalesce("businesses", F.lit(0)).alias("businesses"), reviews.alias("reviews"),
        "avg_rating", F.when(F.col("population") > 0, reviews / F.col("population")).alias("reviews_per_head"))


def segment_businesses(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 20, tol: float = 0.01,
                       output_dir: str | None = None) -> DataFrame:
    """A segment label for every current business in a known postal area, straight from the raw lines.

    Writes the quarantined listing lines and their counts, the points, the
    labelled businesses and a text report per segment to ``output_dir``.
    """
    out = output_dir.rstrip("/") if output_dir else new_output_dir(spark, "segments")
    good = prepare.good_listings(tables.lines(spark, tables_dir, "listing_lines"), out)
    ops.prepare_points(ops.dedupe_businesses(good), tables.census_areas(spark, tables_dir)).select(*POINT_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    fit = single_fit.fit_single(points, k, max_iter, tol)
    labelled = single_fit.last_assignment(points, fit)
    labelled.select("business_id", "line_id", "name", "zip", "rating", "popularity", "cluster_id") \
        .write.mode("overwrite").parquet(f"{out}/segments")
    single_fit.write_report(single_fit.clusters_frame(spark, fit), labelled, f"{out}/report")
    return spark.read.parquet(f"{out}/segments")
