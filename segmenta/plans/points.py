"""Jobs over the nine-field point lines: reading, validation counts, features and seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.operators import seeding
from segmenta.plans import tables
from segmenta.sources import points as point_source


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points; malformed lines are dropped."""
    return tables.points(spark, tables_dir)


def filter_valid_lines(spark: SparkSession, tables_dir: str, min_fields: int = 9) -> DataFrame:
    """Point lines with at least ``min_fields`` fields, unchanged."""
    return point_source.filter_valid_lines(tables.lines(spark, tables_dir, "point_lines"), min_fields)


def count_points(spark: SparkSession, tables_dir: str, min_fields: int = 6) -> DataFrame:
    """The number of point lines with at least ``min_fields`` fields."""
    return point_source.count_points(tables.lines(spark, tables_dir, "point_lines"), min_fields)


def count_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point lines the reader rejects, counted by reason."""
    return point_source.count_malformed(tables.lines(spark, tables_dir, "point_lines"))


def popularity_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point: popularity with integer (floored) division next to the true ratio."""
    pts = tables.points(spark, tables_dir, ["line_id", "review_count", "population"])
    return pts.select(
        "line_id",
        point_source.popularity(integer_division=True).alias("popularity"),
        point_source.popularity().alias("ratio"),
    )


def distinct_feature_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (rating, popularity) pairs with how many points hold each."""
    return seeding.distinct_feature_pairs(tables.points(spark, tables_dir, ["rating", "popularity"]))


def sample_points(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """The reproducible sample from which initial centres are chosen."""
    return seeding.sample_points(tables.points(spark, tables_dir, tables.SEED_COLUMNS), fraction, seed)


def seed_centroids(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """k distinct reproducible initial centres."""
    return seeding.seed_centroids(tables.points(spark, tables_dir, tables.SEED_COLUMNS), k, seed)


def generate_runs(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 1) -> DataFrame:
    """n sweep configurations with k from 3 to 6, a metric and k distinct centres from the points."""
    return seeding.generate_runs(tables.points(spark, tables_dir, tables.SEED_COLUMNS), n=n, seed=seed)


def union_runs(spark: SparkSession, tables_dir: str, n: int = 50, seed: int = 1) -> DataFrame:
    """The stored configurations plus freshly generated ones, renumbered after them."""
    generated = seeding.generate_runs(tables.points(spark, tables_dir, tables.SEED_COLUMNS), n=n, seed=seed)
    return seeding.union_runs(tables.run_specs(spark, tables_dir), generated)


def validate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration: seed counts and metric check before fitting."""
    return seeding.validate_runs(tables.run_specs(spark, tables_dir))
