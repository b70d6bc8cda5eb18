"""Preparation jobs: raw listings and census lines to typed, joined clustering points.

Each job takes a session and the folder holding the input tables; jobs that
write output take an ``output_dir`` and otherwise write to a fresh folder
under the session's checkpoint folder. Writers return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import prepare as ops
from segmenta.operators.ordering import with_global_position
from segmenta.plans import tables
from segmenta.session import new_output_dir
from segmenta.sources import keyed, listings, population, sinks
from segmenta.sources.points import POINT_COLUMNS


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_output_dir(spark, name)


def read_listings_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight listing fields as text, with ``corrupt`` for lines that are not JSON objects."""
    return listings.read_listings_raw(tables.lines(spark, tables_dir, "listing_lines"))


def project_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business records; lines without a usable rating or review count are rejected."""
    return tables.businesses(spark, tables_dir)


def quarantine_listings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Listing lines that cannot become businesses, with their reason, written apart from the good ones."""
    out = _out(spark, output_dir, "listings")
    return _written_apart(_classified(tables.lines(spark, tables_dir, "listing_lines")), out, "listings")[1]


def split_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's category string as a clean list and as split."""
    return listings.split_listing_categories(read_listings_raw(spark, tables_dir))


def dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per business_id: the largest review count, ties to the latest line."""
    return ops.dedupe_businesses(tables.businesses(spark, tables_dir))


def read_population_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area populations by the historic token positions (``"5,281"`` reads as 5)."""
    return tables.census_areas(spark, tables_dir)


def read_population_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area populations read as quoted CSV with thousands separators removed."""
    return population.read_population_csv(tables.lines(spark, tables_dir, "census_lines"))


def area_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population per zip (the largest), with its line count and whether lines disagree."""
    return ops.area_population(tables.census_areas(spark, tables_dir))


def join_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with their area population; businesses without a known area are dropped."""
    return ops.join_population(tables.businesses(spark, tables_dir), tables.census_areas(spark, tables_dir))


def unmatched_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses the population join drops, counted per state."""
    return ops.unmatched_by_state(tables.businesses(spark, tables_dir), tables.census_areas(spark, tables_dir))


def _classified(lines: DataFrame) -> DataFrame:
    """Typed fields of every listing line, with the ``reason`` why a line is bad, and such a line unchanged."""
    typed = listings.classify_listings(listings.read_listings_raw(lines, keep_value=True))
    return typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def _written_apart(rows: DataFrame, out: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write rows without a ``reason`` apart from the quarantined ones, and count these by reason.

    Returns ``(good, quarantine)`` read back from the one written table, so
    the JSON is parsed once and nothing is stored twice.
    """
    kept = rows.withColumn("status", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine")))
    kept.write.mode("overwrite").partitionBy("status").parquet(f"{out}/{name}")
    stored = rows.sparkSession.read.schema(kept.schema).parquet(f"{out}/{name}")
    bad = stored.filter(F.col("status") == "quarantine").select("line_id", "reason", "value")
    bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(f"{out}/quarantine_counts")
    return stored.filter(F.col("status") == "good"), bad


def good_listings(lines: DataFrame, out: str) -> DataFrame:
    """Typed businesses of listing lines; the bad lines are written apart and counted by reason."""
    return _written_apart(_classified(lines), out, "listings")[0].select(*listings.BUSINESS_COLUMNS)


def _written_points(listing_lines: DataFrame, areas: DataFrame, out: str) -> DataFrame:
    per_zip = ops.area_population(areas).select("zip", "population")
    # bad lines pass the join, so that one scan writes them and the points
    rows = (_classified(listing_lines).join(per_zip, "zip", "left")
            .where(F.col("reason").isNotNull() | F.col("population").isNotNull()))
    return _written_apart(ops.with_popularity(rows), out, "points")[0].select(*POINT_COLUMNS)


def prepare_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Listings and census lines to typed points joined to their area population.

    Listings are parsed once with an explicit schema. One Parquet table holds
    the points and, apart from them, the quarantined lines, which are also
    counted by reason; the points are returned read back from it.
    """
    out = _out(spark, output_dir, "prepared")
    return _written_points(tables.lines(spark, tables_dir, "listing_lines"), tables.census_areas(spark, tables_dir), out)


def prepare_points_from_folders(spark: SparkSession, listings_dir: str, census_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """As ``prepare_points``, from folders of text files: listing JSON lines and census CSV lines.

    Text lines have no number of their own, so the points come without ``line_id``.
    """
    out = _out(spark, output_dir, "prepared")
    areas = population.read_population_tokens(listings.read_text_lines(spark, census_dir))
    return _written_points(listings.read_text_lines(spark, listings_dir), areas, out).drop("line_id")


def ingest_listings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Listings written as zip-keyed business lines; bad lines are skipped and counted.

    Returns ``(line_id, line)`` for the written lines.
    """
    out = _out(spark, output_dir, "keyed-businesses")
    rows = _classified(tables.lines(spark, tables_dir, "listing_lines"))
    line = F.when(F.col("reason").isNull(), sinks.business_keyed_line())
    written = _written_apart(rows.select("line_id", line.alias("line"), "reason", "value"), out, "lines")[0].select("line_id", "line")
    sinks.write_lines(written.select("line"), f"{out}/businesses")
    return written


def ingest_population(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Census lines written as zip-keyed population lines; returns ``(line_id, line)``."""
    out = _out(spark, output_dir, "keyed-population")
    keyed_lines = tables.census_areas(spark, tables_dir) \
        .select("line_id", sinks.population_keyed_line().alias("line"))
    keyed_lines.write.mode("overwrite").parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    sinks.write_lines(written.select("line"), f"{out}/population")
    return written


def keyed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business records of the mixed zip-keyed lines."""
    return keyed.keyed_businesses(tables.lines(spark, tables_dir, "keyed_lines"))


def keyed_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population records of the mixed zip-keyed lines."""
    return keyed.keyed_areas(tables.lines(spark, tables_dir, "keyed_lines"))


def join_keyed_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keyed business lines joined to their zip's largest population, written as points."""
    out = _out(spark, output_dir, "joined")
    keyed_lines = tables.lines(spark, tables_dir, "keyed_lines")
    points = ops.prepare_points(keyed.keyed_businesses(keyed_lines), keyed.keyed_areas(keyed_lines))
    points.select(*POINT_COLUMNS).write.mode("overwrite").parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def write_keyed_businesses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Businesses written as keyed text lines and read back through the keyed reader."""
    out = _out(spark, output_dir, "keyed-businesses")
    return sinks.write_keyed_businesses(tables.businesses(spark, tables_dir), f"{out}/businesses")


def write_keyed_population(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Area rows written as keyed population lines; returns the written lines with their census line."""
    out = _out(spark, output_dir, "keyed-population")
    return sinks.write_keyed_population(tables.census_areas(spark, tables_dir), f"{out}/population")


def write_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepared points written as a table and as nine-field text, returned read back from the text."""
    out = _out(spark, output_dir, "points")
    raw = listings.read_listings_raw(tables.lines(spark, tables_dir, "listing_lines"))
    points = ops.prepare_points(listings.project_businesses(raw), tables.census_areas(spark, tables_dir))
    return sinks.write_points(points.select(*POINT_COLUMNS), f"{out}/table", f"{out}/text")


def sort_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed business and population lines together, numbered in byte order of the whole line."""
    raw = listings.read_listings_raw(tables.lines(spark, tables_dir, "listing_lines"))
    business_lines = listings.project_businesses(raw).select(sinks.business_keyed_line().alias("line"))
    area_lines = tables.census_areas(spark, tables_dir).select(sinks.population_keyed_line().alias("line"))
    both = business_lines.unionByName(area_lines)
    return with_global_position(both, "line").select("position", "line")
