"""Preparation: deduplicate businesses, resolve one population per area, join them.

The join is many businesses to one area. Spark broadcasts the area side while
its measured bytes stay below the session's threshold; beyond that it joins by
a shuffle, in which adaptive execution splits hot zips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.sources.listings import BUSINESS_COLUMNS
from segmenta.sources.points import popularity


def area_population(areas: DataFrame) -> DataFrame:
    """One row per zip: the largest population given, the accepted lines, and whether they disagree."""
    return (areas.groupBy("zip")
            .agg(F.max("population").alias("population"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.min("population") != F.max("population")).alias("conflicting")))


def join_population(businesses: DataFrame, areas: DataFrame) -> DataFrame:
    """Every business whose zip equals an area zip exactly, with that area's (largest) population.

    Businesses without an area are dropped; repeated businesses stay repeated
    and no business is multiplied, since the area side has one row per zip.
    """
    per_zip = area_population(areas).select("zip", "population")
    return businesses.join(per_zip, "zip", "inner").select(*BUSINESS_COLUMNS, "population")


def unmatched_businesses(businesses: DataFrame, areas: DataFrame) -> DataFrame:
    """Businesses the population join drops: their zip matches no area (empty and foreign codes included)."""
    return businesses.join(area_population(areas).select("zip"), "zip", "left_anti")


def unmatched_by_state(businesses: DataFrame, areas: DataFrame) -> DataFrame:
    """``(state, n)``: dropped businesses per state text, repeats counted."""
    return (unmatched_businesses(businesses, areas)
            .groupBy("state").agg(F.count(F.lit(1)).alias("n")))


def with_popularity(df: DataFrame, integer_division: bool = False) -> DataFrame:
    """Add ``popularity``: reviews per resident, the raw count where the population is not positive."""
    return df.withColumn("popularity", popularity(integer_division=integer_division))


def prepare_points(businesses: DataFrame, areas: DataFrame) -> DataFrame:
    """Clustering points: businesses joined to their area population, with popularity."""
    return with_popularity(join_population(businesses, areas))


def dedupe_businesses(businesses: DataFrame) -> DataFrame:
    """One record per business_id, with all its columns: the largest review_count, ties to the latest line.

    ``max_by`` aggregates partially on the map side, so a business_id shared
    by a large share of the rows (the empty id, say) does not pile up in one task.
    """
    record = F.struct(*businesses.columns)
    order = F.struct(F.col("review_count"), F.col("line_id"))
    return (businesses.groupBy("business_id")
            .agg(F.max_by(record, order).alias("r"))
            .select("r.*"))
