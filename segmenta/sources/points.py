"""Clustering points: nine fields per line joined by ``-delimiter-``.

Fields: zip, city, state, rating, review_count, business_id, name,
categories (joined by ``@``) and population. Fields past the ninth are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.rows import keep_where
from segmenta.functions.text import (
    field,
    parse_finite_double,
    parse_int32,
    split_categories,
    split_fields,
)

POINT_FIELDS = 9
POINT_COLUMNS = ["line_id", "zip", "city", "state", "rating", "review_count", "business_id", "name",
                 "categories", "population", "popularity"]

# Reasons the point reader rejects a line.
SHORT = "short"
BAD_NUMBER = "bad_number"
REASONS = (SHORT, BAD_NUMBER)


def popularity(review_count: Column | str = "review_count", population: Column | str = "population",
               integer_division: bool = False) -> Column:
    """Reviews per resident; the raw review count where the population is not positive.

    ``integer_division`` floors the ratio, as an integer division would.
    """
    rc = F.col(review_count) if isinstance(review_count, str) else review_count
    pop = F.col(population) if isinstance(population, str) else population
    ratio = rc / pop
    if integer_division:
        ratio = F.floor(ratio).cast("double")
    return F.when(pop > 0, ratio).otherwise(rc.cast("double"))


def _with_parts(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "value", split_fields(F.col("value")).alias("p"))


def filter_valid_lines(lines: DataFrame, min_fields: int = POINT_FIELDS) -> DataFrame:
    """Lines with at least ``min_fields`` fields, unchanged; numbers are not checked."""
    return lines.filter(F.size(split_fields(F.col("value"))) >= min_fields).select("line_id", "value")


def count_points(lines: DataFrame, min_fields: int = 6) -> DataFrame:
    """One row ``n``: lines with at least ``min_fields`` fields, repeats counted."""
    return lines.agg(F.count_if(F.size(split_fields(F.col("value"))) >= min_fields).alias("n"))


def _typed_points(lines: DataFrame) -> DataFrame:
    p = F.col("p")
    rating = parse_finite_double(field(p, 3))
    review_count = parse_int32(field(p, 4))
    population = parse_int32(field(p, 8))
    reason = (F.when(F.size(p) < POINT_FIELDS, F.lit(SHORT))
              .when(rating.isNull() | review_count.isNull() | population.isNull(), F.lit(BAD_NUMBER)))
    return _with_parts(lines).select(
        "line_id",
        field(p, 0).alias("zip"),
        field(p, 1).alias("city"),
        field(p, 2).alias("state"),
        rating.alias("rating"),
        review_count.alias("review_count"),
        field(p, 5).alias("business_id"),
        field(p, 6).alias("name"),
        split_categories(field(p, 7)).alias("categories"),
        population.alias("population"),
        reason.alias("reason"),
        field(p, 7).alias("categories_text"),
    )


def read_points(lines: DataFrame, on_bad: str = "drop", raw_categories: bool = False,
                columns: Sequence[str] | None = None, rejects: Observation | None = None) -> DataFrame:
    """Typed points from nine-field lines; malformed lines are dropped (``on_bad="drop"``).

    ``on_bad="fail"`` raises instead when any line is malformed.
    ``raw_categories`` adds the category items exactly as split, uncleaned.
    ``columns`` (default: all of ``POINT_COLUMNS``) names the columns a job
    needs; fields outside them are never typed, so a features-only job does
    not split names or category lists. Validity always checks every field.
    ``rejects``, when given, counts the dropped lines by reason during the
    same scan (read it with ``rejected_counts`` after an action over all rows).
    """
    wanted = list(POINT_COLUMNS if columns is None else dict.fromkeys(columns))
    unknown = [c for c in wanted if c not in POINT_COLUMNS]
    if unknown:
        raise ValueError(f"unknown point columns {unknown}; expected some of {POINT_COLUMNS}")
    typed = _typed_points(lines)
    if rejects is not None:
        typed = typed.observe(rejects, *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS])
    if on_bad == "fail":
        bad = typed.filter(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"malformed point line {bad[0]['line_id']}: {bad[0]['reason']}")
    elif on_bad != "drop":
        raise ValueError(f"unknown on_bad policy {on_bad!r}; expected 'drop' or 'fail'")
    needed = set(wanted) | ({"review_count", "population"} if "popularity" in wanted else set())
    carried = [c for c in POINT_COLUMNS if c in needed and c != "popularity"]
    carried += ["categories_text"] if raw_categories else []
    valid = keep_where(typed, F.col("reason").isNull(), carried)
    if "popularity" in wanted:
        valid = valid.withColumn("popularity", popularity())
    extra = [split_categories(F.col("categories_text"), clean=False).alias("raw_categories")] if raw_categories else []
    return valid.select(*wanted, *extra)


def rejected_counts(spark: SparkSession, rejects: Observation) -> DataFrame:
    """``(reason, n)`` from an observed read, as ``count_malformed`` gives it: reasons that occurred."""
    seen = rejects.get
    rows = [(r, int(seen[r])) for r in REASONS if seen.get(r)]
    return spark.createDataFrame(rows, "reason string, n long")


def count_malformed(lines: DataFrame) -> DataFrame:
    """``(reason, n)``: lines the point reader rejects, ``short`` or ``bad_number``."""
    return (keep_where(_typed_points(lines), F.col("reason").isNotNull(), ["reason"])
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n")))
