"""Zip-keyed lines: businesses and populations mixed in one folder.

Each line is ``zip-joindelimiter-payload``. A payload without a field
delimiter is a population; a payload of several fields is a business:
city, state, rating, review_count, business_id, name, categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.rows import keep_where
from segmenta.functions.text import (
    FIELD_DELIMITER,
    KEY_DELIMITER,
    field_or_empty,
    parse_finite_double,
    parse_int32,
    split_categories,
    split_fields,
)


BUSINESS_COLUMNS = ["line_id", "zip", "city", "state", "rating", "review_count", "business_id", "name", "categories"]


def _split_key(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), KEY_DELIMITER.replace("-", "\\-"), 2)
    return lines.select("line_id", F.get(parts, 0).alias("zip"), F.get(parts, 1).alias("payload"))


def keyed_areas(lines: DataFrame) -> DataFrame:
    """Population records ``(line_id, zip, population)``; non-integer populations are dropped."""
    keyed = _split_key(lines)
    is_area = F.col("payload").isNotNull() & ~F.col("payload").contains(FIELD_DELIMITER)
    typed = keyed.select("line_id", "zip", F.when(is_area, parse_int32(F.col("payload"))).alias("population"))
    return keep_where(typed, F.col("population").isNotNull(), ["line_id", "zip", "population"])


def keyed_businesses(lines: DataFrame) -> DataFrame:
    """Business records from keyed lines; rows without a finite rating or 32-bit count are dropped."""
    parts = split_fields(F.col("payload"))
    typed = _split_key(lines).select("line_id", "zip", parts.alias("p")).select(
        "line_id",
        "zip",
        field_or_empty(F.col("p"), 0).alias("city"),
        field_or_empty(F.col("p"), 1).alias("state"),
        parse_finite_double(field_or_empty(F.col("p"), 2)).alias("rating"),
        parse_int32(field_or_empty(F.col("p"), 3)).alias("review_count"),
        field_or_empty(F.col("p"), 4).alias("business_id"),
        field_or_empty(F.col("p"), 5).alias("name"),
        split_categories(field_or_empty(F.col("p"), 6)).alias("categories"),
        (F.size("p") > 1).alias("is_business"),
    )
    usable = F.col("is_business") & F.col("rating").isNotNull() & F.col("review_count").isNotNull()
    return keep_where(typed, F.coalesce(usable, F.lit(False)), BUSINESS_COLUMNS)
