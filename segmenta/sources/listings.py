"""Business listings: one JSON object per line.

Lines arrive as a ``(line_id, value)`` table. JSON is parsed by Spark's own
reader (``from_json``) with an explicit all-text schema, so a quoted number
such as ``"4.5"`` survives as text and is typed afterwards with strict rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.functions.rows import keep_where
from segmenta.functions.text import (
    LISTING_CATEGORY_SEPARATOR,
    parse_finite_double,
    split_clean,
    truncate_to_int32,
)

# JSON keys a listing contributes; every other key is ignored.
LISTING_KEYS = ["business_id", "name", "city", "state", "postal_code", "stars", "review_count", "categories"]
LISTING_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in LISTING_KEYS])

BUSINESS_COLUMNS = ["line_id", "zip", "city", "state", "rating", "review_count", "business_id", "name", "categories"]

# Reasons a listing line cannot become a business record, in the order they are tested.
NOT_JSON = "not_json"
BAD_STARS = "bad_stars"
BAD_REVIEW_COUNT = "bad_review_count"


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of text files as ``(line_id, value)``; ids are unique but not dense.

    A line ends at LF, CR or CRLF, or only at ``line_sep`` where it is given.
    """
    return spark.read.text(path, lineSep=line_sep).select(F.monotonically_increasing_id().alias("line_id"), "value")


def read_listings_raw(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """The eight listing fields as text, plus ``corrupt`` for lines that are not JSON objects.

    A JSON string gives its decoded content, a number its literal, an absent
    key or JSON null gives null. For a corrupt line all eight fields are null.
    ``keep_value`` also carries the raw line along.

    The reader ignores what follows an object, so the line is read as the first
    of two items of an array. The second holds a digest of the line, which no
    line can contain: whatever else follows the object makes the line corrupt.
    """
    digest = F.md5(F.col("value").cast("binary"))
    items = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(', {"business_id": "'), digest, F.lit('"}]')),
                        T.ArrayType(LISTING_SCHEMA), {"allowSingleQuotes": "false"})
    parsed = F.when(F.col("value").rlike(r"\}\s*$"), F.struct(items.alias("items"), digest.alias("digest")))
    extra = ["value"] if keep_value else []
    whole = (F.size("p.items") == 2) & (F.get("p.items", 1)["business_id"] == F.col("p.digest"))
    j = lines.select("line_id", *extra, parsed.alias("p")).select("line_id", *extra, F.when(whole, F.get("p.items", 0)).alias("j"))
    corrupt = F.col("j").isNull()
    return j.select(
        "line_id",
        *[F.when(~corrupt, F.col(f"j.{k}")).alias(k) for k in LISTING_KEYS],
        corrupt.alias("corrupt"),
        *extra,
    )


def listing_categories(raw: str | Column, clean: bool = True) -> Column:
    """Listing categories split on the exact text ``', '``; an absent value gives an empty list.

    ``clean`` trims items and drops empty ones; ``'A,B'`` always stays one item.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    items = split_clean(c, LISTING_CATEGORY_SEPARATOR) if clean else F.split(c, LISTING_CATEGORY_SEPARATOR)
    return F.coalesce(items, F.array().cast("array<string>"))


def classify_listings(raw: DataFrame) -> DataFrame:
    """Typed business fields of every line and ``reason``: null when usable, else why not.

    The first reason that applies wins: ``not_json``, ``bad_stars`` (absent,
    null, non-numeric or not finite), ``bad_review_count`` (absent, null or
    non-numeric). A raw ``value`` column, when present, is carried along.
    """
    rating = parse_finite_double(F.col("stars"))
    review_count = truncate_to_int32(F.col("review_count"))
    reason = (F.when(F.col("corrupt"), F.lit(NOT_JSON))
              .when(rating.isNull(), F.lit(BAD_STARS))
              .when(review_count.isNull(), F.lit(BAD_REVIEW_COUNT)))
    extra = ["value"] if "value" in raw.columns else []
    return raw.select(
        "line_id",
        F.coalesce("postal_code", F.lit("")).alias("zip"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("state", F.lit("")).alias("state"),
        rating.alias("rating"),
        review_count.alias("review_count"),
        F.coalesce("business_id", F.lit("")).alias("business_id"),
        F.coalesce("name", F.lit("")).alias("name"),
        listing_categories("categories").alias("categories"),
        reason.alias("reason"),
        *extra,
    )


def project_businesses(raw: DataFrame) -> DataFrame:
    """Typed business records from raw listing fields; unusable lines are left out.

    A usable line is a JSON object with a finite ``stars`` and a numeric
    ``review_count`` (either may be a numeric string; the count is truncated
    toward zero). Absent text fields become ``''``.
    """
    return keep_where(classify_listings(raw), F.col("reason").isNull(), BUSINESS_COLUMNS)


def quarantine_listings(lines: DataFrame) -> DataFrame:
    """Every listing line that cannot become a business: ``line_id``, ``reason`` and the line unchanged."""
    typed = classify_listings(read_listings_raw(lines, keep_value=True))
    return keep_where(typed, F.col("reason").isNotNull(), ["line_id", "reason", "value"])


def split_listing_categories(raw: DataFrame) -> DataFrame:
    """Category lists of every JSON listing that has a business_id, cleaned and as split."""
    kept = keep_where(raw, ~F.col("corrupt") & F.col("business_id").isNotNull(),
                      ["line_id", "business_id", "categories"])
    return kept.select(
        "line_id",
        "business_id",
        F.col("categories").alias("raw"),
        listing_categories("categories", clean=True).alias("categories"),
        listing_categories("categories", clean=False).alias("raw_categories"),
    )
