"""Area populations from a census export, one CSV text line per row.

Rows look like ``"860Z200US10001","ZCTA5 10001","1,234"`` after two header
lines. Two readings are offered:

* ``tokens`` keeps the historic tokenising: delete quotes, turn commas into
  spaces, split on single spaces, take tokens 2 and 3. A population written
  with a thousands separator therefore reads as its leading digits.
* ``csv`` honours the quoting and strips thousands separators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.rows import keep_where
from segmenta.functions.text import parse_int32

AREA_COLUMNS = ["line_id", "zip", "population"]


def read_population_tokens(lines: DataFrame) -> DataFrame:
    """``(line_id, zip, population)`` by token position; lines without a 32-bit integer token 3 give no row."""
    tokens = F.split(F.translate(F.col("value"), ',"', " "), " ")
    typed = (lines.select("line_id", tokens.alias("t"))
             .select("line_id", F.get("t", 2).alias("zip"), parse_int32(F.get("t", 3)).alias("population")))
    return keep_where(typed, F.col("population").isNotNull(), AREA_COLUMNS)


def read_population_csv(lines: DataFrame) -> DataFrame:
    """``(line_id, zip, population)`` from quoted CSV; ``"5,281"`` reads as 5281.

    The zip is the second field without its ``ZCTA5 `` prefix. Headers, notes,
    blank lines, short lines and non-numeric populations give no row.
    """
    fields = F.from_csv(F.col("value"), "geo string, area string, total string",
                        {"mode": "PERMISSIVE", "nullValue": "\u0001"})
    typed = (lines.select("line_id", fields.alias("c"))
             .select("line_id",
                     F.regexp_replace(F.coalesce("c.area", F.lit("")), "^ZCTA5 ", "").alias("zip"),
                     parse_int32(F.replace(F.col("c.total"), F.lit(","), F.lit(""))).alias("population")))
    return keep_where(typed, F.col("population").isNotNull(), AREA_COLUMNS)


def read_population(lines: DataFrame, layout: str = "tokens") -> DataFrame:
    """Area populations in the chosen layout, ``tokens`` or ``csv``."""
    if layout == "tokens":
        return read_population_tokens(lines)
    if layout == "csv":
        return read_population_csv(lines)
    raise ValueError(f"unknown population layout {layout!r}; expected 'tokens' or 'csv'")
