"""Column expressions for the line formats the clustering jobs exchange.

Every function here returns a Spark ``Column``; nothing runs in Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the text formats: fields of a record, and the zip key of a keyed line.
FIELD_DELIMITER = "-delimiter-"
KEY_DELIMITER = "-joindelimiter-"
# Separator of category items inside one field, and of categories in listing JSON.
CATEGORY_DELIMITER = "@"
LISTING_CATEGORY_SEPARATOR = ", "

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A decimal integer as text: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _literal_regex(text: str) -> str:
    return re.escape(text)


def split_fields(col: Column | str, delimiter: str = FIELD_DELIMITER) -> Column:
    """Split on a literal delimiter and drop trailing empty fields.

    Trailing empties are dropped so that a line ending in delimiters has as
    many fields as the writer meant, e.g. ``'a-delimiter-b-delimiter-'`` has two.
    """
    pattern = _literal_regex(delimiter)
    stripped = F.regexp_replace(col, f"({pattern})+$", "")
    return F.split(stripped, pattern)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is shorter."""
    return F.get(parts, index)


def field_or_empty(parts: Column, index: int) -> Column:
    """Zero-based field of a split line, ``''`` when the line is shorter."""
    return F.coalesce(F.get(parts, index), F.lit(""))


def parse_finite_double(col: Column | str) -> Column:
    """A finite double from decimal text, else null (``NaN``, ``Infinity``, words and blanks are null)."""
    c = F.col(col) if isinstance(col, str) else col
    value = c.try_cast("double")
    ok = c.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def parse_int32(col: Column | str) -> Column:
    """A 32-bit integer from plain decimal digits, else null (overflow, fractions and words are null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def truncate_to_int32(col: Column | str) -> Column:
    """A decimal number truncated toward zero when it fits 32 bits, else null."""
    value = parse_finite_double(col)
    fits = (value >= F.lit(INT32_MIN)) & (value < F.lit(INT32_MAX + 1.0))
    return F.when(fits, value.try_cast("int"))


def split_clean(col: Column | str, separator: str) -> Column:
    """Items split on the literal ``separator``, trimmed of white space, empty ones dropped; order and repeats kept.

    One regex split (the separator with any white space around it, or white space at
    either end of the text) and ``array_remove`` give the same items as
    trimming each piece, with no per-item lambda, so the expression stays
    inside whole-stage code generation.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_remove(F.split(c, rf"^\s+|\s*{_literal_regex(separator)}\s*|\s+$"), "")


def split_categories(col: Column | str, clean: bool = True,
                     separator: str = CATEGORY_DELIMITER) -> Column:
    """Category items of one field; an absent field gives an empty list.

    ``clean=False`` keeps every item as split, so ``' Bars'``, ``''`` and
    ``'Bars'`` stay distinct and an empty field gives one ``''`` item.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = split_clean(c, separator) if clean else F.split(c, _literal_regex(separator))
    return F.coalesce(items, F.array().cast("array<string>"))


def normalize_categories(col: Column | str) -> Column:
    """Listing categories (``'A, B'``) rewritten in the ``@``-joined field form (``'A@B'``)."""
    return F.replace(F.col(col) if isinstance(col, str) else col,
                     F.lit(LISTING_CATEGORY_SEPARATOR), F.lit(CATEGORY_DELIMITER))


def format_rating(col: Column | str) -> Column:
    """A double as text with at least one fractional digit and no exponent (``4.0``, ``12345678.5``)."""
    c = F.col(col) if isinstance(col, str) else col
    plain = c.cast("string")
    long = F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(plain.contains("E"), F.coalesce(long, plain)).otherwise(plain)


def distinct_lowered(items: Column | str) -> Column:
    """The different items of a list in lower case."""
    return F.array_distinct(F.transform(items, lambda item: F.lower(item)))
