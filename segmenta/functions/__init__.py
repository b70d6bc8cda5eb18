"""Scalar column expressions: text formats, distances and seeded hashing."""

from segmenta.functions.distance import (
    EUCLIDEAN,
    MANHATTAN,
    METRICS,
    check_metric,
    distance,
    euclidean,
    manhattan,
    nearest_centre,
    nearest_of,
    squared_euclidean,
)
from segmenta.functions.hashing import seeded_md5, unit_fraction
from segmenta.functions.text import (
    CATEGORY_DELIMITER,
    FIELD_DELIMITER,
    KEY_DELIMITER,
    format_rating,
    normalize_categories,
    parse_finite_double,
    parse_int32,
    split_categories,
    split_fields,
    truncate_to_int32,
)

__all__ = [
    "CATEGORY_DELIMITER", "EUCLIDEAN", "FIELD_DELIMITER", "KEY_DELIMITER", "MANHATTAN", "METRICS",
    "check_metric", "distance", "euclidean", "format_rating", "manhattan", "nearest_centre", "nearest_of",
    "normalize_categories", "parse_finite_double", "parse_int32", "seeded_md5", "split_categories",
    "split_fields", "squared_euclidean", "truncate_to_int32", "unit_fraction",
]
