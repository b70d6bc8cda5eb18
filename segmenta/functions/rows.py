"""Keeping the rows that pass a test computed by an expensive parse.

A ``filter`` on parsed fields is pushed by the optimizer below the
projection that parses them, and the parse expression (``from_json``, a
regex ``split``) is copied into the filter, once per field it reads. Rows
are instead emitted through ``inline`` of a one-element array that is null
when the test fails: a generator is not pushed below its input projection,
so every line is parsed exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows of ``df`` where ``condition`` is true; one parse per row."""
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
