"""Removal of line passages that an earlier document, or an earlier part of the same one, already has.

Three consecutive lines form a window; windows overlap. A window's first occurrence (by document id, then position)
stays. Of every later one, all lines it covers go; overlapping windows merge.

Defined results: documents of fewer than three lines stay as they are; windows of blank lines alone don't count; an
occurrence that overlaps the first one is no repeat, so of six or more equal lines in a row three stay; rows without a
doc_id come after all others; rows that repeat both id and text are one document; null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window.
WINDOW = 3


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For documents with later occurrences: doc_id, text_key and the positions of the lines to remove."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n", -1).alias("lines"))
    windows = (lines.where(F.size("lines") >= window)
               .select("doc_id", "text_key", F.posexplode(F.expr(
                   f"transform(sequence(1, size(lines) - {window - 1}), i -> named_struct("
                   f"'blank', trim(array_join(slice(lines, i, {window}), '')) = '', "
                   f"'a', xxhash64(slice(lines, i, {window})), 'b', xxhash64(1, slice(lines, i, {window}))))"))
                       .alias("at", "w"))
               .where("not w.blank").select("doc_id", "text_key", "at", "w.a", "w.b"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "at")
    first = (windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("other"))
             .where("first <> other").select("a", "b", "first"))
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    later = windows.join(first, ["a", "b"]).where(~same | (F.col("at") >= F.col("first.at") + window))
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set("at"), lambda i: F.sequence(i, i + (window - 1)))))
    return later.groupBy("doc_id", "text_key").agg(covered.alias("covered"))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row as `row`, with `kept_text`, `n_lines` and `n_removed`."""
    covered = repeated_lines(docs, window).select(F.col("doc_id").alias("id"), "text_key", "covered")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(covered, F.col("row.doc_id").eqNullSafe(F.col("id")) & (rows.text_key == covered.text_key), "left")
    lines = F.split("row.text", "\n", -1)
    # aggregate() names the split lines, so that they are split once
    kept = F.expr("""aggregate(array(split(row.text, '\n', -1)), '', (a, lines) -> array_join(transform(
                     array_except(sequence(0, size(lines) - 1), covered), i -> lines[i]), '\n'))""")
    return joined.select("row", F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(kept).alias("kept_text"),
                         F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                         F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("n_removed"))
