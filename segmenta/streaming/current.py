"""A table of current clustering points, kept up to date while listings arrive.

Every micro-batch adds its newest record per business, and its bad lines apart,
under ``batch_id=<n>``; a batch replayed after a restart replaces its own
output. The newest record of all batches is the current one, whatever the order
in which lines arrived. It is chosen before areas are looked up, so a business
that moved out of the known areas leaves the table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import prepare as ops
from segmenta.plans import tables
from segmenta.sources.listings import BUSINESS_COLUMNS, classify_listings, project_businesses, read_listings_raw
from segmenta.sources.points import POINT_COLUMNS
from segmenta.streaming.source import LINE_SCHEMA, line_stream, progress_dir, run_until_drained, table_glob, write_batch


def follow_listings(lines: DataFrame, output_dir: str) -> None:
    """Take in all listing lines that have arrived; the same folder resumes where the last call stopped."""
    out = output_dir.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        typed = classify_listings(read_listings_raw(tables.spread(batch), keep_value=True))
        # parsed once for both tables; only bad lines keep their text
        typed = typed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            usable = typed.where(F.col("reason").isNull()).select(*BUSINESS_COLUMNS)
            write_batch(ops.dedupe_businesses(usable), batch_id, f"{out}/records")
            write_batch(typed.where(F.col("reason").isNotNull()).select("line_id", "reason", "value"), batch_id, f"{out}/quarantine")
        finally:
            typed.unpersist()

    run_until_drained(lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint"))


def current_points(records: DataFrame, areas: DataFrame) -> DataFrame:
    """One point for every business whose current record lies in a known area."""
    return ops.prepare_points(ops.dedupe_businesses(records.select(*BUSINESS_COLUMNS)), areas).select(*POINT_COLUMNS)


def stream_current_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream ``listing_lines`` into the table of current points and return it."""
    source = table_glob(tables_dir, "listing_lines")
    out = output_dir.rstrip("/") if output_dir else progress_dir(spark, "current-points", source)
    follow_listings(line_stream(spark, source), out)
    schema = project_businesses(read_listings_raw(spark.createDataFrame([], LINE_SCHEMA))).schema  # nothing is written while nothing arrives
    return current_points(spark.read.schema(schema).parquet(f"{out}/records"), tables.census_areas(spark, tables_dir))
