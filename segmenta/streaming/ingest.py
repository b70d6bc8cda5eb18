"""Streaming ingest of point lines into a typed point table.

Every micro-batch is parsed with the batch point reader and written under
``batch_id=<n>`` with dynamic partition overwrite. A batch replayed after a
restart rewrites its own partition, so each line lands exactly once; the
stream's checkpoint records which files were consumed. Malformed lines are
counted per batch the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.sources.points import POINT_COLUMNS, count_malformed, read_points
from segmenta.streaming.source import LINE_SCHEMA, line_stream, progress_dir, run_until_drained, table_glob, write_batch


def ingest_point_stream(lines: DataFrame, output_dir: str) -> None:
    """Run a point-line stream to completion, appending typed points and malformed counts.

    ``output_dir`` holds ``points``, ``malformed`` and the stream's ``checkpoint``;
    calling again with the same folder resumes where the last run stopped.
    """
    out = output_dir.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(read_points(batch), batch_id, f"{out}/points")
            write_batch(count_malformed(batch), batch_id, f"{out}/malformed")
        finally:
            batch.unpersist()

    writer = (lines.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{out}/checkpoint"))
    run_until_drained(writer)


def ingested_points(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed points an ingest stream has written so far."""
    schema = read_points(spark.createDataFrame([], LINE_SCHEMA)).schema  # nothing is written while nothing arrives
    return spark.read.schema(schema).parquet(f"{output_dir.rstrip('/')}/points").select(*POINT_COLUMNS)


def malformed_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Malformed lines an ingest stream has seen, by reason."""
    return (spark.read.parquet(f"{output_dir.rstrip('/')}/malformed")
            .groupBy("reason").agg(F.sum("n").alias("n")))


def streaming_point_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream ``point_lines`` into a typed point table and return the table."""
    source = table_glob(tables_dir, "point_lines")
    out = output_dir.rstrip("/") if output_dir else progress_dir(spark, "point-stream", source)
    ingest_point_stream(line_stream(spark, source), out)
    return ingested_points(spark, out)
