"""Streaming sources and the durable folders a stream keeps its progress in."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.session import lasting_dir

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly one named Parquet table file, usable as a stream source."""
    return f"{tables_dir.rstrip('/')}/{name}{{.parquet}}"


def progress_dir(spark: SparkSession, name: str, source: str, *settings: str) -> str:
    """The folder that keeps a stream's progress over the files of ``source``, found again by later calls.

    Files that arrive leave it the same. Once a file that was there before is
    gone or has changed, a new folder begins, as what the old one holds
    describes rows that no longer exist.
    """
    base = lasting_dir(spark, name, source, *settings)
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    try:
        known = spark.read.parquet(f"{base}/files")
        turn = known.agg(F.max("turn")).first()[0] or 0
        lost = known.where(F.col("turn") == turn).join(files, files.columns, "left_anti")
        turn += not lost.isEmpty()
    except AnalysisException:  # the first call
        turn = 0
    files.select(F.lit(turn).alias("turn"), "*").write.mode("append").parquet(f"{base}/files")
    return f"{base}/{turn}"


def line_stream(spark: SparkSession, source: str, bytes_per_batch: int = 4 << 30) -> DataFrame:
    """A stream of ``(line_id, value)`` rows from Parquet files arriving under ``source``.

    ``source`` is a folder or a path pattern; each micro-batch takes new files
    in arrival order up to ``bytes_per_batch``, and one at least. Batches
    have a fixed cost, so many small files are taken together.
    """
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(source))


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows as its own partition; a replayed batch replaces them."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def run_until_drained(writer) -> None:
    """Start a stream writer that processes everything available, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
