"""Exact deduplication as a stream with keyed state that never expires.

The state holds, for each digest of a text without its white space, the identifier of the row that stays, its length,
where its content lies, and the number of rows. It is kept on disk (RocksDB) under the given folder, so a later run
over new files goes on from it. Digests that more than one row shares are checked on the full bytes; should different
texts ever share one, they are grouped by their text instead.

Of equal texts, the row with the most code points stays, then the one with the smallest doc_id.

Defined results: null texts count as empty, and all empty texts are equal; a null doc_id comes after all others;
repeated rows are counted, and stay or go together; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.session import new_output_dir
from segmenta.streaming.source import run_until_drained

#: State on disk, without megabytes set aside in advance for every small partition of it.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def squeezed(text: Column) -> Column:
    """The text without space and the controls 9 to 13; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def _better() -> Column:
    """Sorts the row that stays first."""
    return F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id")


def update_state(spark: SparkSession, source: str, state_dir: str, digest: Callable[[Column], Column] = sha256,
                 files_per_batch: int | None = None) -> DataFrame:
    """Take in all files of `source` that the state in state_dir has not seen; return the state, a row per digest.

    source: a folder or path pattern of Parquet files with doc_id and text.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).select("doc_id", "text").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    groups = (reader.parquet(source)
              .select(digest(squeezed(F.col("text"))).alias("digest"), _better().alias("better"), F.col("_metadata.file_path").alias("file"))
              .groupBy("digest").agg(F.min(F.struct("better", "file")).alias("keep"), F.count("*").alias("group_size")))
    with _disk_state(spark):
        run_until_drained(groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir))
        state = spark.read.format("statestore").load(state_dir)
        (keep, size) = state.schema["value"].dataType.fieldNames()
        value = F.col("value")
        return state.select(F.col("key.digest").alias("digest"), value[keep]["better"]["doc_id"].alias("keep_id"),
                            (-value[keep]["better"]["length"]).alias("keep_chars"), value[keep]["file"].alias("keep_file"),
                            value[size].alias("group_size"))


def exact_groups(spark: SparkSession, source: str, state_dir: str | None = None,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of source: doc_id, keep_id, group_size, kept and text_sha256 of the text without white space."""
    state = update_state(spark, source, state_dir or new_output_dir(spark, "exact-dedup"), digest)
    state = state.select("digest", "keep_id", "group_size").checkpoint()
    docs = spark.read.parquet(source).select("doc_id", "text")
    rows = docs.select(digest(squeezed(F.col("text"))).alias("digest"), squeezed(F.col("text")).alias("bytes"), _better().alias("better"))
    hits = rows.join(state.where("group_size > 1").select("digest"), "digest")
    # the texts of a digest are all equal when the least and the greatest are
    unequal = hits.groupBy("digest").agg(F.min("bytes").alias("a"), F.max("bytes").alias("z")).where("a <> z").select("digest").checkpoint()
    found = (rows.select("better.doc_id", sha256(F.col("bytes")).alias("text_sha256"), "digest").join(state, "digest"))
    if not unequal.isEmpty():
        found = found.join(unequal, "digest", "left_anti")
        mixed = rows.join(unequal, "digest")
        apart = mixed.groupBy("bytes").agg(F.min("better").alias("keep"), F.count("*").alias("group_size"))
        found = found.select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(
            mixed.join(apart, "bytes").select("better.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                                              sha256(F.col("bytes")).alias("text_sha256")))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
