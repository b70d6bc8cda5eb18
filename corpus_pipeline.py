"""A corpus pipeline: drop toxic documents, repeated lines, near duplicates and benchmark leaks, then mix the sources.

Every stage takes the session, the documents that the stage before kept, and the folder of tables; it returns
documents with the same columns. The last one returns the mix: documents with repeats, a shard and a copy number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import decontamination, line_dedup, ngram_join, source_mix, toxicity
from segmenta.session import new_output_dir, read_table


def _columns(docs: DataFrame, **changed) -> list:
    """The columns of `row`, in order, some with a new value."""
    return [changed[c].cast(t).alias(c) if c in changed else F.col("row")[c].alias(c) for c, t in docs.dtypes]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, does not call toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("not toxic").select(*_columns(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line passages that occur earlier; one of which no text is left goes."""
    kept = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or trim(kept_text) <> ''")
    return kept.select(*_columns(docs, text=F.col("kept_text"), n_chars=F.char_length("kept_text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class."""
    others = ngram_join.near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark text, nor a longer part of one."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("size(leaks) = 0 and size(parts) = 0").select(*_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as before, with the sources at weights 5, 2 and 1, no document more than three times."""
    return source_mix.mix(docs, weights=(5, 2, 1), most=3)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        path = new_output_dir(spark, f"corpus-{name}")
        kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
