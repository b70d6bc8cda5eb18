"""The operators over a folder of corpus tables: each function takes a session and the folder.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, toxic), benchmark (item_id, text) and pages
(page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import (decontamination, exact_dedup, html_text, kneser_ney, license_scan, line_dedup, ngram_join,
                          phrases, source_mix, substring_dedup, token_alignment, toxicity, warc)
from segmenta.session import read_table
from segmenta.streaming.source import table_glob


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("row.doc_id", "severity", "p_toxic", "toxic")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 5, 2 and 1 takes."""
    return source_mix.words_taken(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), most=3)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the three-line passages that occur earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("row.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_removed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark text found in a document, with the number of edits between the two; of one that is there only in
    part, the first character and the length of the part."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    every = F.expr("""concat(transform(leaks, x -> struct(x.item_id, x.edits, int(null) as first, int(null) as length)),
                             transform(parts, x -> struct(x.item_id, int(null) as edits, x.first, x.length)))""")
    return found.select("row.doc_id", F.explode(every).alias("leak")).select("doc_id", "leak.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate class."""
    return ngram_join.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.exact_groups(spark, table_glob(tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each license notice in a document, with its differences from the usual wording."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (license_scan.scan_licenses(docs).select("row.doc_id", F.explode("notices").alias("n"))
            .select("doc_id", "n.license", "n.notice", "n.saved", "n.missing", "n.added"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a bigram model of four fifths of them."""
    return kneser_ney.score_held_out(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archive record says, after all pages were written to web archives."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return warc.read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document; their files lie in TOKENIZER_DIR unless given."""
    files = token_alignment.read_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return token_alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), files).documents
