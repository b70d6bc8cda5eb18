"""Small corpora that tests build, with odd rows among them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

# an extra column, and others named like columns that operators add
SCHEMA = "doc_id long, text string, source string, size int, n int, `row` string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß日", k=rng.randint(2, 6))) for _ in range(n)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (doc_id, text) or (doc_id, text, source); the other columns get made-up values."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "s", 1, 2, "x", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space alone, a row twice, a null id and a very long text."""
    return [(900, None), (901, ""), (902, " \t\n\x0b "), (903, "one line"), (903, "one line"), (None, "no id at all"),
            (904, "long " * 60_000), (905, None, None)]
