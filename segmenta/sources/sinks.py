r"""Text and table sinks in the formats the clustering jobs exchange.

A record ends with ``RECORD_END``, so fields may hold line breaks and are
written exactly as given. Read such files with that separator; tools that read
plain lines see one more line after each record, with a control character alone.

Text lines carry no line number, so reading written lines back pairs them
with their source rows by content: equal lines parse to equal records, and a
join on a hash of the line, then its text (aggregated first, so repeated lines
cost nothing), gives each line of the files its ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.text import CATEGORY_DELIMITER, FIELD_DELIMITER, KEY_DELIMITER, format_rating
from segmenta.sources.keyed import keyed_businesses
from segmenta.sources.points import read_points


#: The end of a written record: a line that holds a record separator alone.
RECORD_END = "\n\x1e\n"


def business_keyed_line() -> Column:
    """``zip-joindelimiter-city-delimiter-state-...-categories`` with categories joined by ``@``."""
    payload = F.concat_ws(
        FIELD_DELIMITER,
        F.col("city"), F.col("state"), format_rating("rating"), F.col("review_count").cast("string"),
        F.col("business_id"), F.col("name"), F.array_join("categories", CATEGORY_DELIMITER),
    )
    return F.concat(F.col("zip"), F.lit(KEY_DELIMITER), payload)


def population_keyed_line() -> Column:
    """``zip-joindelimiter-population``."""
    return F.concat(F.col("zip"), F.lit(KEY_DELIMITER), F.col("population").cast("string"))


def point_text_line() -> Column:
    """The nine point fields joined by ``-delimiter-``; rating keeps a fractional digit."""
    return F.concat_ws(
        FIELD_DELIMITER,
        F.col("zip"), F.col("city"), F.col("state"), format_rating("rating"),
        F.col("review_count").cast("string"), F.col("business_id"), F.col("name"),
        F.array_join("categories", CATEGORY_DELIMITER), F.col("population").cast("string"),
    )


def write_lines(lines: DataFrame, path: str, sort: bool = True) -> None:
    """Write a one-column ``line`` frame as text files, replacing earlier output.

    ``sort`` orders each file by the whole line, as the keyed ingest outputs are ordered.
    A record that holds ``RECORD_END`` itself cannot be told from two, so it stops the job.
    """
    inside = F.instr(F.concat("line", F.lit(RECORD_END)), RECORD_END) <= F.length("line")
    out = lines.select(F.when(inside, F.raise_error(F.lit("a field holds the end of a record"))).otherwise(F.col("line")).alias("value"))
    if sort:
        out = out.sortWithinPartitions("value")
    out.write.mode("overwrite").text(path, lineSep=RECORD_END)


def read_back(spark: SparkSession, path: str, originals: DataFrame) -> DataFrame:
    """The files' lines as ``(line_id, value)``, numbered as the ``(line_id, line)`` rows they came from."""
    written = (spark.read.text(path, lineSep=RECORD_END).groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
               .select(F.xxhash64("value").alias("hash"), "value"))
    lines = originals.select("line_id", "line", F.xxhash64("line").alias("hash"))
    return lines.join(written, "hash").where("line = value").select("line_id", "value")


def write_keyed_businesses(businesses: DataFrame, path: str) -> DataFrame:
    """Write businesses as keyed lines and return them read back through the keyed reader."""
    spark = businesses.sparkSession
    lines = businesses.select("line_id", business_keyed_line().alias("line"))
    write_lines(lines.select("line"), path)
    return keyed_businesses(read_back(spark, path, lines))


def write_keyed_population(areas: DataFrame, path: str) -> DataFrame:
    """Write area rows as keyed population lines and return ``(line_id, line)`` as written."""
    spark = areas.sparkSession
    lines = areas.select("line_id", population_keyed_line().alias("line"))
    write_lines(lines.select("line"), path)
    return read_back(spark, path, lines).select("line_id", F.col("value").alias("line"))


def write_points(points: DataFrame, path: str, text_path: str | None = None) -> DataFrame:
    """Write points as a Parquet table and, optionally, as nine-field text lines.

    Returns the text read back through the point reader when ``text_path`` is
    given, else the Parquet table read back.
    """
    spark = points.sparkSession
    points.write.mode("overwrite").parquet(path)
    if text_path is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    lines = stored.select("line_id", point_text_line().alias("line"))
    write_lines(lines.select("line"), text_path, sort=False)
    return read_points(read_back(spark, text_path, lines))
