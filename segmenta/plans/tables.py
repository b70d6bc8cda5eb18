"""Loading the named input tables a job reads from a folder of Parquet tables.

Raw inputs are line tables ``(line_id, value)``: ``listing_lines`` (listing
JSON), ``census_lines`` (population CSV), ``keyed_lines`` (zip-keyed lines),
``point_lines`` (nine-field points); ``run_specs`` holds sweep configurations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from segmenta.session import read_table
from segmenta.sources.listings import project_businesses, read_listings_raw
from segmenta.sources.points import read_points
from segmenta.sources.population import read_population_tokens
from segmenta.sources.runs import Run, read_run_specs, run_groups


def spread(df: DataFrame, key: str = "line_id") -> DataFrame:
    """``df`` hash-partitioned on ``key`` over the default parallelism when it has fewer partitions.

    Parsing text is CPU work; a small file read as one or two splits would
    otherwise leave most cores idle. Large inputs already have more splits
    than cores and are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A line table ``(line_id, value)``, spread over the cores when it arrives in few splits."""
    return spread(read_table(spark, tables_dir, name).select("line_id", "value"))


def points(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid typed points of ``point_lines``; ``columns`` limits the fields typed (default: all)."""
    return read_points(lines(spark, tables_dir, "point_lines"), columns=columns)


@contextmanager
def parsed_lines(lines_df: DataFrame, columns: Sequence[str] | None = None,
                 rejects: Observation | None = None) -> Iterator[DataFrame]:
    """Valid typed points, parsed once and kept for the length of a job.

    Jobs that seed, fit and then profile read the points three or more times;
    keeping the parsed rows (memory first, then local disk) turns the later
    reads into scans of the cached columns they need. A lost executor's share
    is parsed again from the lines. The cache is released when the job ends.

    With ``rejects`` the dropped lines are counted by reason in the same
    scan; the cache is filled at once so the counts cover every line.
    """
    pts = read_points(lines_df, columns=columns, rejects=rejects).persist(StorageLevel.MEMORY_AND_DISK)
    if rejects is not None:
        pts.count()
    try:
        yield pts
    finally:
        pts.unpersist()


def parsed_points(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> AbstractContextManager[DataFrame]:
    """The valid typed points of ``point_lines``, kept for the length of a job."""
    return parsed_lines(lines(spark, tables_dir, "point_lines"), columns)


# The columns a fit reads: the line key, the two features and the raw review count it averages.
FIT_COLUMNS = ("line_id", "rating", "popularity", "review_count")
# The columns seeding reads: the features and the id its hash is drawn from.
SEED_COLUMNS = ("line_id", "business_id", "rating", "popularity")
# The columns a cluster profile reads.
PROFILE_COLUMNS = ("rating", "popularity", "categories", "city", "state")


def run_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep configuration table."""
    return read_run_specs(read_table(spark, tables_dir, "run_specs"))


def runs(spark: SparkSession, tables_dir: str) -> Iterator[list[Run]]:
    """The sweep configurations as typed runs, in run_id order, a group at a time."""
    return run_groups(run_specs(spark, tables_dir))


def first_run(spark: SparkSession, tables_dir: str) -> Run:
    """The configuration with the smallest run_id."""
    first = next(run_groups(run_specs(spark, tables_dir), size=1), None)
    if not first:
        raise ValueError("run_specs is empty")
    return first[0]


def businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business records of ``listing_lines``."""
    return project_businesses(read_listings_raw(lines(spark, tables_dir, "listing_lines")))


def census_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area population rows of ``census_lines`` by token position."""
    return read_population_tokens(lines(spark, tables_dir, "census_lines"))
