"""Sweep configurations: one row per run with its k, metric code and initial centres.

Runs reach the driver as typed ``Run`` values, a bounded group at a time; the
points never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_TYPE = T.ArrayType(T.StructType([
    T.StructField("rating", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
]))
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("seeds", SEED_TYPE),
])

# Runs that a job holds at a time.
RUNS_PER_GROUP = 4096


@dataclass
class Run:
    """One clustering configuration: centres keyed by cluster id (seed position from 0)."""

    run_id: int
    k: int
    metric: str
    centres: dict[int, tuple[float, ...]] = field(default_factory=dict)


def run_groups(run_specs: DataFrame, size: int = RUNS_PER_GROUP) -> Iterator[list[Run]]:
    """The runs of a run table in ``run_id`` order, at most ``size`` at a time; cluster i is the i-th seed.

    Each group is a query of its own for the next larger ``run_id``, which must be unique.
    """
    rest = run_specs
    while rows := rest.orderBy("run_id").limit(size).collect():
        yield [Run(int(r["run_id"]), int(r["k"]), str(r["metric"]),
                   {i: (float(s["rating"]), float(s["popularity"])) for i, s in enumerate(r["seeds"] or [])}) for r in rows]
        if len(rows) < size:
            break
        rest = run_specs.where(F.col("run_id") > rows[-1]["run_id"])


def runs_frame(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """A run table from typed runs (two features: rating, popularity)."""
    rows = [(r.run_id, r.k, r.metric,
             [{"rating": c[0], "popularity": c[1]} for _, c in sorted(r.centres.items())]) for r in runs]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def read_run_specs(run_specs: DataFrame) -> DataFrame:
    """A run table with the canonical column types."""
    return run_specs.select(
        F.col("run_id").cast("int"), F.col("k").cast("int"), F.col("metric").cast("string"),
        F.col("seeds").cast(SEED_TYPE),
    )
