"""Global ordering: dense positions over a sorted table without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the table is range-partitioned and sorted, each partition's
row count is collected (one number per partition), and a position is the
partition's offset plus the row's index within its partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_global_position(df: DataFrame, order_by: str, position: str = "position") -> DataFrame:
    """Number rows from 1 in ascending order of ``order_by``; equal values take consecutive positions.

    The sorted table is checkpointed to the session's checkpoint folder, so
    counting and numbering see the same partitions even after a lost executor.
    """
    spark = df.sparkSession
    from segmenta.session import work_dir

    work_dir(spark)
    sorted_df = (df.orderBy(F.col(order_by).asc())
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = {r["_pid"]: r["n"] for r in
              sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    pids = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in pids)][:-1]
    offsets = spark.createDataFrame([(p, s) for p, s in zip(pids, starts)], "_pid int, _offset long")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(position, F.col("_offset") + within + F.lit(1))
            .drop("_pid", "_mid", "_offset"))
