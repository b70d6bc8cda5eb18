"""Session set-up and the shared folder that jobs write durable output to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "segmenta",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, no web UI.

    On a cluster leave ``master`` as None so ``spark-submit`` decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable job output: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private folder of its own; a cluster session
    without it is an error, because a machine-local folder would not be shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or S3)")
    folder = tempfile.mkdtemp(prefix="segmenta-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one job's output."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder that later sessions find again for the same inputs, so that a stopped job can go on.

    It lies directly in the configured shared folder. Where none is configured, it lasts as long as the session.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{hashlib.md5('|'.join(inputs).encode()).hexdigest()}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
