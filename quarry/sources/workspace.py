"""Shared output folders for jobs that write tables or keep streaming state.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder, so that a lost executor or a
restarted driver still finds every file. Each run takes a fresh sub-folder; the
library never deletes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, job outputs go to its table warehouse folder
    (``spark.sql.warehouse.dir``), which is where Spark keeps managed tables.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new, unused folder name for one run of one job."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to a fresh shared folder and read back, so that later steps don't work them out again."""
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
