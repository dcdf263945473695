"""The folder that all executors share, and intermediate results kept there."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stream checkpoints, their outputs and intermediate results.

    ``spark.checkpoint.dir`` when the session names one (or a checkpoint
    folder was set on the context); otherwise a folder inside the session's
    warehouse location, which is shared storage wherever tables are.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_orderlens_checkpoints"


def task_count(rows: DataFrame) -> int:
    """Into how many partitions to shuffle ``rows``, so that a task's memory doesn't grow with the table.

    The session's number of shuffle partitions, or more where a task would get over
    ROWS_PER_TASK rows. Spark doesn't merge partitions whose number is given.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, math.ceil(rows.count() / ROWS_PER_TASK))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then see the same rows however often they read them, and a lost
    executor never replays the steps before. Results read the files lazily, so they
    stay for the folder's own clean-up.
    """
    path = f"{checkpoint_root(df.sparkSession)}/orderlens-steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
