"""Reading corpus tables, cutting lineage, and joins that survive heavy keys."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAVY_SHARE = 1000
"""A key is heavy when it holds more than 1/HEAVY_SHARE of all rows, so there are fewer than HEAVY_SHARE of them."""


LOCAL_FOLDER = "spark.orderlens.localFolder"
"""Remembers the temporary folder of a local session, as Spark refuses to change spark.checkpoint.dir."""

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)
"""Where `store` writes while `store_result` is at work."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir, which all executors reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_FOLDER, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set(LOCAL_FOLDER, root)
    return root


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The copy outlives lost executors and has known size and no lineage. Result
    frames read it lazily, so it is left for the folder's own clean-up, or for
    `store_result` where that made the frame.
    """
    path = f"{_steps_folder.get() or shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what `make` returns, then delete the intermediate results written on the way.

    Those can take several times the space of the documents. They go into a new folder of
    their own, and nothing else is deleted. They also go if `make` fails.
    """
    folder = f"{_steps_folder.get() or shared_folder(spark)}/steps-{uuid.uuid4().hex}"
    before = _steps_folder.set(folder)
    try:
        try:
            result = make()
        finally:
            _steps_folder.reset(before)
        return store(result, label)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def attach(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str) -> DataFrame:
    """Inner join of rows with a table of one row per key, where a key may hold a third of all rows.

    `size` is the column of `groups` that counts the rows of each key. Heavy keys
    are fewer than HEAVY_SHARE, so that part is broadcast; only the rows of
    the other keys are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.broadcast(groups.filter(F.col(size) > total / HEAVY_SHARE))
    light = groups.filter(F.col(size) <= total / HEAVY_SHARE)
    return rows.join(heavy, key).unionByName(
        rows.join(heavy.select(key), key, "left_anti").join(light, key)
    )
