"""A SparkSession configured the way the reports are designed to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from measured
# sizes and splits skewed shuffle partitions; ANSI mode makes integer overflow
# in exact rounding an error instead of a wrong number; RocksDB keeps large
# streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orderlens", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``extra_conf``.

    Settings already given on the command line (``spark-submit --conf``) win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
