"""Incremental cleaning and continuously updated counts with Structured Streaming.

Raw tables are read as file streams: every Parquet file arriving under a raw
table's path is processed once, in arrival order. Progress and aggregation
state live in a checkpoint folder, so a stopped job resumes where it left off
without dropping or repeating rows; each function runs every available file
(``availableNow``) and returns the current result.

* Cleaning streams append to a Parquet table through Spark's file sink, which
  commits each micro-batch exactly once; reading the table back honours that
  commit log.
* Count streams reuse the batch report functions where those need no
  deduplication (a streaming aggregation is the same plan) and use streaming
  deduplication where they do. They keep their state in the checkpoint (no
  watermark, so late rows of any age still count) and rewrite the current
  result table after every micro-batch from the complete aggregate. A rerun of a batch rewrites the
  same result, so the table is never double counted.

Locations: checkpoints and output tables live under ``spark.checkpoint.dir``
(a folder shared by the cluster; the warehouse location when unset) unless
an explicit folder is passed, in a sub-folder per job and per source path, so
two sources never share state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_delivered, parse_pickup, round_half_away, seconds_between
from orderlens.operators import loyalty, orders, purchases
from orderlens.operators.cleaning import clean_deliveries, clean_order_lines, delivery_quarantine
from orderlens.sources import check_every_file, read_raw
from orderlens.sources.shared import checkpoint_root
from orderlens.sources.tables import declared_schema, table_path

_GLOB_CHARS = set("{}[]*?\\")


def _job_dir(spark: SparkSession, job: str, base_dir: str, root: str | None) -> str:
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/orderlens-streams/{job}/{digest}"


def source_pattern(path: str) -> str:
    """A path pattern the file stream source accepts for a file or a folder.

    The source lists a folder's files as they arrive; a single file (or a
    folder that is itself a table) is matched through a one-name pattern.
    """
    if _GLOB_CHARS & set(path):
        return path
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{leaf}}}"


def read_stream(
    spark: SparkSession, base_dir: str, name: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a raw table's files with its declared schema, once the new ones are checked against it."""
    _check_arrivals(spark, base_dir, name, root)
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(table_path(base_dir, name)))


def _check_arrivals(spark: SparkSession, base_dir: str, name: str, root: str | None) -> None:
    """Fail before a file that lacks a column or stores it with another type is streamed.

    A stream would read such a column as NULLs. Files that passed are listed beside the
    checkpoints, so each is checked once for all jobs on the same source. One that
    arrives between this check and the start of the stream is found on the next call.
    """
    passed = f"{_job_dir(spark, f'checked_{name}', base_dir, root)}/files"
    arrived = _read_table(spark, table_path(base_dir, name), declared_schema(name)).inputFiles()
    known = {row["file"] for row in _read_table(spark, passed, "file string").toLocalIterator()} if arrived else set()
    new = [file for file in arrived if file not in known]
    if new:
        check_every_file(spark, base_dir, name, new if known else None)
        spark.createDataFrame([(file,) for file in new], "file string").coalesce(1).write.mode("append").parquet(passed)


def _append_table(stream: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_table(spark: SparkSession, out: str, schema) -> DataFrame:
    """A job's table, which is empty until the first file has arrived."""
    try:
        return spark.read.schema(schema).parquet(out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def incremental_clean_order_lines(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean arriving order lines and append them to the cleaned lines table.

    Returns the cleaned table: after all input is processed it holds exactly
    the rows of ``clean_order_lines`` on the whole input.
    """
    job = _job_dir(spark, "clean_order_lines", base_dir, root)
    cleaned = clean_order_lines(read_stream(spark, base_dir, "customer_orders", root, max_files_per_trigger))
    _append_table(cleaned, f"{job}/table", f"{job}/checkpoint")
    return _read_table(spark, f"{job}/table", cleaned.schema)


def incremental_clean_deliveries(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Type arriving delivery rows, append them, and append bad measures to quarantine.

    Two exactly-once file sinks share the source: the typed table and the
    quarantine table (``quarantine_table`` reads the latter). Returns the
    typed table.
    """
    job = _job_dir(spark, "clean_deliveries", base_dir, root)
    raw = read_stream(spark, base_dir, "runner_orders", root, max_files_per_trigger)
    typed = clean_deliveries(raw)
    _append_table(typed, f"{job}/table", f"{job}/checkpoint")
    _append_table(delivery_quarantine(raw), f"{job}/quarantine", f"{job}/quarantine-checkpoint")
    return _read_table(spark, f"{job}/table", typed.schema)


def quarantine_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The quarantine written by ``incremental_clean_deliveries`` for ``base_dir``."""
    job = _job_dir(spark, "clean_deliveries", base_dir, root)
    schema = declared_schema("runner_orders").add("failed_column", "string")
    return _read_table(spark, f"{job}/quarantine", schema)


def _keep_current(
    spark: SparkSession, result: DataFrame, job: str, report: Callable[[DataFrame], DataFrame] = lambda state: state
) -> DataFrame:
    """Run a complete-mode aggregate over all available input; return its table.

    ``report`` makes the table's rows from the whole aggregate.
    """
    out = f"{job}/current"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        report(batch).write.mode("overwrite").parquet(out)
        batch.unpersist()

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_table(spark, out, report(spark.createDataFrame([], result.schema)).schema)


def _live(
    name: str, raws: tuple[str, ...], build: Callable[..., DataFrame]
) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, base_dir: str, root: str | None = None,
            max_files_per_trigger: int | None = None) -> DataFrame:
        job = _job_dir(spark, name, base_dir, root)
        stream = read_stream(spark, base_dir, raws[0], root, max_files_per_trigger)
        static = [read_raw(spark, base_dir, other) for other in raws[1:]]
        return _keep_current(spark, build(stream, *static), job)

    run.__name__ = name
    return run


def _hourly_units(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.window("order_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("units"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "units")
    )


def _hourly_orders(lines: DataFrame) -> DataFrame:
    # Each (window, order) pair is kept once in the deduplication state, spread
    # over the state partitions, then counted per window.
    pairs = (
        lines.where(F.col("order_time").isNotNull())
        .select(F.window("order_time", "1 hour")["start"].alias("window_start"), "order_id")
        .dropDuplicates()
    )
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))


def streaming_hourly_order_windows(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Units and distinct orders per one-hour event-time window; late lines update their window.

    Two stateful streams share the source: one counts units per window, the
    other keeps each (window, order) pair once and counts pairs per window.
    No watermark is set, so a line days late still lands in its own window.
    """
    units_job = _job_dir(spark, "hourly_units", base_dir, root)
    orders_job = _job_dir(spark, "hourly_orders", base_dir, root)
    units = _keep_current(
        spark, _hourly_units(read_stream(spark, base_dir, "customer_orders", root, max_files_per_trigger)), units_job
    )
    orders = _keep_current(
        spark, _hourly_orders(read_stream(spark, base_dir, "customer_orders", root, max_files_per_trigger)), orders_job
    )
    return units.join(orders, "window_start", "left").select(
        "window_start", "window_end", "units", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def _deliveries_per_courier(runner_orders: DataFrame) -> DataFrame:
    pairs = (
        runner_orders.where(is_delivered("cancellation"))
        .select("runner_id", "order_id")
        .dropDuplicates()
    )
    return pairs.groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered_orders"))


def _courier_success_rate(runner_orders: DataFrame) -> DataFrame:
    counts = runner_orders.dropDuplicates().groupBy("runner_id").agg(
        F.count(F.when(is_delivered("cancellation"), F.lit(1))).alias("ok"),
        F.count(F.lit(1)).alias("n"),
    )
    return counts.select(
        "runner_id",
        round_half_away(F.col("ok") * F.lit(100), F.col("n")).cast("int").alias("success_pct"),
    )


streaming_units_by_hour = _live("units_by_hour", ("customer_orders",), orders.units_by_hour)
streaming_units_by_hour.__doc__ = "Units per hour of day, kept current as order lines arrive."

streaming_deliveries_per_courier = _live(
    "deliveries_per_courier", ("runner_orders",), _deliveries_per_courier
)
streaming_deliveries_per_courier.__doc__ = (
    "Distinct delivered orders per courier; re-sent copies never add to the count."
)

streaming_courier_success_rate = _live("courier_success_rate", ("runner_orders",), _courier_success_rate)
streaming_courier_success_rate.__doc__ = (
    "Delivered share of each courier's distinct rows, kept current as rows arrive."
)

streaming_customer_spend = _live("customer_spend", ("purchases", "menu"), purchases.customer_spend)
streaming_customer_spend.__doc__ = "Total spend per customer as '$' text, kept current as purchases arrive."

streaming_loyalty_points = _live("loyalty_points", ("purchases", "menu"), loyalty.loyalty_points)
streaming_loyalty_points.__doc__ = "Loyalty points per customer, kept current as purchases arrive."


def _order_progress(spark: SparkSession, base_dir: str, root: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """What is known of each order from both streams; rows of either may come first.

    Every value is a least or greatest one, so late and re-sent rows can't count twice.
    """
    lines = read_stream(spark, base_dir, "customer_orders", root, max_files_per_trigger)
    deliveries = read_stream(spark, base_dir, "runner_orders", root, max_files_per_trigger)
    placed = lines.select("order_id", "order_time", F.lit(None).cast("timestamp_ntz").alias("pickup_time"), F.lit(False).alias("cancelled"))
    handled = deliveries.select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"),
        parse_pickup("pickup_time").alias("pickup_time"), (~is_delivered("cancellation")).alias("cancelled"),
    )
    return placed.unionByName(handled).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"),
        F.max("order_time").alias("last_time"),
        F.min("pickup_time").alias("pickup_time"),
        F.max("cancelled").alias("cancelled"),
    )


def _hourly_waits(orders: DataFrame) -> DataFrame:
    wait = seconds_between(F.col("order_time"), F.col("pickup_time")) / F.lit(60.0)
    return (
        orders.where(F.col("order_time").isNotNull())
        .groupBy(F.window("order_time", "1 hour")["start"].alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("pickup_time").alias("picked_up"),
            F.avg(wait).alias("avg_wait_minutes"),
            F.max(wait).alias("longest_wait_minutes"),
        )
    )


def streaming_pickup_waits(
    spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Waits from order to pickup for each hour of ordering, as orders and deliveries arrive.

    One query reads both streams and keeps what is known of each order, without a
    watermark: a late row of any age still moves its order to the right hour. The table
    of hours is written anew from that state after every micro-batch.
    Columns: window_start timestamp_ntz, orders bigint, picked_up bigint,
    avg_wait_minutes double, longest_wait_minutes double.
    """
    job = _job_dir(spark, "pickup_waits", base_dir, root)
    return _keep_current(spark, _order_progress(spark, base_dir, root, max_files_per_trigger), job, _hourly_waits)


def _overdue(orders: DataFrame, limit: dt.timedelta) -> DataFrame:
    # Time passes with the orders that arrive, so a rerun sees the same moment.
    now = orders.agg(F.max("last_time").alias("now"))
    due = orders.withColumn("due_time", F.col("order_time") + F.lit(limit))
    in_time = F.coalesce(F.col("pickup_time") <= F.col("due_time"), F.lit(False))
    return (
        due.join(F.broadcast(now), F.col("due_time") < F.col("now"))
        .where(~in_time & ~F.col("cancelled"))
        .select("order_id", "order_time", "due_time", "pickup_time")
    )


def streaming_overdue_pickups(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    limit: dt.timedelta = dt.timedelta(minutes=60),
) -> DataFrame:
    """An alert for each order that no courier picked up within ``limit``.

    An order falls due when a later order shows that its time has passed. Its alert
    stays, with the pickup time once there is one, unless late rows show that it was
    picked up in time or cancelled. Each limit keeps a state of its own.
    Columns: order_id bigint, order_time, due_time and pickup_time timestamp_ntz.
    """
    job = _job_dir(spark, f"overdue_pickups_{int(limit.total_seconds())}s", base_dir, root)
    return _keep_current(
        spark, _order_progress(spark, base_dir, root, max_files_per_trigger), job, lambda orders: _overdue(orders, limit)
    )
