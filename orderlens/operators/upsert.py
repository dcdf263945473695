"""Merge new and corrected delivery records into one current row per order.

Every record carries the number of the change that made it, and the table keeps
it. The record with the highest number is the current one, whatever the order
of files, rows or runs, so merging a feed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import DELIVERY_COLUMNS, clean_deliveries

CHANGE = "change_id"
VALUES = [c for c in DELIVERY_COLUMNS if c != "order_id"]


def change_feed(runner_orders: DataFrame, delivery_changes: DataFrame) -> DataFrame:
    """The first delivery records, which have no change number, followed by all changes."""
    return runner_orders.withColumn(CHANGE, F.lit(None).cast("bigint")).unionByName(delivery_changes)


def upsert_deliveries(current: DataFrame | None, raw_changes: DataFrame) -> DataFrame:
    """Typed deliveries with ``raw_changes`` merged in, one row per order id.

    ``raw_changes`` holds raw ``runner_orders`` columns plus ``change_id``. A row
    replaces the ``current`` one of its order only if its number is higher.
    Different rows with the same number are told apart by their values.
    Columns: order_id, runner_id, pickup_time, distance, duration, cancellation,
    change_id.
    """
    records = clean_deliveries(raw_changes, CHANGE)
    if current is not None:
        records = records.unionByName(current.select(*DELIVERY_COLUMNS, CHANGE))
    latest = records.groupBy("order_id").agg(F.max(F.struct(CHANGE, *VALUES)).alias("v"))
    return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in (*VALUES, CHANGE)])


def delivery_history(raw_changes: DataFrame) -> DataFrame:
    """Every version of each delivery record, and what each correction changed.

    ``raw_changes`` is the same feed as for ``upsert_deliveries``, whose rows are the
    current versions here. Records without a change number come first. Equal records
    with the same number are one version.
    Columns: order_id, version int, change_id, runner_id, pickup_time, distance,
    duration, cancellation, changed array<string>, is_current boolean.
    """
    # One shuffle by order serves both the removal of copies and the numbering.
    records = clean_deliveries(raw_changes, CHANGE).repartition("order_id").distinct()
    in_order = Window.partitionBy("order_id").orderBy(CHANGE, *VALUES)
    before = F.lag(F.struct(*VALUES)).over(in_order)
    numbered = records.withColumns(
        {"version": F.row_number().over(in_order), "before": before, "is_current": F.lead(F.lit(True)).over(in_order).isNull()}
    )
    differs = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VALUES]
    return numbered.select("order_id", "version", CHANGE, *VALUES, F.array_compact(F.array(*differs)).alias("changed"), "is_current")


def as_raw_text(deliveries: DataFrame) -> DataFrame:
    """Typed deliveries in the raw text form, so that every delivery report can read them."""
    text = [F.col(c).cast("string").alias(c) for c in ("pickup_time", "distance", "duration")]
    return deliveries.select("order_id", "runner_id", *text, "cancellation")
