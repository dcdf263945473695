"""Order reports: unit counts, delivered orders, modifiers and time-of-day volume.

Inputs are the raw ``customer_orders`` (one row per ordered unit; identical
lines are separate units) and ``runner_orders`` (one row per courier
assignment, possibly re-sent) tables. An order is *delivered* when at least one
of its ``runner_orders`` rows has cancellation NULL, ``'null'`` or ``''``; each
of its lines then counts once, however many delivery rows the order has.

Scale notes. Lines are reduced to per-order (or per order-and-product)
aggregates before they meet delivery rows, and delivery rows are reduced to
one row per order, so the order-id shuffle carries aggregates rather than
raw text. Product names are joined after aggregation. ``order_id`` groups are
small (an order holds at most a few dozen lines), so it is a safe shuffle key
even where one customer places a large share of all orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    is_delivered,
    iso_weekday,
    missing_as_empty,
    seconds_between,
    weekday_label,
)


def delivered_order_ids(runner_orders: DataFrame) -> DataFrame:
    """Distinct order ids with at least one successful delivery row."""
    return runner_orders.where(is_delivered("cancellation")).select("order_id").distinct()


def delivered_lines(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines of delivered orders, each line once."""
    return lines.join(delivered_order_ids(runner_orders), "order_id", "left_semi")


def order_status(runner_orders: DataFrame) -> DataFrame:
    """Per order with delivery rows: whether any row delivered (order_id, delivered)."""
    return runner_orders.groupBy("order_id").agg(
        F.max(is_delivered("cancellation")).alias("delivered")
    )


def units_ordered(lines: DataFrame) -> DataFrame:
    """Lines with a product id, cancelled orders included. Columns: units bigint."""
    return lines.agg(F.count("pizza_id").alias("units"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct order ids. Columns: orders bigint."""
    return lines.agg(F.count_distinct("order_id").alias("orders"))


def deliveries_per_courier(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier; couriers with none are absent.

    Columns: runner_id bigint, delivered_orders bigint.
    """
    pairs = (
        runner_orders.where(is_delivered("cancellation"))
        .select("runner_id", "order_id")
        .distinct()
    )
    return pairs.groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered_orders"))


def delivered_units_by_product(lines: DataFrame, runner_orders: DataFrame, names: DataFrame) -> DataFrame:
    """Lines of delivered orders per product name (ids sharing a name combine).

    Columns: pizza_name string, units bigint.
    """
    per_product = (
        delivered_lines(lines.select("order_id", "pizza_id"), runner_orders)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    named = per_product.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("pizza_name").agg(F.sum("units").alias("units"))


def customer_product_mix(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines per customer and product name, cancelled orders included.

    Columns: customer_id bigint, pizza_name string, units bigint.
    """
    counted = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("units"))
    named = counted.join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("customer_id", "pizza_name").agg(F.sum("units").alias("units"))


def largest_delivered_order(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Most lines in one delivered order; NULL when no delivered order has lines.

    Columns: max_units bigint.
    """
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("units"))
    delivered = sizes.join(delivered_order_ids(runner_orders), "order_id", "left_semi")
    return delivered.agg(F.max("units").alias("max_units"))


def _changed(lines_cols=("exclusions", "extras")):
    exclusions, extras = lines_cols
    return (missing_as_empty(exclusions) != F.lit("")) | (missing_as_empty(extras) != F.lit(""))


def modified_units_by_customer(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines per customer with at least one change and with none.

    Columns: customer_id bigint, changed_units bigint, unchanged_units bigint.
    """
    delivered = delivered_lines(
        lines.select("order_id", "customer_id", "exclusions", "extras"), runner_orders
    )
    changed = _changed()
    return delivered.groupBy("customer_id").agg(
        F.count(F.when(changed, F.lit(1))).alias("changed_units"),
        F.count(F.when(~changed, F.lit(1))).alias("unchanged_units"),
    )


def units_with_both_modifiers(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with both an exclusion and an extra.

    NULL when there is no delivered line at all. Columns: units bigint.
    """
    delivered = delivered_lines(lines.select("order_id", "exclusions", "extras"), runner_orders)
    both = (missing_as_empty("exclusions") != F.lit("")) & (missing_as_empty("extras") != F.lit(""))
    return delivered.agg(F.sum(F.when(both, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("units"))


def units_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day (NULL times form one row). Columns: hour int, units bigint."""
    return lines.groupBy(F.hour("order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("units")
    )


def units_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per upper-case weekday name padded to 9 characters.

    Columns: weekday string, units bigint.
    """
    return lines.groupBy(weekday_label(F.col("order_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("units")
    )


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Lines per ISO weekday (1 = Monday) and hour; undated lines left out.

    Columns: weekday int, hour int, units bigint.
    """
    dated = lines.where(F.col("order_time").isNotNull())
    return dated.groupBy(
        iso_weekday(F.col("order_time")).alias("weekday"), F.hour("order_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("units"))


def order_facts(lines: DataFrame) -> DataFrame:
    """Per order: smallest customer id, line count and earliest non-null time."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("units"),
        F.min("order_time").alias("order_time"),
    )


def daily_order_volume(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per calendar day of the order's earliest time: units, orders, delivered, cancelled.

    Columns: day date, units bigint, orders bigint, delivered_orders bigint,
    cancelled_orders bigint.
    """
    per_order = order_facts(lines).join(order_status(runner_orders), "order_id", "left")
    return per_order.groupBy(F.to_date("order_time").alias("day")).agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delivered"), F.lit(1))).alias("delivered_orders"),
        F.count(F.when(~F.col("delivered"), F.lit(1))).alias("cancelled_orders"),
    )


def customer_delivery_summary(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per ordering customer: orders, units, delivered and changed units, distance.

    Lines are counted per (customer, order) and joined once to a per-order
    summary of the delivery rows, which carries both the delivered flag and
    the distance sums behind the unit-weighted average distance
    (``avg_distance_by_customer``'s value).
    Columns: customer_id bigint, orders bigint, units bigint, delivered_units
    bigint, changed_units bigint, avg_distance_km decimal(12,2).
    """
    from orderlens.operators.delivery import average_km, order_deliveries

    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(_changed(), F.lit(1))).alias("changed"),
    )
    joined = per_order.join(order_deliveries(runner_orders, lines), "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    summary = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.when(delivered, F.col("units"))), F.lit(0)).cast("bigint").alias("delivered_units"),
        F.coalesce(F.sum(F.when(delivered, F.col("changed"))), F.lit(0)).cast("bigint").alias("changed_units"),
        F.sum(F.col("dist_m") * F.col("units")).alias("total_m"),
        F.sum(F.col("dist_rows") * F.col("units")).alias("dist_rows"),
    )
    return summary.select(
        "customer_id", "orders", "units", "delivered_units", "changed_units",
        average_km(F.col("total_m"), F.col("dist_rows")).alias("avg_distance_km"),
    )


def customer_order_sprees(lines: DataFrame, gap: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Group each customer's orders into sprees that a pause of `gap` or more ends.

    Time is cut into blocks as long as the gap. Lines of one customer and block always
    belong together, so only one row per customer and block is put in order, however
    many lines a customer has. Cancelled orders count; lines without a time don't.
    Columns: customer_id bigint, spree_start timestamp_ntz, spree_end timestamp_ntz,
    orders bigint, units bigint.
    """
    since = seconds_between(F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"), F.col("order_time"))
    block = F.call_function("div", since, F.lit(int(gap.total_seconds()))).alias("block")
    per_order = (
        lines.where(F.col("order_time").isNotNull())
        .groupBy("customer_id", block, "order_id")
        .agg(F.min("order_time").alias("first"), F.max("order_time").alias("last"), F.count(F.lit(1)).alias("units"))
    )
    blocks = per_order.groupBy("customer_id", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("units").alias("units")
    )
    in_order = Window.partitionBy("customer_id").orderBy("block")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.col("first") - before >= F.lit(gap)), F.col("first"))
    placed = blocks.withColumn("starts", starts).withColumn("spree_start", F.last("starts", ignorenulls=True).over(in_order))
    sprees = placed.groupBy("customer_id", "spree_start").agg(F.max("last").alias("spree_end"), F.sum("units").alias("units"))
    # An order whose lines lie in several blocks of a spree counts once.
    where = placed.select(F.col("customer_id").alias("customer"), F.col("block").alias("at"), "spree_start")
    same_block = F.col("customer_id").eqNullSafe(F.col("customer")) & (F.col("block") == F.col("at"))
    orders = (
        per_order.join(where, same_block)
        .groupBy("customer", "spree_start", "order_id").agg(F.lit(1).alias("one"))
        .groupBy("customer", F.col("spree_start").alias("begun")).agg(F.count(F.lit(1)).alias("orders"))
    )
    same_spree = F.col("customer_id").eqNullSafe(F.col("customer")) & (F.col("spree_start") == F.col("begun"))
    return sprees.join(orders, same_spree).select("customer_id", "spree_start", "spree_end", "orders", "units")
