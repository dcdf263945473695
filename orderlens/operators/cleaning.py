"""Cleaning and validation of the raw order and delivery tables.

``clean_order_lines`` and ``clean_deliveries`` keep every input row (repeats
included) and only rewrite values: sentinel missing values become ``''`` in
list and cancellation columns and NULL in measures, unit suffixes are
stripped, and measures are typed. A measure that still does not parse becomes
NULL and its row is reported by ``delivery_quarantine`` instead of failing the
whole job.

``validate_order_lines`` and ``validate_deliveries`` list the rows later
reports cannot fully use, one row per failed check, so they can be fixed or
excluded upstream.

All of these are projections or joins against small per-order and per-id
aggregates; none of them collects or sorts the fact tables.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    id_list,
    is_id_list_text,
    missing_as_empty,
    parse_distance,
    parse_duration,
    parse_pickup,
)
from orderlens.functions.text import lists_impossible_id, measure_unparsed

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the reason texts whose check is true (NULL checks count as false)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks]
    return F.filter(F.array(*flagged), lambda r: r.isNotNull())


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Missing modifier lists (NULL or exactly ``'null'``) become ``''``.

    Every other value, and every row, is kept as it is.
    Columns: order_id, customer_id, pizza_id, exclusions, extras, order_time.
    """
    return lines.select(
        "order_id",
        "customer_id",
        "pizza_id",
        missing_as_empty("exclusions").alias("exclusions"),
        missing_as_empty("extras").alias("extras"),
        "order_time",
    )


def clean_deliveries(runner_orders: DataFrame, *carry: str) -> DataFrame:
    """Typed delivery rows: pickup timestamp, distance km, duration minutes.

    ``'null'`` measures become NULL, unit suffixes are stripped, unparseable
    values become NULL, and a missing cancellation becomes ``''``. Columns
    named in ``carry`` are passed through after the six typed ones.
    Columns: order_id bigint, runner_id bigint, pickup_time timestamp_ntz,
    distance decimal(12,3), duration int, cancellation string.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        parse_pickup("pickup_time").alias("pickup_time"),
        parse_distance("distance").alias("distance"),
        parse_duration("duration").alias("duration"),
        missing_as_empty("cancellation").alias("cancellation"),
        *carry,
    )


def _unparsed_measures() -> list[tuple[Column, str]]:
    return [
        (measure_unparsed("pickup_time", parse_pickup("pickup_time")), "pickup_time"),
        (measure_unparsed("distance", parse_distance("distance")), "distance"),
        (measure_unparsed("duration", parse_duration("duration")), "duration"),
    ]


def delivery_quarantine(runner_orders: DataFrame) -> DataFrame:
    """Raw delivery rows whose measures do not parse, one row per failing column.

    Columns: the six raw columns plus failed_column string.
    """
    flagged = runner_orders.select(*DELIVERY_COLUMNS, _reasons(*_unparsed_measures()).alias("failed"))
    return flagged.where(F.size("failed") > 0).select(
        *DELIVERY_COLUMNS, F.explode("failed").alias("failed_column")
    )


def validate_order_lines(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Order lines that reports cannot fully use, one row per line and failed check.

    Reasons: null_pizza_id, unknown_pizza_id, null_order_time, bad_list,
    unknown_component. Component ids are checked once per distinct list text.
    Columns: the six line columns plus reason string.
    """
    known_products = names.select("pizza_id").distinct().withColumn("known_product", F.lit(True))
    texts = lines.select(F.explode(F.array("exclusions", "extras")).alias("text")).distinct()
    listed = texts.select("text", F.explode(id_list("text")).alias("topping_id"))
    unknown = (
        listed.join(toppings.select("topping_id"), "topping_id", "left_anti")
        .select("text")
        .union(texts.where(lists_impossible_id("text")))
        .distinct()
    )
    # Few texts name an unknown component. Hashing these spares sorting the lines.
    unknown = unknown.hint("shuffle_hash")
    exc_unknown = unknown.select(F.col("text").alias("exclusions"), F.lit(True).alias("exc_unknown"))
    ext_unknown = unknown.select(F.col("text").alias("extras"), F.lit(True).alias("ext_unknown"))
    with_product = lines.join(known_products, "pizza_id", "left")
    # Only lines that list something can name an unknown component. Lines with
    # empty lists, the hottest texts, skip the text joins instead of crowding
    # one shuffle partition.
    listed_something = (missing_as_empty("exclusions") != F.lit("")) | (missing_as_empty("extras") != F.lit(""))
    checked = (
        with_product.where(listed_something)
        .join(exc_unknown, "exclusions", "left")
        .join(ext_unknown, "extras", "left")
    )
    unchecked = with_product.where(~listed_something).select(
        "*", F.lit(None).cast("boolean").alias("exc_unknown"), F.lit(None).cast("boolean").alias("ext_unknown")
    )
    joined = checked.unionByName(unchecked)
    reasons = _reasons(
        (F.col("pizza_id").isNull(), "null_pizza_id"),
        (F.col("pizza_id").isNotNull() & F.col("known_product").isNull(), "unknown_pizza_id"),
        (F.col("order_time").isNull(), "null_order_time"),
        (~is_id_list_text("exclusions") | ~is_id_list_text("extras"), "bad_list"),
        (F.col("exc_unknown").isNotNull() | F.col("ext_unknown").isNotNull(), "unknown_component"),
    )
    return joined.select(*LINE_COLUMNS, F.explode(reasons).alias("reason"))


def validate_deliveries(runner_orders: DataFrame, runners: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivery rows with broken references, repeats, bad measures or conflicting status.

    Reasons: null_runner_id, unknown_runner, unknown_order, repeated_order,
    bad_measure, zero_duration, pickup_before_order, status_conflict.
    Columns: the six raw columns plus reason string.
    """
    known_runners = runners.select("runner_id").distinct().withColumn("known_runner", F.lit(True))
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("first_order_time"))
    per_order = Window.partitionBy("order_id")
    rows = runner_orders.withColumn("rows_for_order", F.count(F.lit(1)).over(per_order))
    joined = rows.join(known_runners, "runner_id", "left").join(
        orders.withColumn("has_lines", F.lit(True)), "order_id", "left"
    )
    pickup = parse_pickup("pickup_time")
    duration = parse_duration("duration")
    cancelled = missing_as_empty("cancellation") != F.lit("")
    bad_measure = F.lit(False)
    for cond, _ in _unparsed_measures():
        bad_measure = bad_measure | cond
    reasons = _reasons(
        (F.col("runner_id").isNull(), "null_runner_id"),
        (F.col("runner_id").isNotNull() & F.col("known_runner").isNull(), "unknown_runner"),
        (F.col("has_lines").isNull(), "unknown_order"),
        (F.col("rows_for_order") > 1, "repeated_order"),
        (bad_measure, "bad_measure"),
        (duration == 0, "zero_duration"),
        (pickup < F.col("first_order_time"), "pickup_before_order"),
        ((cancelled & pickup.isNotNull()) | (~cancelled & pickup.isNull()), "status_conflict"),
    )
    return joined.select(*DELIVERY_COLUMNS, F.explode(reasons).alias("reason"))


def _member_code(customer_id: Column) -> Column:
    """A customer code without outer spaces and with A to Z in lower case."""
    return F.translate(F.trim(customer_id), string.ascii_uppercase, string.ascii_lowercase)


def validate_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases that loyalty reports cannot fully use, one row per purchase and failed check.

    Reasons: null_order_date, null_product_id, unknown_product, unpriced_product,
    misspelt_member (no member has the code as written, but one has it with other
    capitals or outer spaces). Codes are compared once per distinct code.
    Columns: customer_id string, order_date date, product_id bigint, reason string.
    """
    products = menu.groupBy("product_id").agg(F.bool_or(F.col("price").isNull()).alias("unpriced"))
    codes = purchases.select("customer_id").distinct()
    misspelt = (
        codes.join(members, "customer_id", "left_anti")
        .withColumn("code", _member_code(F.col("customer_id")))
        .join(members.select(_member_code(F.col("customer_id")).alias("code")), "code", "left_semi")
        .select("customer_id", F.lit(True).alias("misspelt"))
    )
    joined = purchases.join(products, "product_id", "left").join(misspelt, "customer_id", "left")
    reasons = _reasons(
        (F.col("order_date").isNull(), "null_order_date"),
        (F.col("product_id").isNull(), "null_product_id"),
        (F.col("product_id").isNotNull() & F.col("unpriced").isNull(), "unknown_product"),
        (F.col("unpriced"), "unpriced_product"),
        (F.col("misspelt"), "misspelt_member"),
    )
    return joined.select("customer_id", "order_date", "product_id", F.explode(reasons).alias("reason"))
