"""When customers come back, and what they buy then.

A visit is a distinct day on which a customer bought something. Purchases are reduced
to visits first, so repeated rows change nothing and no customer, however many units it
bought, holds more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WALK_IN = "GUEST"
"""Account that stands for all customers without one."""


def time_to_second_visit(purchases: DataFrame) -> DataFrame:
    """Share of new customers who still haven't returned after each number of days.

    Customers with one visit so far may yet return. They count as long as they have
    been watched, which is up to the last day in the table (a Kaplan-Meier curve).
    Columns: days int, at_risk bigint, returned bigint, not_returned_share double.
    """
    visits = purchases.where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(F.lit(1).alias("visit"))
    first_two = visits.groupBy("customer_id").agg(F.slice(F.array_sort(F.collect_list("order_date")), 1, 2).alias("days"))
    came_back = F.size("days") > 1
    last_day = purchases.agg(F.max("order_date")).scalar()
    waits = first_two.select(
        F.datediff(F.when(came_back, F.get("days", F.lit(1))).otherwise(last_day), F.get("days", F.lit(0))).alias("days"),
        came_back.cast("int").alias("returned"),
    )
    # From here on there is one row per number of days, so a single task can go through them.
    counts = waits.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.sum("returned").alias("returned"))
    as_long = Window.orderBy(F.desc("days"))
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return (
        counts.withColumn("at_risk", F.sum("customers").over(as_long))
        .where(F.col("returned") > 0)
        .select("days", "at_risk", "returned", still_out.alias("not_returned_share"))
    )


def next_visit_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """What customers buy on the visit after buying a product, compared with all next visits.

    Walk-ins, undated purchases and products that aren't on the menu are left out. So
    are visits that no other followed. `lift` is above 1 for products that follow more
    often than after other visits. A visit holds each product name once, so its pairs
    are bounded by the menu.
    Columns: product_name string, next_product string, visits bigint, followed bigint,
    share double, lift double.
    """
    known = purchases.where(F.col("order_date").isNotNull() & (F.col("customer_id") != WALK_IN))
    visits = (
        known.join(menu.where(F.col("product_name").isNotNull()).select("product_id", "product_name"), "product_id")
        .groupBy("customer_id", "order_date")
        .agg(F.collect_set("product_name").alias("products"))
    )
    following = F.lead("products").over(Window.partitionBy("customer_id").orderBy("order_date"))
    followed = visits.select("products", following.alias("next_products")).where(F.col("next_products").isNotNull())
    single = F.explode("products").alias("product_name")
    visited = followed.select(single).groupBy("product_name").agg(F.count(F.lit(1)).alias("visits"))
    came_next = (
        followed.select(F.explode("next_products").alias("next_product"))
        .groupBy("next_product")
        .agg(F.count(F.lit(1)).alias("next_visits"))
    )
    pairs = (
        followed.select(single, "next_products")
        .select("product_name", F.explode("next_products").alias("next_product"))
        .groupBy("product_name", "next_product")
        .agg(F.count(F.lit(1)).alias("followed"))
    )
    all_visits = followed.agg(F.count(F.lit(1)).cast("double")).scalar()
    share = F.col("followed") / F.col("visits")
    return (
        pairs.join(visited, "product_name")
        .join(came_next, "next_product")
        .select("product_name", "next_product", "visits", "followed", share.alias("share"), (share / (F.col("next_visits") / all_visits)).alias("lift"))
    )
