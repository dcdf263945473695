"""Demand for products: what is ordered together, what to expect next, and when it changed.

Products are told apart by their exact name, so ids that share a name count as
one product. Order lines meet the product catalog first and are counted right
after, which leaves one row per order, or per product and day, to work on.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28
LEVEL_DAYS = 56
"""Days before the forecast that set a product's level: eight whole weeks."""
PROFILE_DAYS = 364
"""Days before the forecast that set the weekdays' shares: 52 whole weeks."""

SHORTEST_LEVEL = 7
"""A level of demand lasts a whole week at least, so weekends alone are no change."""
BREAK_PENALTY = 3.0
"""How much better a break must fit, times the logarithm of the series' length.

Of steady series, fewer than one in fifty then show a break.
"""


def products_ordered_together(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance.

    Orders with the same set of products are counted first and paired up once.
    A set holds each product once, so no order is larger than the catalog.
    `lift` is above 1 for products that meet more often than independent ones would.
    Columns: product_a string, product_b string (after product_a in binary order),
    orders_together bigint, lift double.
    """
    named = lines.join(names, "pizza_id").select("order_id", "pizza_name")
    per_order = named.groupBy("order_id").agg(F.array_sort(F.collect_set("pizza_name")).alias("products"))
    baskets = per_order.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    single = baskets.select(F.explode("products").alias("product"), "orders")
    totals = single.groupBy("product").agg(F.sum("orders").alias("orders"))
    pairs = (
        baskets.select("products", "orders", F.posexplode("products").alias("at", "product_a"))
        .select("orders", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("orders_together"))
    )
    all_orders = baskets.agg(F.sum("orders").cast("double")).scalar()
    return (
        pairs.join(totals.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(totals.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together",
            (F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def daily_demand_forecast(lines: DataFrame, names: DataFrame, first_day: dt.date = dt.date(2022, 12, 4)) -> DataFrame:
    """Expected and actual units of each product for four weeks from `first_day`.

    The forecast is a product's mean units per day over the last eight weeks times
    the weekday's usual share, which all products of the last 52 weeks set
    together, as a single product sells too few units a day to show one. Only
    lines dated before `first_day` are used for it.
    Columns: pizza_name string, day date, units bigint, forecast_units double.
    """
    start = F.lit(first_day)
    named = lines.join(names, "pizza_id").select("pizza_name", F.to_date("order_time").alias("day"))
    daily = (
        named.where((F.col("day") >= F.date_sub(start, PROFILE_DAYS)) & (F.col("day") < F.date_add(start, FORECAST_DAYS)))
        .groupBy("pizza_name", "day")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    past = daily.where(F.col("day") < start)
    known_days = F.least(F.datediff(start, past.agg(F.min("day")).scalar()), F.lit(LEVEL_DAYS))
    levels = (
        past.where(F.col("day") >= F.date_sub(start, LEVEL_DAYS))
        .groupBy("pizza_name")
        .agg(F.sum("units").alias("recent_units"))
    )
    weekdays = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("weekday_units"))
    # One more unit on each weekday keeps a short history from ruling a weekday out.
    usual = past.agg(F.sum("units") / 7 + 1).scalar()
    days = F.explode(F.sequence(start, F.date_add(start, FORECAST_DAYS - 1)))
    grid = names.select("pizza_name").distinct().select("pizza_name", days.alias("day"))
    expected = F.col("recent_units") / known_days * (F.coalesce("weekday_units", F.lit(0)) + 1) / usual
    return (
        grid.withColumn("weekday", F.weekday("day"))
        .join(daily, ["pizza_name", "day"], "left")
        .join(levels, "pizza_name", "left")
        .join(weekdays, "weekday", "left")
        .select(
            "pizza_name", "day",
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(expected, F.lit(0.0)).cast("double").alias("forecast_units"),
        )
    )


def product_demand_breaks(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Days on which a product's demand moved to a new level, and its daily units around them.

    Spark counts the units of each product and day. Every product's series, which has one
    number per calendar day, is then divided into levels at once: of all divisions the one
    under which the counts are most likely, less a penalty for each break.
    Columns: pizza_name string, break_day date, units_before double, units_after double.
    """
    days = lines.agg(F.to_date(F.min("order_time")).alias("first"), F.to_date(F.max("order_time")).alias("last")).first()
    shape = "pizza_name string, break_day date, units_before double, units_after double"
    if days["first"] is None:
        return lines.sparkSession.createDataFrame([], shape)
    first, length = days["first"], (days["last"] - days["first"]).days + 1

    def breaks(counted: pa.Table) -> pa.Table:
        units = np.zeros(length)
        units[counted["day"].to_numpy()] = counted["units"].to_numpy()
        edges = [0, *level_breaks(units), length]
        means = [units[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pa.table(
            {
                "pizza_name": pa.array([counted["pizza_name"][0].as_py()] * (len(edges) - 2), pa.string()),
                "break_day": pa.array([first + dt.timedelta(days=int(at)) for at in edges[1:-1]], pa.date32()),
                "units_before": pa.array(means[:-1], pa.float64()),
                "units_after": pa.array(means[1:], pa.float64()),
            }
        )

    day = F.datediff(F.to_date("order_time"), F.lit(first)).alias("day")
    daily = (
        lines.where(F.col("order_time").isNotNull())
        .join(names, "pizza_id")
        .groupBy("pizza_name", day)
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return daily.groupBy("pizza_name").applyInArrow(breaks, shape)


def level_breaks(units: np.ndarray) -> list[int]:
    """Where the levels of a series of daily counts begin, the first one aside.

    For every day the best division of the series up to it is found from those of
    earlier days, so the result is the best of all divisions.
    """
    days, total = len(units), np.concatenate([[0.0], np.cumsum(units)])
    penalty = BREAK_PENALTY * np.log(max(days, 2))
    cost, begins = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    cost[0] = 0.0
    for end in range(SHORTEST_LEVEL, days + 1):
        start = np.arange(end - SHORTEST_LEVEL + 1)
        sold = total[end] - total[start]
        unlikely = -2 * sold * np.log(np.maximum(sold, 1e-9) / (end - start))
        options = cost[start] + unlikely + penalty * (start > 0)
        begins[end] = options.argmin()
        cost[end] = options[begins[end]]
    breaks, end = [], begins[days]
    while end:
        breaks.append(int(end))
        end = begins[end]
    return breaks[::-1]
