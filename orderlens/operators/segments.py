"""Customer segments by recency, frequency and spend."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.shared import keep

SEGMENTS = 5
MEASURES = ["recency_days", "visit_days", "spend"]

STARTING_POINTS = 20_000
"""Sets of measures that the first centres are chosen from. All customers then move them."""
STARTS = 20
MAX_ROUNDS = 100
STILL = 1e-4
"""Centres that move less than this (in standard deviations) have settled."""


def customer_measures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Days since the last visit, distinct visit days and money spent, per customer.

    Purchases are summed up by day first, so a customer with very many of them doesn't
    crowd one task. Products without a price add nothing.
    Columns: customer_id string, recency_days int, visit_days bigint, spend bigint.
    """
    last_day = purchases.agg(F.max("order_date")).scalar()
    # All of a customer's units count for its spend, undated ones too.
    daily = (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("spend"))
    )
    return (
        daily.groupBy("customer_id")
        .agg(F.max("order_date").alias("last"), F.count("order_date").alias("visit_days"), F.sum("spend").alias("spend"))
        .where(F.col("last").isNotNull())
        .select("customer_id", F.datediff(last_day, "last").alias("recency_days"), "visit_days", "spend")
    )


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Divide customers into five groups by how recently, how often and for how much they buy.

    Groups are numbered by falling mean spend. They minimise the squared distances to
    their means (k-means) over the logarithms of the three measures, each scaled to
    variance 1. The first centres are the best of several attempts on a bounded sample,
    drawn by a hash of the measures, so the order of rows doesn't matter. Spark then
    moves the centres over all customers until they settle. Customers with the same
    measures are one weighted point. With fewer than five such points, each is a group.
    Columns: customer_id string, recency_days int, visit_days bigint, spend bigint, segment int.
    """
    customers = keep(customer_measures(purchases, menu), "customer-measures")
    points = keep(customers.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("customers")), "measure-points")
    logs = {m: F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) for m in MEASURES}
    moments = customers.agg(*[f(c).alias(f"{name}_{m}") for m, c in logs.items() for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    scaled = [
        ((logs[m] - moments[f"mean_{m}"]) / moments[f"spread_{m}"] if moments[f"spread_{m}"] else F.lit(0.0)).alias(f"at_{m}")
        for m in MEASURES
    ]
    points = points.select(*MEASURES, "customers", *scaled)
    places = [f"at_{m}" for m in MEASURES]
    sample = points.orderBy(F.xxhash64(*MEASURES), *MEASURES).limit(STARTING_POINTS).select(*places, "customers").toPandas().to_numpy()
    if not len(sample):
        return customers.withColumn("segment", F.lit(None).cast("int"))
    centres = _starting_centres(sample[:, :-1], sample[:, -1])
    for _ in range(MAX_ROUNDS if len(centres) == SEGMENTS else 0):
        means = [F.sum(F.col(p) * F.col("customers")) / F.sum("customers") for p in places]
        moved = centres.copy()
        for row in points.groupBy(_nearest(centres, places).alias("group")).agg(*means).collect():
            moved[row[0]] = row[1:]
        settled = np.abs(moved - centres).max() < STILL
        centres = moved
        if settled:
            break
    grouped = points.withColumn("group", _nearest(centres, places))
    spend = grouped.groupBy("group").agg((F.sum(F.col("spend") * F.col("customers")) / F.sum("customers")).alias("spend")).collect()
    order = [row["group"] for row in sorted(spend, key=lambda row: (-row["spend"], row["group"]))]
    segment = F.array_position(F.array(*[F.lit(group) for group in order]), F.col("group")).cast("int")
    found = customers.select("customer_id", *MEASURES, *scaled).withColumn("group", _nearest(centres, places))
    return found.select("customer_id", *MEASURES, segment.alias("segment"))


def _nearest(centres: np.ndarray, places: list[str]) -> Column:
    """Number of the nearest centre; of equally near ones the first."""
    away = lambda centre: sum((F.col(p) - F.lit(float(x))) * (F.col(p) - F.lit(float(x))) for p, x in zip(places, centre, strict=True))
    return F.array_min(F.array(*[F.struct(away(c).alias("away"), F.lit(k).alias("group")) for k, c in enumerate(centres)]))["group"]


def _starting_centres(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The best centres of several attempts, each of which begins with far-apart points."""
    different = np.unique(points, axis=0)
    if len(different) <= SEGMENTS:
        return different
    draw, best, least = np.random.default_rng(0), different[:SEGMENTS], np.inf
    for _ in range(STARTS):
        centres = points[draw.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < SEGMENTS:
            chance = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[draw.choice(len(points), p=chance / chance.sum())]])
        for _ in range(MAX_ROUNDS):
            away = ((points[:, None] - centres) ** 2).sum(axis=2)
            group = away.argmin(axis=1)
            size = np.bincount(group, weights, SEGMENTS)
            sums = np.stack([np.bincount(group, weights * column, SEGMENTS) for column in points.T], axis=1)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-9)[:, None], centres)
            if np.abs(moved - centres).max() < STILL:
                break
            centres = moved
        cost = (weights * away.min(axis=1)).sum()
        if cost < least:
            best, least = centres, cost
    return best
