"""Segments, demand breaks, line ids and delivery time sketches, checked against their definitions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
from helpers import d, rows, ts
from pyspark.sql import functions as F

from orderlens.operators import cleaning, delivery, demand, numbering, orders, segments
from orderlens.sources import read_raw


def _scaled(found) -> np.ndarray:
    logs = np.log1p(np.array([[r.recency_days, r.visit_days, r.spend] for r in found], float))
    spread = logs.std(axis=0)
    return (logs - logs.mean(axis=0)) / np.where(spread > 0, spread, 1)


def _division_cost(points: np.ndarray, group: np.ndarray) -> float:
    return sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def test_segments_are_near_their_means_and_hard_to_better(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    purchases, menu = read_raw(spark, base, "purchases"), read_raw(spark, base, "menu")
    found = segments.customer_segments(purchases, menu).orderBy("customer_id").collect()
    points, group = _scaled(found), np.array([r.segment for r in found])
    means = np.array([points[group == g].mean(axis=0) for g in range(1, 6)])
    away = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (away[np.arange(len(group)), group - 1] <= away.min(axis=1) + 1e-9).mean() >= 0.99
    spend = [np.mean([r.spend for r in found if r.segment == g]) for g in range(1, 6)]
    assert spend == sorted(spend, reverse=True)
    # No division that a plain k-means finds from many random starts is much better.
    draw, least = np.random.default_rng(9), np.inf
    for _ in range(40):
        centres = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == g].mean(axis=0) if (near == g).any() else centres[g] for g in range(5)])
        least = min(least, _division_cost(points, near))
    assert 0.95 * _division_cost(points, group) <= least
    again = segments.customer_segments(purchases.orderBy(F.rand(3)), menu).orderBy("customer_id").collect()
    assert np.mean([a.segment == b.segment for a, b in zip(found, again, strict=True)]) >= 0.99


def test_few_different_customers_are_a_segment_each(spark):
    menu = spark.createDataFrame([(1, "a", 10), (2, "b", None)], "product_id bigint, product_name string, price int")
    bought = [("x", d("2021-01-01"), 1), ("y", d("2021-01-01"), 1), ("z", d("2021-01-09"), 2), ("z", None, 1), ("w", None, 1)]
    purchases = spark.createDataFrame(bought, "customer_id string, order_date date, product_id bigint")
    got = {r.customer_id: tuple(r)[1:] for r in segments.customer_segments(purchases, menu).collect()}
    assert got["x"] == got["y"] == (8, 1, 10, got["x"][-1]) and got["z"][:3] == (0, 1, 10)
    assert {got["x"][-1], got["z"][-1]} == {1, 2} and "w" not in got


def _units(spark, series: dict[int, np.ndarray]):
    """Order lines of products that sell as many units a day as `series` says."""
    days = [(p, int(n), dt.datetime(2021, 1, 1) + dt.timedelta(days=at)) for p, units in series.items() for at, n in enumerate(units) if n]
    counted = spark.createDataFrame(days, "pizza_id bigint, n int, order_time timestamp_ntz")
    return counted.select("pizza_id", "order_time", F.explode(F.sequence(F.lit(1), "n")))


def test_planted_breaks_are_found_and_steady_demand_has_none(spark):
    draw = np.random.default_rng(5)
    steady = {p: draw.poisson(draw.uniform(0.5, 30), 270) for p in range(60)}
    moved = {100 + p: np.concatenate([draw.poisson(m, 90) for m in (20, 20 * f, 20)]) for p, f in enumerate([2, 0.5] * 10)}
    names = spark.createDataFrame([(p, f"p{p}") for p in (*steady, *moved)], "pizza_id bigint, pizza_name string")
    found = defaultdict(list)
    for row in demand.product_demand_breaks(_units(spark, steady | moved), names).orderBy("break_day").collect():
        found[int(row.pizza_name[1:])].append(row)
    assert sum(p in found for p in steady) <= 3
    for product, units in moved.items():
        days = [(r.break_day - dt.date(2021, 1, 1)).days for r in found[product]]
        assert len(days) == 2 and abs(days[0] - 90) <= 7 and abs(days[1] - 180) <= 7
        assert np.isclose(found[product][0].units_before, units[: days[0]].mean())
        assert np.isclose(found[product][0].units_after, units[days[0] : days[1]].mean())


def test_line_ids_do_not_depend_on_the_order_of_rows(spark, data_dir):
    lines = read_raw(spark, os.path.join(data_dir, "sf0.001"), "customer_orders")
    first = {r.line_id: tuple(r)[1:] for r in numbering.order_line_ids(lines).collect()}
    assert sorted(first) == list(range(1, lines.count() + 1))
    assert sorted(map(str, first.values())) == sorted(str(tuple(r)) for r in cleaning.clean_order_lines(lines).collect())
    earlier = numbering.order_line_ids(lines.orderBy(F.rand(1)).where("order_id < 900"))
    assert all(first[r.line_id] == tuple(r)[1:] for r in earlier.collect())


def test_percentiles_keep_their_rank_error(spark):
    # One courier with far more deliveries than a sketch holds exactly.
    draw = np.random.default_rng(3)
    minutes = np.concatenate([draw.integers(5, 60, 30_000), draw.integers(200, 100_000, 10_000)])
    made = [(int(i), 1, f"2021-01-0{1 + i % 7} {i % 24:02d}:00:00", "1km", f"{m} mins", None) for i, m in enumerate(minutes)]
    schema = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"
    raw = spark.createDataFrame([*made, made[0], (-1, None, "2020-12-31 23:30:00", "1km", "7", "null")], schema)
    got = delivery.delivery_time_percentiles(delivery.hourly_delivery_times(raw)).collect()
    assert sum(r.deliveries for r in got if r.period == "week") == len(minutes) + 1
    week = next(r for r in got if r.period == "week" and r.runner_id == 1)
    assert week.period_start == ts("2021-01-01") and week.deliveries == len(minutes)
    for share, stated in ((0.5, week.median_minutes), (0.9, week.p90_minutes)):
        assert (minutes <= stated).mean() >= share - 0.01 and (minutes >= stated).mean() >= 0.99 - share
    alone = {(r.period, r.period_start, r.median_minutes) for r in got if r.runner_id is None}
    assert alone == {("hour", ts("2020-12-31 23:00"), 7.0), ("day", ts("2020-12-31"), 7.0), ("week", ts("2020-12-30"), 7.0)}


def test_sprees_end_after_a_pause(spark):
    times = ["2021-01-01 00:00", "2021-01-07 23:59", "2021-01-14 23:59", "2021-01-15 00:00"]
    made = [(n // 2, 1, ts(t)) for n, t in enumerate(times)] + [(9, None, ts(times[0])), (9, 1, None)]
    lines = spark.createDataFrame(made, "order_id bigint, customer_id bigint, order_time timestamp_ntz")
    assert rows(orders.customer_order_sprees(lines)) == [
        (1, ts(times[0]), ts(times[1]), 1, 2), (1, ts(times[2]), ts(times[3]), 1, 2), (None, ts(times[0]), ts(times[0]), 1, 1),
    ]
    assert len(rows(orders.customer_order_sprees(lines, dt.timedelta(minutes=2)))) == 4
