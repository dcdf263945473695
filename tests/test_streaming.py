"""Incremental jobs end equal to their batch reports, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from helpers import rows

from orderlens.operators import cleaning, orders
from orderlens.operators import delivery as D
from orderlens.operators import purchases as P
from orderlens.operators.loyalty import loyalty_points
from orderlens.sources import SchemaMismatchError
from orderlens.streaming import live


def _arrive(df, folder: str, name: str, part: int) -> None:
    """Write one more file of ``df`` into the arriving-files folder of a raw table."""
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _split(df, parts: int):
    return df.randomSplit([1.0] * parts, seed=7)


def test_incremental_cleaning_resumes_without_loss_or_repeats(spark, kitchen):
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="state-")
    lines = kitchen["customer_orders"]
    first, second = _split(lines.union(lines), 2)
    _arrive(first, source, "customer_orders", 0)
    live.incremental_clean_order_lines(spark, source, root=state)
    _arrive(second, source, "customer_orders", 1)
    live.incremental_clean_order_lines(spark, source, root=state)
    result = live.incremental_clean_order_lines(spark, source, root=state)
    assert rows(result) == rows(cleaning.clean_order_lines(lines.union(lines)))


def test_incremental_deliveries_and_quarantine(spark, kitchen):
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="state-")
    bad = spark.createDataFrame([(11, 1, "2020-01-01 00:00:00", "km", "approx 20", "")],
                                kitchen["runner_orders"].schema)
    everything = kitchen["runner_orders"].union(bad)
    for i, part in enumerate(_split(everything, 3)):
        _arrive(part, source, "runner_orders", i)
        result = live.incremental_clean_deliveries(spark, source, root=state)
    assert rows(result) == rows(cleaning.clean_deliveries(everything))
    assert rows(live.quarantine_table(spark, source, root=state)) == rows(cleaning.delivery_quarantine(everything))


def test_live_counts_equal_batch_reports(spark, kitchen, shop):
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="state-")
    lines, deliveries = kitchen["customer_orders"], kitchen["runner_orders"]
    # Re-sent delivery copies arrive in a later file and must not count again.
    deliveries_all = deliveries.union(deliveries.where("order_id IN (1, 6)"))
    shop["menu"].write.parquet(os.path.join(source, "menu.parquet"))
    for i, (l_part, d_part, p_part) in enumerate(zip(_split(lines, 2), _split(deliveries_all, 2),
                                                     _split(shop["purchases"], 2))):
        _arrive(l_part, source, "customer_orders", i)
        _arrive(d_part, source, "runner_orders", i)
        _arrive(p_part, source, "purchases", i)
        by_hour = live.streaming_units_by_hour(spark, source, root=state)
        windows = live.streaming_hourly_order_windows(spark, source, root=state)
        per_courier = live.streaming_deliveries_per_courier(spark, source, root=state)
        success = live.streaming_courier_success_rate(spark, source, root=state)
        spend = live.streaming_customer_spend(spark, source, root=state)
        points = live.streaming_loyalty_points(spark, source, root=state)
    assert rows(by_hour) == rows(orders.units_by_hour(lines))
    assert rows(per_courier) == rows(orders.deliveries_per_courier(deliveries_all))
    assert rows(success) == rows(D.courier_success_rate(deliveries_all))
    assert rows(spend) == rows(P.customer_spend(shop["purchases"], shop["menu"]))
    assert rows(points) == rows(loyalty_points(shop["purchases"], shop["menu"]))
    assert sum(r.units for r in windows.collect()) == 14
    assert rows(windows.where("window_start = '2020-01-04 13:00:00'"), "units", "orders") == [(3, 1)]


def test_streams_are_empty_before_the_first_file(spark):
    source, state = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="state-")
    for job in (live.streaming_pickup_waits, live.streaming_overdue_pickups, live.streaming_units_by_hour, live.streaming_hourly_order_windows, live.incremental_clean_order_lines):
        assert job(spark, source, root=state).collect() == []


def test_a_file_that_lacks_a_column_stops_the_stream(spark, kitchen):
    source, state = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="state-")
    lines = kitchen["customer_orders"]
    _arrive(lines, source, "customer_orders", 0)
    before = rows(live.incremental_clean_order_lines(spark, source, root=state))
    _arrive(lines.drop("order_time"), source, "customer_orders", 1)
    for job in (live.incremental_clean_order_lines, live.streaming_units_by_hour):
        with pytest.raises(SchemaMismatchError, match="missing column order_time"):
            job(spark, source, root=state)
    table = os.path.join(live._job_dir(spark, "clean_order_lines", source, state), "table")
    assert rows(spark.read.parquet(table)) == before


def test_waits_and_alerts_follow_both_streams(spark, kitchen):
    source, state = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="state-")
    lines, deliveries = kitchen["customer_orders"], kitchen["runner_orders"]
    # Deliveries first, then orders: three orders have no courier's pickup yet.
    _arrive(deliveries.where("order_id in (1, 2, 3, 5)"), source, "runner_orders", 0)
    _arrive(lines.where("order_id <= 7"), source, "customer_orders", 0)
    early = live.streaming_overdue_pickups(spark, source, root=state)
    assert rows(early, "order_id") == [(4,)]
    waits = live.streaming_pickup_waits(spark, source, root=state)
    assert rows(waits.where("orders > picked_up"), "orders", "picked_up") == [(1, 0), (3, 1)]
    # Order 4 turns out picked up in time, so its alert goes; order 8 is never picked up.
    _arrive(deliveries.where("order_id in (4, 6, 7, 9, 10)"), source, "runner_orders", 1)
    _arrive(lines.where("order_id > 7"), source, "customer_orders", 1)
    for _ in range(2):
        assert rows(live.streaming_overdue_pickups(spark, source, root=state), "order_id") == [(8,)]
        waits = live.streaming_pickup_waits(spark, source, root=state)
        assert (waits.agg({"orders": "sum"}).first()[0], waits.agg({"picked_up": "sum"}).first()[0]) == (10, 7)
    hour = waits.where("window_start = '2020-01-08 21:00:00'").first()
    assert (hour.orders, hour.picked_up) == (3, 2) and abs(hour.avg_wait_minutes - (628 + 616) / 120) < 1e-9
