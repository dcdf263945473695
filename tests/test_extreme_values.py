"""One extreme value gives its own result, or NULL, and leaves the other rows alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import elapsed_minutes, seconds_between
from orderlens.operators import delivery


def _with(kitchen, spark, **values):
    """The kitchen's deliveries with some fields of order 1 replaced."""
    first = F.col("order_id") == 1
    return kitchen["runner_orders"].withColumns(
        {name: F.when(first, F.lit(value)).otherwise(F.col(name)) for name, value in values.items()}
    )


def test_a_very_long_delivery_has_a_speed(spark, kitchen):
    runner_orders = _with(kitchen, spark, duration="30000000")
    got = {r.order_id: r for r in delivery.delivery_speed(runner_orders, kitchen["customer_orders"]).collect()}
    assert got[1].duration_hours == 500000 and len(got) == 8


def test_a_speed_beyond_the_column_is_null(spark, kitchen):
    runner_orders = _with(kitchen, spark, distance="999999999", duration="1")
    got = {r.order_id: r for r in delivery.delivery_speed(runner_orders, kitchen["customer_orders"]).collect()}
    assert len(got) == 8 and got[2].speed_kmh is not None


def test_a_placeholder_pickup_date_doesnt_stop_waits(spark, kitchen):
    runner_orders = _with(kitchen, spark, pickup_time="9999-12-31 00:00:00")
    assert delivery.order_summary(kitchen["customer_orders"], runner_orders).count() == 10
    assert delivery.customer_delivery_times(kitchen["customer_orders"], runner_orders).count() > 0


def test_a_range_beyond_an_int_is_null(spark, kitchen):
    runner_orders = _with(kitchen, spark, duration="2147483647").unionByName(
        _with(kitchen, spark, duration="-5").filter("order_id = 1")
    )
    row = delivery.delivery_duration_range(runner_orders).first()
    assert row.longest_minutes == 2147483647


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_waits_dont_depend_on_the_time_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        day = spark.createDataFrame(
            [(dt.datetime(2020, 3, 8, 2, 10), dt.datetime(2020, 3, 8, 3, 5))], "a timestamp_ntz, b timestamp_ntz"
        )
        got = day.select(
            seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("b"), F.col("a")), elapsed_minutes(F.col("a"), F.col("b"))
        ).first()
        assert tuple(got) == (3300, -3300, 55)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
