"""Cleaning keeps every row and only rewrites values; validation names each problem."""

from __future__ import annotations

from decimal import Decimal

from helpers import rows, ts

from orderlens.operators import cleaning as C

LINE_SCHEMA = ("order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
               "order_time timestamp_ntz")
DELIVERY_SCHEMA = ("order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
                   "cancellation string")


def test_clean_order_lines_sentinels_are_exact(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, None, "null", None), (1, 1, 1, None, "null", None), (2, 1, None, "NULL", " null", None),
         (3, 1, 2, "2, 6", "1,1", ts("2020-01-01 00:00:00"))], LINE_SCHEMA)
    got = rows(C.clean_order_lines(lines), "order_id", "exclusions", "extras")
    assert got == [(1, "", ""), (1, "", ""), (2, "NULL", " null"), (3, "2, 6", "1,1")]


def test_clean_deliveries_parses_every_spelling(spark):
    # Made-up delivery rows, including deliberately malformed measures.
    raw = spark.createDataFrame([
        (1, 1, "2020-01-01 18:15:34", "23.4 km", "15 minute", None),
        (2, 1, "null", "null", "null", "null"),
        (3, 1, None, "20", "25mins", ""),
        (4, 1, "2020-01-01 18:15:34", "13.4km", "20 minutes", "Customer Cancellation"),
        (5, 1, "2020-01-01 18:15:34", "12,5km", "1h 5m", ""),
        (6, 1, "soon", "km", "", ""),
    ], DELIVERY_SCHEMA)
    typed = {r.order_id: r for r in C.clean_deliveries(raw).collect()}
    assert typed[1].distance == Decimal("23.400") and typed[1].duration == 15 and typed[1].cancellation == ""
    assert typed[2].pickup_time is None and typed[2].distance is None and typed[2].cancellation == ""
    assert typed[3].distance == Decimal("20.000") and typed[3].duration == 25
    assert typed[4].distance == Decimal("13.400") and typed[4].duration == 20
    assert typed[4].cancellation == "Customer Cancellation"
    assert typed[5].distance is None and typed[5].duration is None
    assert len(typed) == 6
    quarantine = rows(C.delivery_quarantine(raw), "order_id", "failed_column")
    assert quarantine == [(5, "distance"), (5, "duration"), (6, "distance"), (6, "duration"), (6, "pickup_time")]


def test_validate_order_lines(spark, kitchen):
    # Made-up order lines with deliberately broken ids and lists.
    lines = spark.createDataFrame([
        (1, 1, None, "", "", ts("2020-01-01 00:00:00")),
        (2, 1, 77, "", "", None),
        (3, 1, 1, "1;2", "", ts("2020-01-01 00:00:00")),
        (4, 1, 1, "", "1, 95", ts("2020-01-01 00:00:00")),
        (5, 1, 1, "null", "2, 6", ts("2020-01-01 00:00:00")),
        (6, 1, 1, "", "2, 99999999999999999999", ts("2020-01-01 00:00:00")),
    ], LINE_SCHEMA)
    got = rows(C.validate_order_lines(lines, kitchen["pizza_names"], kitchen["pizza_toppings"]), "order_id", "reason")
    assert got == [(1, "null_pizza_id"), (2, "null_order_time"), (2, "unknown_pizza_id"),
                   (3, "bad_list"), (4, "unknown_component"), (6, "unknown_component")]


def test_validate_deliveries(spark, kitchen):
    # Made-up delivery rows with repeats, unknown keys and conflicting status.
    raw = spark.createDataFrame([
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, None, "2020-01-01 18:00:00", "20km", "0", ""),
        (3, 9, "null", "null", "null", ""),
        (99, 1, "2020-01-01 18:15:34", "n/a", "10", "Restaurant Cancellation"),
    ], DELIVERY_SCHEMA)
    got = rows(C.validate_deliveries(raw, kitchen["runners"], kitchen["customer_orders"]), "order_id", "reason")
    assert got == [(1, "repeated_order"), (1, "repeated_order"),
                   (2, "null_runner_id"), (2, "pickup_before_order"), (2, "zero_duration"),
                   (3, "status_conflict"), (3, "unknown_runner"),
                   (99, "bad_measure"), (99, "status_conflict"), (99, "unknown_order")]
