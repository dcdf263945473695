"""Order reports on the delivery-kitchen seed, with their counting laws."""

from __future__ import annotations

from helpers import as_dict, rows

from orderlens.operators import orders as O


def test_unit_and_order_counts(kitchen):
    co = kitchen["customer_orders"]
    assert rows(O.units_ordered(co)) == [(14,)]
    assert rows(O.distinct_orders(co)) == [(10,)]


def test_deliveries_per_courier_counts_resent_rows_once(spark, kitchen):
    ro = kitchen["runner_orders"]
    assert rows(O.deliveries_per_courier(ro)) == [(1, 4), (2, 3), (3, 1)]
    assert rows(O.deliveries_per_courier(ro.union(ro))) == [(1, 4), (2, 3), (3, 1)]


def test_delivered_units_by_product(kitchen):
    k = kitchen
    got = rows(O.delivered_units_by_product(k["customer_orders"], k["runner_orders"], k["pizza_names"]))
    assert got == [("Meatlovers", 9), ("Vegetarian", 3)]


def test_delivered_lines_count_once_per_order(kitchen):
    k = kitchen
    twice = k["runner_orders"].union(k["runner_orders"])
    got = rows(O.delivered_units_by_product(k["customer_orders"], twice, k["pizza_names"]))
    assert got == [("Meatlovers", 9), ("Vegetarian", 3)]
    assert rows(O.largest_delivered_order(k["customer_orders"], twice)) == [(3,)]


def test_customer_product_mix(kitchen):
    got = rows(O.customer_product_mix(kitchen["customer_orders"], kitchen["pizza_names"]))
    assert got == [(101, "Meatlovers", 2), (101, "Vegetarian", 1), (102, "Meatlovers", 2),
                   (102, "Vegetarian", 1), (103, "Meatlovers", 3), (103, "Vegetarian", 1),
                   (104, "Meatlovers", 3), (105, "Vegetarian", 1)]


def test_modifier_counts(kitchen):
    co, ro = kitchen["customer_orders"], kitchen["runner_orders"]
    assert rows(O.modified_units_by_customer(co, ro)) == [
        (101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert rows(O.units_with_both_modifiers(co, ro)) == [(1,)]


def test_both_modifiers_is_null_without_delivered_lines(kitchen):
    ro = kitchen["runner_orders"].where("order_id = 6")
    assert rows(O.units_with_both_modifiers(kitchen["customer_orders"], ro)) == [(None,)]


def test_time_of_day_volume_laws(kitchen):
    co = kitchen["customer_orders"]
    by_hour = as_dict(O.units_by_hour(co), "hour", "units")
    assert by_hour == {11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    by_day = as_dict(O.units_by_weekday(co), "weekday", "units")
    assert by_day == {"WEDNESDAY": 5, "SATURDAY ": 5, "THURSDAY ": 3, "FRIDAY   ": 1}
    grid = O.weekday_hour_volume(co).collect()
    assert sum(r.units for r in grid) == 14
    per_hour = {}
    for r in grid:
        per_hour[r.hour] = per_hour.get(r.hour, 0) + r.units
    assert per_hour == by_hour


def test_daily_order_volume(kitchen):
    got = {r.day.isoformat(): tuple(r)[1:] for r in O.daily_order_volume(
        kitchen["customer_orders"], kitchen["runner_orders"]).collect()}
    assert got["2020-01-08"] == (3, 3, 2, 1)
    assert got["2020-01-10"] == (1, 1, 0, 1)
    assert sum(v[0] for v in got.values()) == 14


def test_customer_delivery_summary(kitchen):
    got = rows(O.customer_delivery_summary(kitchen["customer_orders"], kitchen["runner_orders"]))
    assert [r[:5] for r in got] == [(101, 3, 3, 2, 0), (102, 2, 3, 3, 0), (103, 2, 4, 3, 3),
                                    (104, 2, 3, 3, 2), (105, 1, 1, 1, 1)]
