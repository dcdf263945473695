"""Courier and delivery reports: seed answers, wait fields, rounding and trends."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from helpers import as_dict, rows, ts

from orderlens.operators import delivery as D


def test_weekly_signups(spark, kitchen):
    assert rows(D.weekly_signups(kitchen["runners"])) == [(1, 2), (2, 1), (3, 1)]
    end = spark.createDataFrame([(9, ts("2021-12-31 00:00:00").date())], "runner_id bigint, registration_date date")
    assert rows(D.weekly_signups(end)) == [(53, 1)]


def test_pickup_waits(kitchen):
    co, ro = kitchen["customer_orders"], kitchen["runner_orders"]
    assert rows(D.avg_pickup_minutes(co, ro)) == [(1, 15), (2, 23), (3, 10)]
    assert rows(D.avg_pickup_minutes_by_order(co, ro)) == [(1, 14), (2, 20), (3, 10)]


def test_minute_field_against_elapsed(spark):
    # Made-up order: a 75 min 30 s wait and a pickup 5 min 30 s before the order.
    lines = spark.createDataFrame(
        [(1, 1, 1, "", "", ts("2020-01-01 10:00:00")), (2, 1, 1, "", "", ts("2020-01-01 10:00:00"))],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
        "order_time timestamp_ntz")
    deliveries = spark.createDataFrame(
        [(1, 7, "2020-01-01 11:15:30", "5", "5", ""), (2, 8, "2020-01-01 09:54:30", "5", "5", "")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
        "cancellation string")
    assert rows(D.avg_pickup_minutes(lines, deliveries)) == [(7, 15), (8, -5)]
    assert rows(D.avg_pickup_elapsed_minutes(lines, deliveries)) == [(7, 75), (8, -5)]


def test_prep_time_by_order_size(kitchen):
    got = rows(D.prep_time_by_order_size(kitchen["customer_orders"], kitchen["runner_orders"]))
    assert (4, 3, 29, 10) in got and (3, 2, 21, 11) in got and (10, 2, 15, 8) in got
    assert len(got) == 8


def test_distances(kitchen):
    co, ro = kitchen["customer_orders"], kitchen["runner_orders"]
    by_line = as_dict(D.avg_distance_by_customer(co, ro), "customer_id", "avg_distance_km")
    assert by_line == {101: Decimal("20.00"), 102: Decimal("16.73"), 103: Decimal("23.40"),
                       104: Decimal("10.00"), 105: Decimal("25.00")}
    by_order = as_dict(D.avg_distance_by_customer_per_order(co, ro), "customer_id", "avg_distance_km")
    assert by_order[102] == Decimal("18.40")


def test_duration_range_and_success(kitchen):
    assert rows(D.delivery_duration_range(kitchen["runner_orders"])) == [(40, 10, 30)]
    assert rows(D.courier_success_rate(kitchen["runner_orders"])) == [(1, 100), (2, 75), (3, 50)]


def test_speed_rounds_hours_first_and_survives_zero_duration(spark, kitchen):
    speeds = as_dict(D.delivery_speed(kitchen["runner_orders"], kitchen["customer_orders"]), "order_id", "speed_kmh")
    assert speeds[1] == Decimal("37.74") and speeds[8] == Decimal("93.60")
    zero = spark.createDataFrame([(1, 1, "2020-01-01 18:15:34", "20km", "0", "")],
                                 "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                                 "duration string, cancellation string")
    got = rows(D.delivery_speed(zero, kitchen["customer_orders"]), "duration_hours", "speed_kmh")
    assert got == [(Decimal("0.00"), None)]


def test_success_rate_rounds_half_away_from_zero(spark):
    rows_in = [(1, 1, None, None, None, "")] + [(i, 1, None, None, None, "x") for i in range(2, 4)]
    rows_in += [(10, 2, None, None, None, ""), (11, 2, None, None, None, ""), (12, 2, None, None, None, "x")]
    df = spark.createDataFrame(rows_in, "order_id bigint, runner_id bigint, pickup_time string, "
                                        "distance string, duration string, cancellation string")
    assert rows(D.courier_success_rate(df)) == [(1, 33), (2, 67)]


def test_courier_scorecard(kitchen):
    got = rows(D.courier_scorecard(kitchen["runners"], kitchen["runner_orders"]))
    assert got[0] == (1, ts("2021-01-01 00:00:00").date(), 4, 4, 100, Decimal("15.85"), Decimal("22.25"))
    assert got[3][2:] == (0, 0, None, None, None)


def _brute_force_slopes(speed_rows):
    by_runner = {}
    for r in sorted(speed_rows, key=lambda r: (r.runner_id, r.order_time is None, r.order_time, r.order_id,
                                               r.speed_kmh)):
        by_runner.setdefault(r.runner_id, []).append(float(r.speed_kmh))
    out = {}
    for runner, ys in by_runner.items():
        x = np.arange(1, len(ys) + 1, dtype=float)
        out[runner] = (len(ys), float(np.polyfit(x, ys, 1)[0]) if len(ys) > 1 else None, float(np.mean(ys)))
    return out


def test_speed_trend_matches_brute_force(data_dir, spark):
    from orderlens.sources import read_raw

    base = f"{data_dir}/sf0.01"
    ro, co = read_raw(spark, base, "runner_orders"), read_raw(spark, base, "customer_orders")
    speeds = D.delivery_speed(ro, co).where("speed_kmh IS NOT NULL AND runner_id IS NOT NULL").collect()
    expected = _brute_force_slopes(speeds)
    got = {r.runner_id: r for r in D.courier_speed_trend(ro, co).collect()}
    assert set(got) == set(expected)
    for runner, (n, slope, mean) in expected.items():
        assert got[runner].deliveries == n
        assert abs(got[runner].mean_speed_kmh - mean) < 1e-9
        if slope is None:
            assert got[runner].slope_kmh_per_delivery is None
        else:
            assert abs(got[runner].slope_kmh_per_delivery - slope) < 1e-6 * max(1.0, abs(slope))


def test_prep_time_statistics_match_numpy(kitchen):
    co, ro = kitchen["customer_orders"], kitchen["runner_orders"]
    sizes = D.prep_time_by_order_size(co, ro).collect()
    u = np.array([r.units for r in sizes], dtype=float)
    w = np.array([r.wait_minutes for r in sizes], dtype=float)
    corr = D.prep_time_correlation(co, ro).collect()[0]
    assert corr.orders == len(sizes)
    assert abs(corr.correlation - float(np.corrcoef(u, w)[0, 1])) < 1e-9
    model = D.prep_time_model(co, ro).collect()[0]
    assert model.rows == 8 and model.slope is not None


def test_customer_delivery_times(kitchen):
    # Order 1: 10 min 32 s to pickup plus 32 min travel = 2552 s; order 2: 2222 s.
    got = rows(D.customer_delivery_times(kitchen["customer_orders"], kitchen["runner_orders"]))
    assert got == [(101, 2, Decimal("39.78"), 42), (102, 2, Decimal("38.36"), 41), (103, 1, Decimal("69.28"), 69),
                   (104, 2, Decimal("25.49"), 25), (105, 1, Decimal("35.27"), 35)]
