"""Forecasts learn only from the past and beat repeating last week."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from orderlens.operators.demand import FORECAST_DAYS, daily_demand_forecast
from orderlens.sources import read_raw

FIRST_DAY = dt.date(2022, 12, 4)


def test_forecast_ignores_later_lines_and_beats_last_week(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines, names = read_raw(spark, folder, "customer_orders"), read_raw(spark, folder, "pizza_names")
    rows = daily_demand_forecast(lines, names, FIRST_DAY).collect()
    earlier = lines.where(F.col("order_time") < F.lit(FIRST_DAY))
    learned = {(r.pizza_name, r.day): r.forecast_units for r in daily_demand_forecast(earlier, names, FIRST_DAY).collect()}
    assert len(rows) == len(learned) == FORECAST_DAYS * names.select("pizza_name").distinct().count()
    assert all(math.isclose(r.forecast_units, learned[r.pizza_name, r.day]) and r.forecast_units >= 0 for r in rows)

    counted = lines.join(names, "pizza_id").groupBy("pizza_name", F.to_date("order_time").alias("day")).count()
    units = {(r.pizza_name, r.day): r["count"] for r in counted.collect()}
    assert all(r.units == units.get((r.pizza_name, r.day), 0) for r in rows)
    week_before = [FIRST_DAY - dt.timedelta(7 - (r.day - FIRST_DAY).days % 7) for r in rows]
    repeated = sum((units.get((r.pizza_name, d), 0) - r.units) ** 2 for r, d in zip(rows, week_before, strict=True))
    assert sum((r.forecast_units - r.units) ** 2 for r in rows) <= 0.9 * repeated


def test_forecast_without_history_is_zero(kitchen):
    rows = daily_demand_forecast(kitchen["customer_orders"], kitchen["pizza_names"], dt.date(2020, 1, 1)).collect()
    assert {r.forecast_units for r in rows} == {0.0}
    assert sum(r.units for r in rows) == kitchen["customer_orders"].count()
