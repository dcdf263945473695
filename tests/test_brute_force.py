"""Reports without an SQL statement, checked against plain-Python versions on a sample."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from orderlens.operators import cleaning, recipes, upsert
from orderlens.sources import read_raw


def _table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _positional(text):
    text = "" if text is None or text == "null" else text
    if text == "":
        return []
    out = []
    for piece in text.split(","):
        piece = piece.strip()
        out.append(int(piece) if piece.lstrip("-").isdigit() else None)
    return out


def test_line_components_positional_matches_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    names = {r["pizza_id"]: r["pizza_name"] for r in _table(base, "pizza_names")}
    recipe = {r["pizza_id"]: _positional(r["toppings"]) for r in _table(base, "pizza_recipes")}
    toppings = {r["topping_id"]: r["topping_name"] for r in _table(base, "pizza_toppings")}
    lines = [r for r in _table(base, "customer_orders") if r["pizza_id"] in names and r["pizza_id"] in recipe]
    recipe_names = {toppings[t] for line in lines for t in recipe[line["pizza_id"]] if t in toppings}
    expected = []
    for line in lines:
        extras = _positional(line["extras"])
        items = []
        for i, item in enumerate(recipe[line["pizza_id"]]):
            if item not in toppings:
                continue
            extra = toppings.get(extras[i]) if i < len(extras) else None
            items.append(("2x " if extra in recipe_names else "") + toppings[item])
        if items:
            expected.append((line["order_id"], names[line["pizza_id"]] + ": " + ", ".join(sorted(items))))
    got = recipes.line_components_positional(
        read_raw(spark, base, "customer_orders"), read_raw(spark, base, "pizza_names"),
        read_raw(spark, base, "pizza_recipes"), read_raw(spark, base, "pizza_toppings"),
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_upsert_keeps_the_last_change_of_each_order(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first = read_raw(spark, base, "runner_orders").withColumn("change_id", F.lit(0).cast("bigint"))
    raw = first.unionByName(read_raw(spark, base, "delivery_changes"))
    last = {}
    for row in cleaning.clean_deliveries(raw, "change_id").collect():
        if row.order_id not in last or row.change_id > last[row.order_id][6]:
            last[row.order_id] = tuple(row)
    got = {r.order_id: tuple(r) for r in upsert.upsert_deliveries(None, raw).collect()}
    assert got == last
