"""Sketch-based distinct counts stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import approx as A
from orderlens.operators import orders as O
from orderlens.operators import purchases as P
from orderlens.sources import read_raw


def test_approx_counts_on_sample(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lines, names = read_raw(spark, base, "customer_orders"), read_raw(spark, base, "pizza_names")
    purchases = read_raw(spark, base, "purchases")
    exact_orders = O.distinct_orders(lines).collect()[0].orders
    estimate = A.approx_distinct_orders(lines).collect()[0].orders
    assert abs(estimate - exact_orders) <= 0.02 * exact_orders

    exact_days = {r.customer_id: r.visit_days for r in P.customer_visit_days(purchases).collect()}
    approx_days = {r.customer_id: r.visit_days for r in A.approx_visit_days(purchases).collect()}
    assert set(approx_days) == set(exact_days)
    for customer, exact in exact_days.items():
        allowed = 5 if exact < 100 else 0.05 * exact
        assert abs(approx_days[customer] - exact) <= allowed

    named = lines.join(names, "pizza_id")
    exact_customers = {r[0]: r[1] for r in named.groupBy("pizza_name").agg(F.count_distinct("customer_id"))
                       .collect()}
    got = {r.pizza_name: r.customers for r in A.approx_customers_per_product(lines, names).collect()}
    assert set(got) == set(exact_customers)
    for name, exact in exact_customers.items():
        assert abs(got[name] - exact) <= 0.05 * exact


def test_small_counts_are_exact(kitchen):
    assert A.approx_distinct_orders(kitchen["customer_orders"]).collect()[0].orders == 10
    got = {r.pizza_name: r.customers for r in A.approx_customers_per_product(
        kitchen["customer_orders"], kitchen["pizza_names"]).collect()}
    assert got == {"Meatlovers": 4, "Vegetarian": 4}
