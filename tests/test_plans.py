"""Plan checks: no Python evaluation, pushed-down filters and partitioned windows."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from orderlens.plans import reports

# Searches each product's series of daily counts in Python; there is one short series per product.
PER_SERIES = {"product_demand_breaks"}

REPORTS = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and name not in PER_SERIES]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sample, name):
    plan = _plan(getattr(reports, name)(spark, sample))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window without a partition key would pull a whole table into one task.
    assert re.search(r"Window \[.*\], \[\], \[", plan) is None


def test_filters_and_columns_reach_the_scan(spark, sample):
    plan = _plan(reports.deliveries_per_courier(spark, sample))
    assert "PushedFilters: [Or(Or(IsNull(cancellation)" in plan
    assert "ReadSchema: struct<order_id:bigint,runner_id:bigint,cancellation:string>" in plan


def test_bucketed_lines_are_not_shuffled_again(spark, sample):
    from orderlens.operators import orders
    from orderlens.plans import jobs
    from orderlens.sources import read_raw

    lines = jobs.write_clean_order_lines(spark, sample, database="plan_clean", buckets=4)
    deliveries = read_raw(spark, sample, "runner_orders")
    df = orders.largest_delivered_order(lines, deliveries)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    shuffled = re.findall(r"Exchange hashpartitioning\(([a-z_]+)#", plan)
    # Only the delivery rows move; the lines are read in their order-id buckets.
    assert shuffled == ["order_id"]


def test_deliveries_parsed_once_are_joined_without_a_shuffle(spark, sample):
    from orderlens.operators import delivery
    from orderlens.sources import read_raw, save_table

    lines = spark.table(save_table(read_raw(spark, sample, "customer_orders"), "plan_clean", "lines", bucket_by="order_id", buckets=4))
    parsed = delivery.parsed_deliveries(read_raw(spark, sample, "runner_orders"), tasks=4)
    deliveries = spark.table(save_table(parsed, "plan_clean", "deliveries", bucket_by="order_id", buckets=4))
    for df in (delivery.prep_time_by_order_size(lines, deliveries), delivery.delivery_speed(deliveries, lines)):
        assert "Exchange hashpartitioning" not in _plan(df)


def test_product_names_are_looked_up_after_the_shuffle_by_day(spark, sample):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = re.findall(r"SortMergeJoin \[(\w+)#", _plan(reports.membership_status(spark, sample)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # The plan lists the last join first.
    assert joins[:2] == ["product_id", "customer_id"]


def test_lines_are_not_sorted_to_look_up_their_lists(spark, sample):
    from orderlens.operators import cleaning
    from orderlens.sources import read_raw_tables

    t = read_raw_tables(spark, sample, ("customer_orders", "pizza_names", "pizza_toppings"))
    plan = _plan(cleaning.validate_order_lines(t["customer_orders"], t["pizza_names"], t["pizza_toppings"]))
    assert "Sort [exclusions" not in plan and "Sort [extras" not in plan and plan.count("ShuffledHashJoin") >= 2


def test_large_tables_are_dealt_to_more_tasks(spark, sample, monkeypatch):
    from orderlens.sources import read_raw, shared

    monkeypatch.setattr(shared, "ROWS_PER_TASK", 100)
    tasks = -(-read_raw(spark, sample, "customer_orders").count() // 100)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(reports.avg_distance_by_customer_per_order(spark, sample))
    assert re.search(rf"hashpartitioning\(order_id#\w+, {tasks}\), REPARTITION_BY_NUM", plan)
