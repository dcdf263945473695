"""Shared Spark session and small hand-built tables for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import d, ts


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def shop(spark):
    """Published sample rows of a three-customer restaurant; the answers to its questions are published too."""
    menu = spark.createDataFrame(
        [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)],
        "product_id bigint, product_name string, price int",
    )
    members = spark.createDataFrame(
        [("A", d("2021-01-07")), ("B", d("2021-01-09"))], "customer_id string, join_date date"
    )
    rows = [
        ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2),
        ("A", "2021-01-10", 3), ("A", "2021-01-11", 3), ("A", "2021-01-11", 3),
        ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1),
        ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
        ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3),
    ]
    purchases = spark.createDataFrame(
        [(c, d(t), p) for c, t, p in rows], "customer_id string, order_date date, product_id bigint"
    )
    return {"purchases": purchases, "menu": menu, "members": members}


@pytest.fixture(scope="session")
def kitchen(spark):
    """Published sample rows of a delivery kitchen with published answers: 14 order lines, 10 delivery rows."""
    lines = [
        (1, 101, 1, "", "", "2020-01-01 18:05:02"),
        (2, 101, 1, "", "", "2020-01-01 19:00:52"),
        (3, 102, 1, "", "", "2020-01-02 23:51:23"),
        (3, 102, 2, "", None, "2020-01-02 23:51:23"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
        (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
        (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
        (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
        (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
        (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
        (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
        (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
        (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
    ]
    customer_orders = spark.createDataFrame(
        [(o, c, p, e, x, ts(t)) for o, c, p, e, x, t in lines],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
        "extras string, order_time timestamp_ntz",
    )
    runner_orders = spark.createDataFrame(
        [
            (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
            (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
            (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
            (5, 3, "2020-01-08 21:10:57", "10", "15", None),
            (6, 3, "null", "null", "null", "Restaurant Cancellation"),
            (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
            (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
            (9, 2, "null", "null", "null", "Customer Cancellation"),
            (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
        ],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string",
    )
    runners = spark.createDataFrame(
        [(1, d("2021-01-01")), (2, d("2021-01-03")), (3, d("2021-01-08")), (4, d("2021-01-15"))],
        "runner_id bigint, registration_date date",
    )
    names = spark.createDataFrame(
        [(1, "Meatlovers"), (2, "Vegetarian")], "pizza_id bigint, pizza_name string"
    )
    recipes = spark.createDataFrame(
        [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")], "pizza_id bigint, toppings string"
    )
    toppings = spark.createDataFrame(
        list(enumerate(["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
                        "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"], start=1)),
        "topping_id bigint, topping_name string",
    )
    return {
        "customer_orders": customer_orders, "runner_orders": runner_orders, "runners": runners,
        "pizza_names": names, "pizza_recipes": recipes, "pizza_toppings": toppings,
    }
