"""Purchase reports on the three-customer seed, against its published answers."""

from __future__ import annotations

from decimal import Decimal

from helpers import as_dict, rows

from orderlens.operators import purchases as P


def test_customer_spend(shop):
    got = as_dict(P.customer_spend(shop["purchases"], shop["menu"]), "customer_id", "total_spent")
    assert got == {"A": "$76", "B": "$74", "C": "$36"}


def test_customer_spend_is_null_when_nothing_is_priced(spark, shop):
    extra = spark.createDataFrame([("D", None, 99)], "customer_id string, order_date date, product_id bigint")
    got = as_dict(P.customer_spend(shop["purchases"].union(extra), shop["menu"]), "customer_id", "total_spent")
    assert got["D"] is None


def test_customer_visit_days(spark, shop):
    undated = spark.createDataFrame([("E", None, 1)], "customer_id string, order_date date, product_id bigint")
    got = as_dict(P.customer_visit_days(shop["purchases"].union(undated)), "customer_id", "visit_days")
    assert got == {"A": 4, "B": 6, "C": 2, "E": 0}


def test_first_purchase_items_collapses_repeats_in_id_order(shop):
    got = as_dict(P.first_purchase_items(shop["purchases"], shop["menu"]), "customer_id", "first_order")
    assert got == {"A": "sushi, curry", "B": "curry", "C": "ramen"}


def test_top_product_and_tie_break(spark, shop):
    assert rows(P.top_product(shop["purchases"], shop["menu"])) == [("ramen", 8)]
    menu = spark.createDataFrame([(1, "b", 1), (2, "a", 1)], "product_id bigint, product_name string, price int")
    sales = spark.createDataFrame([("X", None, 1), ("X", None, 2)], "customer_id string, order_date date, product_id bigint")
    assert rows(P.top_product(sales, menu)) == [("a", 1)]


def test_customer_favourites_lists_ties_with_comma_space(shop):
    got = rows(P.customer_favourites(shop["purchases"], shop["menu"]))
    assert got == [("A", "ramen", 3), ("B", "sushi, curry, ramen", 2), ("C", "ramen", 3)]


def test_product_sales_summary_keeps_unsold_names(spark, shop):
    menu = shop["menu"].union(spark.createDataFrame([(4, "udon", 9)], "product_id bigint, product_name string, price int"))
    got = rows(P.product_sales_summary(shop["purchases"], menu))
    assert got == [("curry", 4, 60, 2), ("ramen", 8, 96, 3), ("sushi", 3, 30, 2), ("udon", 0, 0, 0)]


def test_names_shared_by_two_ids_combine(spark):
    # Made-up menu where two product ids carry the same name.
    menu = spark.createDataFrame([(1, "sushi", 10), (5, "sushi", 12), (2, "Sushi", 7)],
                                 "product_id bigint, product_name string, price int")
    sales = spark.createDataFrame([("X", None, 1), ("X", None, 5), ("X", None, 2)],
                                  "customer_id string, order_date date, product_id bigint")
    assert rows(P.top_product(sales, menu)) == [("sushi", 2)]
    assert rows(P.customer_favourites(sales, menu)) == [("X", "sushi", 2)]


def test_customer_visit_gaps(shop):
    got = rows(P.customer_visit_gaps(shop["purchases"]))
    assert got == [("A", 4, Decimal("3.33"), 6), ("B", 6, Decimal("6.20"), 16), ("C", 2, Decimal("6.00"), 6)]
