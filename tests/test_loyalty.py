"""Loyalty reports on the seed, plus the join-day boundaries and dirty member rows."""

from __future__ import annotations

import datetime as dt

from helpers import as_dict, d, rows

from orderlens.operators import loyalty as L


def test_first_purchase_after_join(shop):
    got = rows(L.first_purchase_after_join(shop["members"], shop["purchases"], shop["menu"]))
    assert got == [("A", d("2021-01-07"), d("2021-01-10"), "ramen"),
                   ("B", d("2021-01-09"), d("2021-01-11"), "sushi")]


def test_last_purchase_before_join_excludes_join_day(shop):
    got = rows(L.last_purchase_before_join(shop["members"], shop["purchases"], shop["menu"]))
    assert got == [("A", d("2021-01-07"), d("2021-01-01"), "sushi, curry"),
                   ("B", d("2021-01-09"), d("2021-01-04"), "sushi")]


def test_first_day_lists_every_unit(spark, shop):
    extra = spark.createDataFrame([("A", d("2021-01-10"), 1), ("A", d("2021-01-10"), 3)],
                                  "customer_id string, order_date date, product_id bigint")
    got = as_dict(L.first_purchase_after_join(shop["members"], shop["purchases"].union(extra), shop["menu"]),
                  "customer_id", "product_names")
    assert got["A"] == "sushi, ramen, ramen"
    units = L.first_purchase_after_join_rows(shop["members"], shop["purchases"].union(extra), shop["menu"])
    assert rows(units.where("customer_id = 'A'"), "product_name") == [("ramen",), ("ramen",), ("sushi",)]


def test_pre_membership_totals(shop):
    assert rows(L.pre_membership_totals(shop["members"], shop["purchases"], shop["menu"])) == [
        ("A", 2, 25), ("B", 3, 40)]


def test_loyalty_points(shop):
    got = as_dict(L.loyalty_points(shop["purchases"], shop["menu"]), "customer_id", "points")
    assert got == {"A": 860, "B": 940, "C": 360}


def test_promo_window_points_follows_join_month(shop):
    got = as_dict(L.promo_window_points(shop["members"], shop["purchases"], shop["menu"]), "customer_id", "points")
    assert got == {"A": 1370, "B": 820}


def test_promo_cut_off_is_a_parameter(spark, shop):
    # A member joining on 31 January keeps bonus days into February only with a later cut-off.
    members = spark.createDataFrame([("Z", d("2021-01-31"))], "customer_id string, join_date date")
    sales = spark.createDataFrame([("Z", d("2021-02-02"), 2)], "customer_id string, order_date date, product_id bigint")
    assert rows(L.promo_window_points(members, sales, shop["menu"])) == []
    assert rows(L.promo_window_points(members, sales, shop["menu"], through=dt.date(2021, 2, 28))) == [("Z", 300)]


def test_membership_status_and_rank(shop):
    status = L.member_purchase_rank(shop["purchases"], shop["members"], shop["menu"])
    a = rows(status.where("customer_id = 'A'"), "order_date", "member", "ranking")
    assert a == [(d("2021-01-01"), "N", None), (d("2021-01-01"), "N", None),
                 (d("2021-01-07"), "Y", 1), (d("2021-01-10"), "Y", 2),
                 (d("2021-01-11"), "Y", 3), (d("2021-01-11"), "Y", 3)]
    c = rows(status.where("customer_id = 'C'"), "member")
    assert c == [("N",), ("N",), ("N",)]


def test_dirty_member_rows(spark, shop):
    # Repeated sign-ups count once; a NULL join date is ignored; an undated purchase of a member is 'Y'.
    members = spark.createDataFrame(
        [("A", d("2021-01-07")), ("A", d("2021-01-07")), ("A", None), ("C", None)],
        "customer_id string, join_date date")
    undated = spark.createDataFrame([("A", None, 1)], "customer_id string, order_date date, product_id bigint")
    status = L.member_purchase_rank(shop["purchases"].union(undated), members, shop["menu"])
    assert rows(status.where("customer_id = 'A' AND order_date IS NULL"), "member", "ranking") == [("Y", 4)]
    assert rows(status.where("customer_id = 'C'"), "member") == [("N",)] * 3
    window = rows(L.member_join_window(members, shop["purchases"], shop["menu"]), "customer_id", "before_date")
    assert window == [("A", d("2021-01-01"))]


def test_customer_loyalty_summary(shop):
    got = rows(L.customer_loyalty_summary(shop["purchases"], shop["menu"], shop["members"]))
    assert got == [("A", 6, 76, 4, 860, d("2021-01-07"), True),
                   ("B", 6, 74, 6, 940, d("2021-01-09"), True),
                   ("C", 3, 36, 2, 360, None, False)]


def test_monthly_sales_by_membership(shop):
    got = rows(L.monthly_sales_by_membership(shop["purchases"], shop["members"], shop["menu"]))
    assert got == [(d("2021-01-01"), "N", 8, 101, 3), (d("2021-01-01"), "Y", 6, 73, 2),
                   (d("2021-02-01"), "Y", 1, 12, 1)]


def test_anchor_day_with_only_unlisted_products(spark, shop):
    # The member's last day before joining holds only a product missing from the menu.
    sales = spark.createDataFrame([("A", d("2021-01-05"), 99), ("A", d("2021-01-01"), 1)],
                                  "customer_id string, order_date date, product_id bigint")
    assert rows(L.last_purchase_before_join(shop["members"], sales, shop["menu"])) == []
    window = rows(L.member_join_window(shop["members"], sales, shop["menu"]))
    assert window == [("A", d("2021-01-07"), None, None, None, None), ("B", d("2021-01-09"), None, None, None, None)]
