"""The same answers when no dimension may be broadcast, as with very large inputs.

Automatic broadcasts are switched off, so every join takes its shuffle path.
"""

from __future__ import annotations

import os

import pytest

from orderlens.operators import report_sql as sql
from orderlens.plans import reports
from sqlcheck import compare, duck

CASES = {
    "membership_status": sql.MEMBERSHIP_STATUS,
    "member_purchase_rank": sql.MEMBER_PURCHASE_RANK,
    "member_join_window": sql.MEMBER_JOIN_WINDOW,
    "first_purchase_items": sql.FIRST_PURCHASE_ITEMS,
    "monthly_sales_by_membership": sql.MONTHLY_SALES_BY_MEMBERSHIP,
    "order_line_labels": sql.ORDER_LINE_LABELS,
    "line_components": sql.LINE_COMPONENTS,
    "validate_order_lines": sql.VALIDATE_ORDER_LINES,
    "customer_delivery_summary": sql.CUSTOMER_DELIVERY_SUMMARY,
    "delivery_speed": sql.DELIVERY_SPEED,
    "product_sales_summary": sql.PRODUCT_SALES_SUMMARY,
    "first_purchase_after_join": sql.FIRST_PURCHASE_AFTER_JOIN,
    "last_purchase_before_join": sql.LAST_PURCHASE_BEFORE_JOIN,
    "pre_membership_totals": sql.PRE_MEMBERSHIP_TOTALS,
    "promo_window_points": sql.PROMO_WINDOW_POINTS,
    "customer_favourites": sql.CUSTOMER_FAVOURITES,
    "delivered_units_by_product": sql.DELIVERED_UNITS_BY_PRODUCT,
    "avg_distance_by_customer": sql.AVG_DISTANCE_BY_CUSTOMER,
    "courier_scorecard": sql.COURIER_SCORECARD,
    "component_modifier_counts": sql.COMPONENT_MODIFIER_COUNTS,
}


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for key in keys:
        spark.conf.set(key, "-1")
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffle_paths_match_sql(spark, data_dir, no_broadcast, name):
    base = os.path.join(data_dir, "odd")
    got, want = compare(getattr(reports, name)(spark, base), duck(base), CASES[name])
    assert got == want
