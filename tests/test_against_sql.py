"""Every exactly-stated report equals its independent DuckDB statement.

Runs on the sample tables in TEST_DATA_DIR (sf0.01) and on the small copy
with nulls, repeated rows and repeated keys (``odd`` next to it, when present).
"""

from __future__ import annotations

import os

import pytest

from orderlens.operators import report_sql as sql
from orderlens.plans import reports
from sqlcheck import compare, duck

CASES = {
    "customer_spend": sql.CUSTOMER_SPEND,
    "customer_visit_days": sql.CUSTOMER_VISIT_DAYS,
    "first_purchase_items": sql.FIRST_PURCHASE_ITEMS,
    "top_product": sql.TOP_PRODUCT,
    "customer_favourites": sql.CUSTOMER_FAVOURITES,
    "product_sales_summary": sql.PRODUCT_SALES_SUMMARY,
    "customer_loyalty_summary": sql.CUSTOMER_LOYALTY_SUMMARY,
    "monthly_sales_by_membership": sql.MONTHLY_SALES_BY_MEMBERSHIP,
    "customer_visit_gaps": sql.CUSTOMER_VISIT_GAPS,
    "loyalty_points": sql.LOYALTY_POINTS,
    "first_purchase_after_join": sql.FIRST_PURCHASE_AFTER_JOIN,
    "last_purchase_before_join": sql.LAST_PURCHASE_BEFORE_JOIN,
    "first_purchase_after_join_rows": sql.FIRST_PURCHASE_AFTER_JOIN_ROWS,
    "member_join_window": sql.MEMBER_JOIN_WINDOW,
    "pre_membership_totals": sql.PRE_MEMBERSHIP_TOTALS,
    "promo_window_points": sql.PROMO_WINDOW_POINTS,
    "promo_points_through_january": sql.PROMO_POINTS_THROUGH_JANUARY,
    "membership_status": sql.MEMBERSHIP_STATUS,
    "member_purchase_rank": sql.MEMBER_PURCHASE_RANK,
    "units_ordered": sql.UNITS_ORDERED,
    "distinct_orders": sql.DISTINCT_ORDERS,
    "deliveries_per_courier": sql.DELIVERIES_PER_COURIER,
    "delivered_units_by_product": sql.DELIVERED_UNITS_BY_PRODUCT,
    "customer_product_mix": sql.CUSTOMER_PRODUCT_MIX,
    "largest_delivered_order": sql.LARGEST_DELIVERED_ORDER,
    "modified_units_by_customer": sql.MODIFIED_UNITS_BY_CUSTOMER,
    "units_with_both_modifiers": sql.UNITS_WITH_BOTH_MODIFIERS,
    "units_by_hour": sql.UNITS_BY_HOUR,
    "units_by_weekday": sql.UNITS_BY_WEEKDAY,
    "weekday_hour_volume": sql.WEEKDAY_HOUR_VOLUME,
    "daily_order_volume": sql.DAILY_ORDER_VOLUME,
    "weekly_signups": sql.WEEKLY_SIGNUPS,
    "avg_pickup_minutes": sql.AVG_PICKUP_MINUTES,
    "avg_pickup_minutes_by_order": sql.AVG_PICKUP_MINUTES_BY_ORDER,
    "avg_pickup_elapsed_minutes": sql.AVG_PICKUP_ELAPSED_MINUTES,
    "prep_time_by_order_size": sql.PREP_TIME_BY_ORDER_SIZE,
    "prep_time_correlation": sql.PREP_TIME_CORRELATION,
    "prep_time_model": sql.PREP_TIME_MODEL,
    "avg_distance_by_customer": sql.AVG_DISTANCE_BY_CUSTOMER,
    "avg_distance_by_customer_per_order": sql.AVG_DISTANCE_BY_CUSTOMER_PER_ORDER,
    "delivery_duration_range": sql.DELIVERY_DURATION_RANGE,
    "delivery_speed": sql.DELIVERY_SPEED,
    "courier_success_rate": sql.COURIER_SUCCESS_RATE,
    "courier_scorecard": sql.COURIER_SCORECARD,
    "courier_speed_trend": sql.COURIER_SPEED_TREND,
    "order_summary": sql.ORDER_SUMMARY,
    "customer_delivery_times": sql.CUSTOMER_DELIVERY_TIMES,
    "customer_delivery_summary": sql.CUSTOMER_DELIVERY_SUMMARY,
    "standard_components": sql.STANDARD_COMPONENTS,
    "top_extra": sql.TOP_EXTRA,
    "top_exclusion": sql.TOP_EXCLUSION,
    "component_modifier_counts": sql.COMPONENT_MODIFIER_COUNTS,
    "order_line_labels": sql.ORDER_LINE_LABELS,
    "line_components": sql.LINE_COMPONENTS,
    "delivered_component_usage": sql.DELIVERED_COMPONENT_USAGE,
    "validate_order_lines": sql.VALIDATE_ORDER_LINES,
    "validate_deliveries": sql.VALIDATE_DELIVERIES,
    "customer_retention": sql.CUSTOMER_RETENTION,
    "validate_purchases": sql.VALIDATE_PURCHASES,
    "peak_deliveries_under_way": sql.PEAK_DELIVERIES_UNDER_WAY,
    "products_ordered_together": sql.PRODUCTS_ORDERED_TOGETHER,
    "order_line_ids": sql.ORDER_LINE_IDS,
    "time_to_second_visit": sql.TIME_TO_SECOND_VISIT,
    "next_visit_products": sql.NEXT_VISIT_PRODUCTS,
    "customer_order_sprees": sql.CUSTOMER_ORDER_SPREES,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} folder")
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sample, name):
    base, con = sample
    got, want = compare(getattr(reports, name)(spark, base), con, CASES[name])
    assert len(got) == len(want)
    assert got == want
