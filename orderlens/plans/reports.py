"""Every report as a function of (spark, folder of raw tables).

These are the entry points a scheduler or notebook calls: each reads the raw
Parquet tables it needs from ``base_dir`` (checked against their declared
schemas) and returns the report as a DataFrame, leaving the action (show,
write, count) to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    approx,
    cleaning,
    delivery,
    demand,
    loyalty,
    numbering,
    orders,
    purchases,
    recipes,
    returning,
    segments,
)
from orderlens.sources import read_raw


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per customer as '$' text."""
    return purchases.customer_spend(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def customer_visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return purchases.customer_visit_days(read_raw(spark, base_dir, "purchases"))


def first_purchase_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items bought on each customer's first purchase day."""
    return purchases.first_purchase_items(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most purchased product name and its unit count."""
    return purchases.top_product(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def customer_favourites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most purchased product names."""
    return purchases.customer_favourites(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and buying customers per menu product name."""
    return purchases.product_sales_summary(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def first_purchase_after_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products on each member's first purchase day after joining."""
    return loyalty.first_purchase_after_join(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def first_purchase_after_join_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units on each member's first purchase day after joining, one row each."""
    return loyalty.first_purchase_after_join_rows(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def last_purchase_before_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products on each member's last purchase day before joining."""
    return loyalty.last_purchase_before_join(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def member_join_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last products before and first after joining, side by side."""
    return loyalty.member_join_window(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def pre_membership_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and spend of each member before joining."""
    return loyalty.pre_membership_totals(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def loyalty_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loyalty points per customer."""
    return loyalty.loyalty_points(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def promo_window_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members' points to the end of their join month with first-week double points."""
    return loyalty.promo_window_points(read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def membership_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with product, price and member flag."""
    return loyalty.membership_status(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "menu"))


def member_purchase_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with member flag and rank of member purchase days."""
    return loyalty.member_purchase_rank(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "menu"))


def customer_loyalty_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per purchasing customer."""
    return loyalty.customer_loyalty_summary(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"), read_raw(spark, base_dir, "members"))


def units_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total units ordered."""
    return orders.units_ordered(read_raw(spark, base_dir, "customer_orders"))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct orders."""
    return orders.distinct_orders(read_raw(spark, base_dir, "customer_orders"))


def deliveries_per_courier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders per courier."""
    return orders.deliveries_per_courier(read_raw(spark, base_dir, "runner_orders"))


def delivered_units_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered units per product name."""
    return orders.delivered_units_by_product(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "pizza_names"))


def customer_product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per customer and product name."""
    return orders.customer_product_mix(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"))


def largest_delivered_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most units in one delivered order."""
    return orders.largest_delivered_order(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def modified_units_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered units with and without changes per customer."""
    return orders.modified_units_by_customer(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def units_with_both_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered units with both an exclusion and an extra."""
    return orders.units_with_both_modifiers(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def units_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per hour of day."""
    return orders.units_by_hour(read_raw(spark, base_dir, "customer_orders"))


def units_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per weekday name."""
    return orders.units_by_weekday(read_raw(spark, base_dir, "customer_orders"))


def weekday_hour_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per ISO weekday and hour."""
    return orders.weekday_hour_volume(read_raw(spark, base_dir, "customer_orders"))


def daily_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, orders, delivered and cancelled orders per day."""
    return orders.daily_order_volume(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def customer_delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units, delivered and changed units and distance per customer."""
    return orders.customer_delivery_summary(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def weekly_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courier sign-ups per 7-day block of the year."""
    return delivery.weekly_signups(read_raw(spark, base_dir, "runners"))


def avg_pickup_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pickup wait (minute field) per courier, weighted by units."""
    return delivery.avg_pickup_minutes(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def avg_pickup_minutes_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pickup wait per courier, each order once."""
    return delivery.avg_pickup_minutes_by_order(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def avg_pickup_elapsed_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean elapsed pickup wait per courier, weighted by units."""
    return delivery.avg_pickup_elapsed_minutes(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def prep_time_by_order_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, wait and minutes per unit for each picked-up order."""
    return delivery.prep_time_by_order_size(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def prep_time_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of order size with pickup wait."""
    return delivery.prep_time_correlation(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def prep_time_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of pickup wait in order size."""
    return delivery.prep_time_model(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def avg_distance_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery distance per customer, weighted by units."""
    return delivery.avg_distance_by_customer(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def avg_distance_by_customer_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery distance per customer, each delivery once."""
    return delivery.avg_distance_by_customer_per_order(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def delivery_duration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest and shortest duration and their difference."""
    return delivery.delivery_duration_range(read_raw(spark, base_dir, "runner_orders"))


def delivery_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed of each delivered order."""
    return delivery.delivery_speed(read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "customer_orders"))


def courier_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered share per courier."""
    return delivery.courier_success_rate(read_raw(spark, base_dir, "runner_orders"))


def courier_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per courier."""
    return delivery.courier_scorecard(read_raw(spark, base_dir, "runners"), read_raw(spark, base_dir, "runner_orders"))


def courier_speed_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of each courier's delivery speed."""
    return delivery.courier_speed_trend(read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "customer_orders"))


def order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per order and delivery record."""
    return delivery.order_summary(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"))


def standard_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard recipe of each product as component names."""
    return recipes.standard_components(read_raw(spark, base_dir, "pizza_recipes"), read_raw(spark, base_dir, "pizza_toppings"), read_raw(spark, base_dir, "pizza_names"))


def top_extra(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequently added component."""
    return recipes.top_extra(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_toppings"))


def top_exclusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequently removed component."""
    return recipes.top_exclusion(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_toppings"))


def component_modifier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times each component was added and removed."""
    return recipes.component_modifier_counts(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_toppings"))


def order_line_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable label per order line."""
    return recipes.order_line_labels(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"), read_raw(spark, base_dir, "pizza_toppings"))


def line_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredient list per order line after exclusions and extras."""
    return recipes.line_components(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"), read_raw(spark, base_dir, "pizza_recipes"), read_raw(spark, base_dir, "pizza_toppings"))


def line_components_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingredient list per line with extras paired to recipe items by position."""
    return recipes.line_components_positional(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"), read_raw(spark, base_dir, "pizza_recipes"), read_raw(spark, base_dir, "pizza_toppings"))


def delivered_component_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity of each component used in delivered units."""
    return recipes.delivered_component_usage(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "pizza_recipes"), read_raw(spark, base_dir, "pizza_toppings"))


def validate_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines reports cannot fully use, with reasons."""
    return cleaning.validate_order_lines(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"), read_raw(spark, base_dir, "pizza_toppings"))


def validate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery rows with problems, with reasons."""
    return cleaning.validate_deliveries(read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "runners"), read_raw(spark, base_dir, "customer_orders"))


def approx_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct orders."""
    return approx.approx_distinct_orders(read_raw(spark, base_dir, "customer_orders"))


def approx_visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visit days per customer."""
    return approx.approx_visit_days(read_raw(spark, base_dir, "purchases"))


def approx_customers_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per product name."""
    return approx.approx_customers_per_product(read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names"))


def monthly_sales_by_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and customers per month and member flag."""
    return loyalty.monthly_sales_by_membership(
        read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "members"), read_raw(spark, base_dir, "menu")
    )


def customer_visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit days and the mean and longest gap between visit days per customer."""
    return purchases.customer_visit_gaps(read_raw(spark, base_dir, "purchases"))


def customer_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered deliveries and the mean and longest time from order to door per customer."""
    return delivery.customer_delivery_times(
        read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "runner_orders")
    )


def promo_points_through_january(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members' promotion points counted up to 31 January 2021, whatever the join month."""
    return loyalty.promo_window_points(
        read_raw(spark, base_dir, "members"),
        read_raw(spark, base_dir, "purchases"),
        read_raw(spark, base_dir, "menu"),
        through=dt.date(2021, 1, 31),
    )


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return purchases.customer_retention(read_raw(spark, base_dir, "purchases"))


def validate_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that loyalty reports cannot fully use, with reasons."""
    return cleaning.validate_purchases(
        read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"), read_raw(spark, base_dir, "members")
    )


def peak_deliveries_under_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most deliveries under way at one moment of each day."""
    return delivery.peak_deliveries_under_way(read_raw(spark, base_dir, "runner_orders"))


def products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same orders, and their lift over chance."""
    return demand.products_ordered_together(
        read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names")
    )


def daily_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected and actual units of each product and day over four weeks."""
    return demand.daily_demand_forecast(
        read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names")
    )


def order_line_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order lines with an id each."""
    return numbering.order_line_ids(read_raw(spark, base_dir, "customer_orders"))


def time_to_second_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of new customers who still haven't returned after each number of days."""
    return returning.time_to_second_visit(read_raw(spark, base_dir, "purchases"))


def next_visit_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """What customers buy on the visit after buying a product."""
    return returning.next_visit_products(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five groups of customers by recency, frequency and spend."""
    return segments.customer_segments(read_raw(spark, base_dir, "purchases"), read_raw(spark, base_dir, "menu"))


def customer_order_sprees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's spells of close-together ordering."""
    return orders.customer_order_sprees(read_raw(spark, base_dir, "customer_orders"))


def product_demand_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a product's demand moved to a new level."""
    return demand.product_demand_breaks(
        read_raw(spark, base_dir, "customer_orders"), read_raw(spark, base_dir, "pizza_names")
    )
