"""Loyalty reports: membership, points and purchases around the join date.

A member's join date is the earliest non-null ``join_date`` among their
``members`` rows; repeated sign-up rows count once. Customer codes match
``purchases`` exactly as stored.

Boundaries differ by question, on purpose: the first purchase *after* joining
and the last *before* joining both exclude the join day itself, while the
membership flag and the promotion count the join day as a member day.

Scale notes. Members are joined to purchases on the customer code after
purchases are collapsed to (customer, day, product) baskets, so each member
contributes at most one row per day and product to the shuffle. The "first
day after" and "last day before" are found with a grouped min/max and joined
back on (customer, day); no window spans all of a customer's purchases.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.common import repeat_join
from orderlens.operators.purchases import daily_baskets

# Product names that earn the bonus point rate, compared exactly.
BONUS_PRODUCTS = ("sushi",)
POINTS_PER_DOLLAR = 10
BONUS_POINTS_PER_DOLLAR = 20
# Days from the join date (inclusive) on which every product earns the bonus rate.
PROMO_DAYS = 7


def member_join_dates(members: DataFrame) -> DataFrame:
    """One row per member with a known join date: customer_id, join_date."""
    return (
        members.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def _points_rate(name: Column, bonus_products: Sequence[str], extra_bonus: Column | None = None) -> Column:
    bonus = name.isin(list(bonus_products))
    if extra_bonus is not None:
        bonus = bonus | extra_bonus
    return F.when(bonus, F.lit(BONUS_POINTS_PER_DOLLAR)).otherwise(F.lit(POINTS_PER_DOLLAR))


def member_baskets(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units per day and product of every member with a join date.

    Rows that this function returned before are taken as they are. A job can thus
    count the baskets once and give them to several reports in place of ``purchases``.
    Columns: customer_id, order_date, product_id, units, join_date.
    """
    if "join_date" in purchases.columns:
        return purchases
    return daily_baskets(purchases).join(member_join_dates(members), "customer_id")


def _anchored_baskets(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Member baskets with each member's anchor days.

    ``before_date`` is the last purchase day strictly before joining and
    ``after_date`` the first strictly after. Both are window aggregates over
    the member's baskets (one row per day and product), partitioned by
    customer; when the members are large, the join's own shuffle already
    provides that partitioning. Raw purchase rows are never revisited.
    """
    per_member = Window.partitionBy("customer_id")
    date, joined = F.col("order_date"), F.col("join_date")
    return (
        member_baskets(members, purchases)
        .withColumn("before_date", F.max(F.when(date < joined, date)).over(per_member))
        .withColumn("after_date", F.min(F.when(date > joined, date)).over(per_member))
    )


def _named_units(baskets: DataFrame, menu: DataFrame) -> DataFrame:
    return baskets.join(menu.select("product_id", F.col("product_name").alias("name")), "product_id")


def _listed(on_day: Column) -> Column:
    """Names of the units bought on ``on_day``, repeats kept, in product id order."""
    return repeat_join(
        F.array_sort(F.collect_list(F.when(on_day, F.struct("product_id", "name", "units"))))
    )


def _day_products(members: DataFrame, purchases: DataFrame, menu: DataFrame, after: bool) -> DataFrame:
    anchor = "after_date" if after else "before_date"
    units = _named_units(_anchored_baskets(members, purchases), menu)
    on_day = units.where(F.col("order_date") == F.col(anchor))
    return on_day.groupBy("customer_id", "join_date", "order_date").agg(
        _listed(F.lit(True)).alias("product_names")
    )


def first_purchase_after_join(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought on each member's first purchase day strictly after joining.

    Every unit is listed (repeats kept) in ascending product id order.
    Columns: customer_id string, join_date date, order_date date, product_names string.
    """
    return _day_products(members, purchases, menu, after=True)


def last_purchase_before_join(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Products bought on each member's last purchase day strictly before joining.

    Columns: customer_id string, join_date date, order_date date, product_names string.
    """
    return _day_products(members, purchases, menu, after=False)


def first_purchase_after_join_rows(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per unit bought on each member's first day strictly after joining.

    Units are expanded from the basket counts, so repeated purchase rows give
    repeated output rows without reading the raw purchases twice.
    Columns: customer_id string, join_date date, order_date date, product_name string.
    """
    units = _named_units(_anchored_baskets(members, purchases), menu)
    on_day = units.where(F.col("order_date") == F.col("after_date"))
    return on_day.select(
        "customer_id", "join_date", "order_date",
        F.explode(F.array_repeat(F.col("name"), F.col("units").cast("int"))).alias("product_name"),
    )


def member_join_window(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Last products before and first products after joining, side by side.

    Every member with a join date appears, with NULLs where a side is missing.
    Both sides come from one pass over the member's baskets.
    Columns: customer_id, join_date, before_date, before_products,
    after_date, after_products.
    """
    units = _named_units(_anchored_baskets(members, purchases), menu)
    date = F.col("order_date")
    sides = units.where((date == F.col("before_date")) | (date == F.col("after_date"))).groupBy(
        "customer_id"
    ).agg(
        F.max(F.when(date == F.col("before_date"), date)).alias("before_date"),
        _listed(date == F.col("before_date")).alias("before_products"),
        F.max(F.when(date == F.col("after_date"), date)).alias("after_date"),
        _listed(date == F.col("after_date")).alias("after_products"),
    )
    return member_join_dates(members).join(sides, "customer_id", "left").select(
        "customer_id", "join_date",
        "before_date", F.when(F.col("before_date").isNotNull(), F.col("before_products")).alias("before_products"),
        "after_date", F.when(F.col("after_date").isNotNull(), F.col("after_products")).alias("after_products"),
    )


def pre_membership_totals(members: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and spend on the menu strictly before each member joined.

    Columns: customer_id string, items bigint, total_spent bigint.
    """
    before = member_baskets(members, purchases).where(F.col("order_date") < F.col("join_date"))
    priced = before.join(menu.select("product_id", "price"), "product_id")
    return priced.groupBy("customer_id").agg(
        F.sum("units").alias("items"),
        F.sum(F.col("price").cast("bigint") * F.col("units")).alias("total_spent"),
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Points per customer: 10 per dollar, 20 per dollar on bonus products.

    Members and non-members alike; purchases off the menu are ignored.
    Columns: customer_id string, points bigint.
    """
    priced = purchases.select("customer_id", "product_id").join(
        menu.select("product_id", "product_name", "price"),
        "product_id",
    )
    return priced.groupBy("customer_id").agg(
        F.sum(
            F.col("price").cast("bigint") * _points_rate(F.col("product_name"), bonus_products)
        ).alias("points")
    )


def promo_window_points(
    members: DataFrame,
    purchases: DataFrame,
    menu: DataFrame,
    through: dt.date | None = None,
    promo_days: int = PROMO_DAYS,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Members' points with double points in the first ``promo_days`` after joining.

    Units count up to the last day of the member's join month, or up to
    ``through`` when given; purchases before joining count too. The promotion
    and the bonus-product rate do not stack.
    Columns: customer_id string, points bigint.
    """
    baskets = member_baskets(members, purchases).where(F.col("order_date").isNotNull())
    cutoff = F.last_day("join_date") if through is None else F.lit(through)
    counted = baskets.where(F.col("order_date") <= cutoff)
    priced = counted.join(menu.select("product_id", "product_name", "price"), "product_id")
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", promo_days - 1)
    )
    rate = _points_rate(F.col("product_name"), bonus_products, in_promo)
    return priced.groupBy("customer_id").agg(
        F.sum(F.col("price").cast("bigint") * rate * F.col("units")).alias("points")
    )


def _member_flag() -> Column:
    """'N' without a join date or before it, else 'Y' (join day and undated purchases included)."""
    return F.when(
        F.col("join_date").isNull() | (F.col("order_date") < F.col("join_date")), F.lit("N")
    ).otherwise(F.lit("Y"))


def _member_days(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date) with the member flag and the rank of member days.

    Member days are ranked per customer, earliest first and NULL last; the
    window holds at most one row per customer and day.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    joined = days.join(member_join_dates(members), "customer_id", "left")
    flagged = joined.select("customer_id", "order_date", _member_flag().alias("member"))
    rank = F.dense_rank().over(
        Window.partitionBy("customer_id", "member").orderBy(F.col("order_date").asc_nulls_last())
    )
    return flagged.withColumn("ranking", F.when(F.col("member") == "Y", rank.cast("bigint")))


def _with_member_days(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase rows with product, price, member flag and day rank.

    Flag and rank are decided once per customer and day and joined on (customer,
    day), so a customer holding a large share of all purchases spreads over its
    days instead of one shuffle partition. Names and prices are looked up after
    that, so they aren't shuffled. Rows of ``member_purchase_rank`` have it all
    and are taken as they are.
    """
    if "ranking" in purchases.columns:
        return purchases
    days = _member_days(purchases, members).select(
        F.col("customer_id").alias("d_customer"), F.col("order_date").alias("d_date"), "member", "ranking"
    )
    flagged = purchases.select("customer_id", "order_date", "product_id").join(
        days,
        (F.col("customer_id") == F.col("d_customer")) & F.col("order_date").eqNullSafe(F.col("d_date")),
    )
    return flagged.join(menu.select("product_id", "product_name", "price"), "product_id", "left")


def membership_status(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with product, price and a Y/N member-on-that-day flag.

    'N' when the buyer has no join date or bought before it; otherwise 'Y',
    which includes the join day and undated purchases of members.
    Columns: customer_id string, order_date date, product_name string,
    price int, member string.
    """
    return _with_member_days(purchases, members, menu).select(
        "customer_id", "order_date", "product_name", "price", "member"
    )


def member_purchase_rank(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """``membership_status`` plus a dense rank of member purchase days.

    The rank runs over each customer's distinct 'Y' days (NULL date last),
    so the window never holds more than one row per customer and day. 'N'
    rows get NULL.
    Columns: membership_status's five plus ranking bigint.
    """
    return _with_member_days(purchases, members, menu).select(
        "customer_id", "order_date", "product_name", "price", "member", "ranking"
    )


def customer_loyalty_summary(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """One profile row per purchasing customer: units, spend, visits, points, membership.

    Aggregated in two steps (customer-day, then customer), so the distinct day
    count needs no extra expansion of the data.
    Columns: customer_id, units, spend, visit_days, points, join_date, is_member.
    """
    priced = purchases.select("customer_id", "order_date", "product_id").join(
        menu.select("product_id", "product_name", "price"),
        "product_id",
        "left",
    )
    price = F.col("price").cast("bigint")
    daily = priced.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(price).alias("spend"),
        F.sum(price * _points_rate(F.col("product_name"), bonus_products)).alias("points"),
    )
    profile = daily.groupBy("customer_id").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
        F.count("order_date").alias("visit_days"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points"),
    )
    joined = profile.join(member_join_dates(members), "customer_id", "left")
    return joined.select(
        "customer_id", "units", "spend", "visit_days", "points", "join_date",
        F.col("join_date").isNotNull().alias("is_member"),
    )


def monthly_sales_by_membership(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and buying customers per calendar month and member flag.

    The member flag follows ``membership_status`` ('Y' from the join day on).
    Every purchase row counts as a unit; revenue adds menu prices (0 when
    nothing is priced). Undated purchases form a month of NULL. Purchases are
    collapsed to (customer, day, product) baskets before the join with the
    members, and customers are counted by a second grouping rather than a
    distinct aggregate.
    Columns: month date, member string, units bigint, revenue bigint, customers bigint.
    """
    baskets = daily_baskets(purchases).join(menu.select("product_id", "price"), "product_id", "left")
    joined = baskets.join(member_join_dates(members), "customer_id", "left")
    member = _member_flag()
    per_customer = joined.groupBy(
        F.trunc("order_date", "month").alias("month"), member.alias("member"), "customer_id"
    ).agg(
        F.sum("units").alias("units"),
        F.sum(F.col("price").cast("bigint") * F.col("units")).alias("revenue"),
    )
    return per_customer.groupBy("month", "member").agg(
        F.sum("units").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
