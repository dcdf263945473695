"""Approximate distinct counts for dashboards over very large tables.

Each estimate is a mergeable sketch aggregated map-side, so the shuffle
carries one small sketch per group and partition instead of the distinct
values themselves. Theta sketches keep every hash until they hold
``2^lg_entries`` of them, so small cardinalities come out exact; beyond that
the relative standard error is about ``1 / sqrt(2^lg_entries)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# 2^16 retained hashes: exact below 65,536 distinct values, about 0.4% error above.
DISTINCT_ORDERS_LG_ENTRIES = 16
# 2^12 retained hashes: exact below 4,096 distinct values, about 1.6% error above.
# Visit days stay far below that (one value per calendar day), so they are exact.
PER_GROUP_LG_ENTRIES = 12
# 2^14 retained hashes for customers per product name: about 0.8% error, so a
# 5% bound holds with more than six standard errors of margin for every name.
PER_NAME_LG_ENTRIES = 14


def _theta_count(column, lg_entries: int):
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast("bigint")


def approx_distinct_orders(lines: DataFrame, lg_entries: int = DISTINCT_ORDERS_LG_ENTRIES) -> DataFrame:
    """Estimated number of distinct order ids. Columns: orders bigint."""
    return lines.agg(_theta_count("order_id", lg_entries).alias("orders"))


def approx_visit_days(purchases: DataFrame, lg_entries: int = PER_GROUP_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-null purchase days per customer (0 when none).

    Columns: customer_id string, visit_days bigint.
    """
    return purchases.groupBy("customer_id").agg(
        F.coalesce(_theta_count(F.unix_date("order_date"), lg_entries), F.lit(0)).cast("bigint").alias("visit_days")
    )


def approx_customers_per_product(
    lines: DataFrame, names: DataFrame, lg_entries: int = PER_NAME_LG_ENTRIES
) -> DataFrame:
    """Estimated distinct ordering customers per product name.

    Columns: pizza_name string, customers bigint.
    """
    named = lines.select("pizza_id", "customer_id").join(
        names.select("pizza_id", "pizza_name"), "pizza_id"
    )
    return named.groupBy("pizza_name").agg(_theta_count("customer_id", lg_entries).alias("customers"))
