"""Purchase reports: spend, visits, first-day items, favourites and product sales.

Inputs are the raw ``purchases`` (one row per unit bought; identical rows are
separate units) and ``menu`` (one row per product id) tables. Customer codes
are compared exactly as stored, so ``'GUEST'`` and ``'guest'`` are different
customers.

Scale notes. Menu lookups are broadcast joins on the product id (the menu is a
small catalog that Spark broadcasts by its size), so the purchase table is joined
where it is read and aggregated map-side before any shuffle. Reports that
look at one day per customer first collapse purchases to one row per
(customer, day, product) - a "basket" - so a customer holding a large share of
all rows is spread over its days instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import rounded_ratio
from orderlens.operators.common import nonempty_or_null


def daily_baskets(purchases: DataFrame) -> DataFrame:
    """Units per (customer_id, order_date, product_id); NULL keys are kept."""
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("units")
    )


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spend per customer as ``'$'`` text; NULL when nothing is priced.

    Columns: customer_id string, total_spent string.
    """
    priced = purchases.select("customer_id", "product_id").join(
        menu.select("product_id", "price"),
        "product_id",
        "left",
    )
    return priced.groupBy("customer_id").agg(F.sum("price").alias("spent")).select(
        "customer_id",
        F.concat(F.lit("$"), F.col("spent").cast("string")).alias("total_spent"),
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-null purchase dates per customer (0 when all are NULL).

    Columns: customer_id string, visit_days bigint.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count("order_date").alias("visit_days"))


def first_purchase_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct (name, price) items bought on each customer's first purchase day.

    Names are listed in ascending order of the smallest product id giving the
    pair, then by name; NULL when no unit of that day is on the menu.
    Columns: customer_id string, first_order string.
    """
    per_day = (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.collect_set("product_id").alias("ids"))
    )
    # min_by keeps one candidate per customer per partition before shuffling.
    first_day = per_day.groupBy("customer_id").agg(
        F.min_by("ids", "order_date").alias("ids")
    )
    items = first_day.select("customer_id", F.explode_outer("ids").alias("product_id")).join(
        menu.select("product_id", "product_name", "price"),
        "product_id",
        "left",
    )
    pairs = items.groupBy("customer_id", "product_name", "price").agg(
        F.min("product_id").alias("first_id")
    )
    listed = pairs.groupBy("customer_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("product_name").isNotNull(),
                    F.struct(F.col("first_id"), F.col("product_name").alias("name")),
                )
            )
        ).alias("names")
    )
    return listed.select(
        "customer_id",
        nonempty_or_null(
            F.col("names"), F.array_join(F.col("names.name"), ", ")
        ).alias("first_order"),
    )


def _units_by_name(purchases: DataFrame, menu: DataFrame, *keys: str) -> DataFrame:
    """Units on the menu per ``keys`` + product_name, with the smallest product id."""
    counted = purchases.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("units"))
    named = counted.join(menu.select("product_id", "product_name"), "product_id")
    return named.groupBy(*keys, "product_name").agg(
        F.sum("units").alias("units"), F.min("product_id").alias("first_id")
    )


def top_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The most purchased product name(s), ties going to the smaller name.

    Columns: product_name string, times_ordered bigint. ``k`` rows at most.
    """
    by_name = _units_by_name(purchases, menu)
    return (
        by_name.orderBy(F.col("units").desc(), F.col("product_name").asc())
        .limit(k)
        .select("product_name", F.col("units").alias("times_ordered"))
    )


def customer_favourites(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased names, ties listed together.

    Names are joined with ', ' in ascending order of their smallest product id.
    Columns: customer_id string, product_names string, times_ordered bigint.
    """
    by_name = _units_by_name(purchases, menu, "customer_id")
    top = by_name.withColumn(
        "rnk", F.rank().over(Window.partitionBy("customer_id").orderBy(F.col("units").desc()))
    ).where(F.col("rnk") == 1)
    return top.groupBy("customer_id").agg(
        F.array_join(
            F.array_sort(
                F.collect_list(F.struct("first_id", F.col("product_name").alias("name")))
            )["name"],
            ", ",
        ).alias("product_names"),
        F.max("units").alias("times_ordered"),
    )


def product_sales_summary(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and distinct buying customers per menu product name.

    Every name on the menu appears, with zeros when it never sold.
    Columns: product_name string, units bigint, revenue bigint, customers bigint.
    """
    counted = purchases.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("units")
    )
    named = counted.join(menu.select("product_id", "product_name", "price"), "product_id")
    per_customer = named.groupBy("product_name", "customer_id").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("price").cast("bigint") * F.col("units")).alias("revenue"),
    )
    per_name = per_customer.groupBy("product_name").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
    names = menu.select("product_name").distinct()
    return names.join(per_name, "product_name", "left").select(
        "product_name",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def customer_visit_gaps(purchases: DataFrame) -> DataFrame:
    """Visit days and the mean and longest gap between consecutive visit days.

    One row per customer with at least two distinct dated visit days. The
    mean gap is (last day - first day) / (visit days - 1), exact and rounded
    half away from zero to 2 decimals; the longest gap compares each visit day
    with the previous one over the customer's distinct days only, so the
    window never holds more than one row per customer and day.
    Columns: customer_id string, visit_days bigint, avg_gap_days decimal(12,2),
    max_gap_days int.
    """
    days = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff(F.col("order_date"), previous))
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("span"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_customer.where(F.col("visit_days") >= 2).select(
        "customer_id",
        "visit_days",
        rounded_ratio(F.col("span"), F.col("visit_days") - F.lit(1), 2).alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy again in later months.

    A customer's cohort is the month of the first dated purchase. Purchases are
    reduced to one row per customer and month before the cohorts are found, so a
    customer with many purchases is a handful of rows. One row per cohort and
    month in which any of its customers bought.
    Columns: cohort_month date, months_since int, cohort_size bigint,
    active_customers bigint, retention_pct decimal(5,2).
    """
    dated = purchases.where(F.col("order_date").isNotNull())
    months = dated.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        rounded_ratio(F.col("active_customers") * 100, F.col("cohort_size"), 2, precision=5).alias("retention_pct"),
    )
