"""Jobs that load, clean and report, writing each result as a catalog table.

Each job reads the raw Parquet tables from a folder given as an argument,
writes its tables into a catalog database (replacing earlier versions, so a
rerun leaves one copy) and returns a small DataFrame listing what it wrote
and the row count of each written table, read back from the table itself.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning, delivery, loyalty, orders, purchases, recipes, upsert
from orderlens.sources import (
    DELIVERY_TABLES,
    LOYALTY_TABLES,
    RAW_SCHEMAS,
    check_every_file,
    read_raw,
    read_raw_tables,
    save_table,
)
from orderlens.sources.shared import task_count

RAW_DATABASE = "orderlens_raw"
CLEAN_DATABASE = "orderlens_clean"
REPORTS_DATABASE = "orderlens_reports"
# Independent table writes submitted at once. Each write is a Spark job of its
# own; running a few side by side keeps executors busy while one job is in a
# small final stage or waiting on the catalog.
WRITE_PARALLELISM = 4


def _written(spark: SparkSession, entries: list[tuple[str, str]], label: str) -> DataFrame:
    """(name, qualified table) pairs to a (label, rows) DataFrame of table sizes."""
    counts = [(name, spark.table(table).count()) for name, table in entries]
    return spark.createDataFrame(counts, f"{label} string, rows bigint")


def _save_all(
    builds: dict[str, Callable[[], DataFrame]], database: str, parallelism: int = WRITE_PARALLELISM
) -> list[tuple[str, str]]:
    """Build and save each named DataFrame as ``database.name``, a few at a time.

    Returns (name, qualified table) in the order given. Any failed write
    raises after the others finish.
    """
    def one(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        return name, save_table(build(), database, name)

    if parallelism <= 1:
        return [one(item) for item in builds.items()]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, builds.items()))


def load_raw_tables(spark: SparkSession, base_dir: str, database: str = RAW_DATABASE) -> DataFrame:
    """Read the nine raw tables strictly and save each unchanged in ``database``.

    Fails if any file has a missing, undeclared or retyped column.
    Columns: table_name, rows.
    """
    for name in RAW_SCHEMAS:
        check_every_file(spark, base_dir, name)
    tables = read_raw_tables(spark, base_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    builds = {name: (lambda df=df: df) for name, df in tables.items()}
    return _written(spark, _save_all(builds, database), "table_name")


def write_clean_order_lines(
    spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE, buckets: int | None = None
) -> DataFrame:
    """Clean ``customer_orders`` and write it as ``clean_order_lines``; returns the table.

    The table is bucketed by order id, the key of every join between lines
    and deliveries, so reports reading it shuffle only the delivery side.
    """
    lines = read_raw(spark, base_dir, "customer_orders")
    cleaned = cleaning.clean_order_lines(lines)
    return spark.table(save_table(cleaned, database, "clean_order_lines", bucket_by="order_id", buckets=buckets))


def write_clean_deliveries(spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Type ``runner_orders`` into ``clean_deliveries`` and quarantine bad measures.

    Writes ``clean_deliveries`` (every input row) and ``clean_deliveries_quarantine``
    (one row per unparseable measure); returns the typed table.
    """
    raw = read_raw(spark, base_dir, "runner_orders")
    save_table(cleaning.delivery_quarantine(raw), database, "clean_deliveries_quarantine")
    return spark.table(save_table(cleaning.clean_deliveries(raw), database, "clean_deliveries"))


def write_order_line_problems(spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Write ``validate_order_lines`` as the ``order_line_problems`` quarantine table."""
    t = read_raw_tables(spark, base_dir, ("customer_orders", "pizza_names", "pizza_toppings"))
    problems = cleaning.validate_order_lines(t["customer_orders"], t["pizza_names"], t["pizza_toppings"])
    return spark.table(save_table(problems, database, "order_line_problems"))


def write_delivery_problems(spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Write ``validate_deliveries`` as the ``delivery_problems`` quarantine table."""
    t = read_raw_tables(spark, base_dir, ("runner_orders", "runners", "customer_orders"))
    problems = cleaning.validate_deliveries(t["runner_orders"], t["runners"], t["customer_orders"])
    return spark.table(save_table(problems, database, "delivery_problems"))


def write_purchase_problems(spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Write ``validate_purchases`` as the ``purchase_problems`` quarantine table."""
    t = read_raw_tables(spark, base_dir, LOYALTY_TABLES)
    problems = cleaning.validate_purchases(t["purchases"], t["menu"], t["members"])
    return spark.table(save_table(problems, database, "purchase_problems"))


def loyalty_reports(t: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The purchase and loyalty reports over raw ``purchases``, ``menu``, ``members``.

    ``member_baskets`` and ``member_purchase_rank`` may hold the results of these
    functions. The reports that build on them then use them in place of the purchases.
    """
    p, m, mem = t["purchases"], t["menu"], t["members"]
    baskets, ranked = t.get("member_baskets", p), t.get("member_purchase_rank", p)
    return {
        "customer_spend": lambda: purchases.customer_spend(p, m),
        "customer_visit_days": lambda: purchases.customer_visit_days(p),
        "first_purchase_items": lambda: purchases.first_purchase_items(p, m),
        "top_product": lambda: purchases.top_product(p, m),
        "customer_favourites": lambda: purchases.customer_favourites(p, m),
        "first_purchase_after_join": lambda: loyalty.first_purchase_after_join(mem, baskets, m),
        "last_purchase_before_join": lambda: loyalty.last_purchase_before_join(mem, baskets, m),
        "pre_membership_totals": lambda: loyalty.pre_membership_totals(mem, baskets, m),
        "loyalty_points": lambda: loyalty.loyalty_points(p, m),
        "promo_window_points": lambda: loyalty.promo_window_points(mem, baskets, m),
        "membership_status": lambda: loyalty.membership_status(ranked, mem, m),
        "member_purchase_rank": lambda: loyalty.member_purchase_rank(p, mem, m),
    }


def delivery_reports(t: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The order, courier and recipe reports over the six raw delivery tables."""
    co, ro, ru = t["customer_orders"], t["runner_orders"], t["runners"]
    pn, pr, pt = t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]
    return {
        "units_ordered": lambda: orders.units_ordered(co),
        "distinct_orders": lambda: orders.distinct_orders(co),
        "deliveries_per_courier": lambda: orders.deliveries_per_courier(ro),
        "delivered_units_by_product": lambda: orders.delivered_units_by_product(co, ro, pn),
        "customer_product_mix": lambda: orders.customer_product_mix(co, pn),
        "largest_delivered_order": lambda: orders.largest_delivered_order(co, ro),
        "modified_units_by_customer": lambda: orders.modified_units_by_customer(co, ro),
        "units_with_both_modifiers": lambda: orders.units_with_both_modifiers(co, ro),
        "units_by_hour": lambda: orders.units_by_hour(co),
        "units_by_weekday": lambda: orders.units_by_weekday(co),
        "weekly_signups": lambda: delivery.weekly_signups(ru),
        "avg_pickup_minutes": lambda: delivery.avg_pickup_minutes(co, ro),
        "prep_time_by_order_size": lambda: delivery.prep_time_by_order_size(co, ro),
        "avg_distance_by_customer": lambda: delivery.avg_distance_by_customer(co, ro),
        "delivery_duration_range": lambda: delivery.delivery_duration_range(ro),
        "delivery_speed": lambda: delivery.delivery_speed(ro, co),
        "courier_success_rate": lambda: delivery.courier_success_rate(ro),
        "standard_components": lambda: recipes.standard_components(pr, pt, pn),
        "top_extra": lambda: recipes.top_extra(co, pt),
        "top_exclusion": lambda: recipes.top_exclusion(co, pt),
        "order_line_labels": lambda: recipes.order_line_labels(co, pn, pt),
        "line_components": lambda: recipes.line_components(co, pn, pr, pt),
    }


def _parse_once(runner_orders: DataFrame, database: str, name: str, tasks: int, distinct: bool = True) -> DataFrame:
    """Write the parsed deliveries by order id into ``tasks`` buckets; returns the table.

    With the order lines in as many buckets, the reports join both without a shuffle.
    Rows that can't repeat need no ``distinct``.
    """
    parsed = delivery.parsed_deliveries(runner_orders, distinct, tasks=tasks)
    return parsed.sparkSession.table(save_table(parsed, database, name, bucket_by="order_id", buckets=tasks))


def run_loyalty_reports(spark: SparkSession, base_dir: str, database: str = REPORTS_DATABASE) -> DataFrame:
    """Run every purchase and loyalty report and write each as a table.

    What several reports build on is written first: the members' baskets, by customer,
    and the ranked purchases, which are a report themselves.
    Columns: report string, rows bigint (row count of the written table).
    """
    t = read_raw_tables(spark, base_dir, LOYALTY_TABLES)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    baskets = save_table(loyalty.member_baskets(t["members"], t["purchases"]), database,
                         "member_baskets", bucket_by="customer_id", buckets=task_count(t["purchases"]))
    ranked = save_table(loyalty_reports(t)["member_purchase_rank"](), database, "member_purchase_rank")
    reports = loyalty_reports({**t, "member_baskets": spark.table(baskets), "member_purchase_rank": spark.table(ranked)})
    del reports["member_purchase_rank"]
    return _written(spark, [*_save_all(reports, database), ("member_purchase_rank", ranked)], "report")


def run_delivery_reports(
    spark: SparkSession,
    base_dir: str,
    database: str = REPORTS_DATABASE,
    clean_database: str = CLEAN_DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Clean the raw order and delivery tables, then run and write every report.

    The cleaned lines, typed deliveries and quarantine are written first. The
    cleaned lines are bucketed by order id and the reports read them: they
    read missing modifier lists the same way the cleaning writes them, and
    their order-id joins and groupings don't shuffle them again. The same holds
    for the deliveries, which are parsed once for all reports after repeated
    rows are judged on the raw text. Columns: report string, rows bigint.
    """
    t = read_raw_tables(spark, base_dir, DELIVERY_TABLES)
    for db in (clean_database, database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    tasks = buckets or task_count(t["customer_orders"])
    lines = save_table(cleaning.clean_order_lines(t["customer_orders"]), clean_database,
                       "clean_order_lines", bucket_by="order_id", buckets=tasks)
    cleaned = {
        "clean_deliveries_quarantine": lambda: cleaning.delivery_quarantine(t["runner_orders"]),
        "clean_deliveries": lambda: cleaning.clean_deliveries(t["runner_orders"]),
    }
    written = [("clean_order_lines", lines)] + _save_all(cleaned, clean_database)
    deliveries = _parse_once(t["runner_orders"], clean_database, "first_deliveries_by_order", tasks)
    inputs = {**t, "customer_orders": spark.table(lines), "runner_orders": deliveries}
    written += _save_all(delivery_reports(inputs), database)
    return _written(spark, written, "report")


def merge_deliveries(
    spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE, table: str = "current_deliveries"
) -> DataFrame:
    """Merge the delivery records and the feed of later changes into ``table``.

    The table keeps one current row per order with the number of its last change,
    which is NULL for records of ``runner_orders``, as these come before all changes.
    The result is written as a new version while the current one stays in place, so a
    stop at any point leaves a whole table. Returns the table.
    """
    qualified = f"`{database}`.`{table}`"
    current = spark.table(qualified) if spark.catalog.tableExists(f"{database}.{table}") else None
    merged = upsert.upsert_deliveries(current, _change_feed(spark, base_dir))
    return spark.table(save_table(merged, database, table))


def write_delivery_history(spark: SparkSession, base_dir: str, database: str = CLEAN_DATABASE) -> DataFrame:
    """Write every version of each delivery record as ``delivery_history``; returns the table."""
    history = upsert.delivery_history(_change_feed(spark, base_dir))
    return spark.table(save_table(history, database, "delivery_history"))


def _change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert.change_feed(read_raw(spark, base_dir, "runner_orders"), read_raw(spark, base_dir, "delivery_changes"))


# Reports that corrected delivery records can change.
REFRESHED_REPORTS = (
    "deliveries_per_courier",
    "delivered_units_by_product",
    "largest_delivered_order",
    "modified_units_by_customer",
    "units_with_both_modifiers",
    "avg_pickup_minutes",
    "prep_time_by_order_size",
    "avg_distance_by_customer",
    "delivery_duration_range",
    "delivery_speed",
    "courier_success_rate",
)


def refresh_delivery_reports(
    spark: SparkSession,
    base_dir: str,
    database: str = REPORTS_DATABASE,
    clean_database: str = CLEAN_DATABASE,
    table: str = "current_deliveries",
) -> DataFrame:
    """Merge corrected delivery records, write the reports anew, and count what changed in each.

    A report's new rows are compared with those that the first records alone give, over
    all columns, where repeated rows pair off one to one. The cleaned lines and both sets
    of deliveries are written by order id first, so the reports neither parse nor shuffle
    them again each time.
    Columns: report string, rows bigint, rows_new bigint, rows_gone bigint.
    """
    current = upsert.as_raw_text(merge_deliveries(spark, base_dir, clean_database, table))
    t = {name: read_raw(spark, base_dir, name) for name in ("customer_orders", "runner_orders", "pizza_names")}
    tasks = task_count(t["customer_orders"])
    t["customer_orders"] = spark.table(
        save_table(cleaning.clean_order_lines(t["customer_orders"]), clean_database, "clean_order_lines", bucket_by="order_id", buckets=tasks)
    )
    first = _parse_once(t["runner_orders"], clean_database, "first_deliveries_by_order", tasks)
    latest = _parse_once(current, clean_database, "current_deliveries_by_order", tasks, distinct=False)
    rest = dict.fromkeys(DELIVERY_TABLES)
    before, after = (delivery_reports({**rest, **t, "runner_orders": rows}) for rows in (first, latest))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def refresh(name: str) -> tuple[str, int, int, int]:
        new = spark.table(save_table(after[name](), database, name))
        sides = new.withColumn("side", F.lit(1)).unionByName(before[name]().withColumn("side", F.lit(-1)))
        surplus = sides.groupBy(*new.columns).agg(F.sum("side").alias("more"), F.count(F.when(F.col("side") > 0, 1)).alias("rows"))
        counts = surplus.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("rows", F.greatest("more", F.lit(0)), F.greatest(-F.col("more"), F.lit(0)))])
        return name, *counts.first()

    with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
        changes = list(pool.map(refresh, REFRESHED_REPORTS))
    return spark.createDataFrame(changes, "report string, rows bigint, rows_new bigint, rows_gone bigint")


def write_delivery_time_percentiles(spark: SparkSession, base_dir: str, database: str = REPORTS_DATABASE) -> DataFrame:
    """Write the hourly delivery time sketches and the percentiles that they give; returns the latter.

    ``hourly_delivery_times`` answers any longer period without the deliveries.
    """
    hourly = spark.table(save_table(delivery.hourly_delivery_times(read_raw(spark, base_dir, "runner_orders")), database, "hourly_delivery_times"))
    return spark.table(save_table(delivery.delivery_time_percentiles(hourly), database, "delivery_time_percentiles"))
