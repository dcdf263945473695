"""Courier and delivery reports: waits, distances, durations, speeds and success.

Delivery rows come from the raw ``runner_orders`` table, or from
``parsed_deliveries`` where a job shares them between reports. Unless a report says
otherwise, exact repeated rows (re-sent copies) count once, and the text
measures are parsed as the cleaning job does: ``'null'`` is NULL, unit
suffixes are stripped and anything still unparseable is NULL.

Averages are computed exactly from integer sums and rounded half away from
zero (``orderlens.functions.numeric``); the minute *field* of a wait (what SQL
``EXTRACT(MINUTE ...)`` returns) and the *elapsed* minutes are both offered.

Scale notes. Lines are collapsed to (order, time) or (order, customer) counts
before they meet delivery rows, so the order-id shuffle carries one row per
group instead of one per unit. Per-courier statistics are built from sums, and
the delivery sequence used by ``courier_speed_trend`` is numbered per
(courier, hour) block and offset by a running count over blocks, so a courier
with a large share of all deliveries never has to be sorted in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import (
    elapsed_minutes,
    is_delivered,
    minute_field,
    parse_distance,
    parse_duration,
    parse_pickup,
    round_half_away,
    rounded_ratio,
    seconds_between,
    week_block,
)
from orderlens.operators.orders import order_facts
from orderlens.sources.shared import task_count


def distinct_by_order(runner_orders: DataFrame, lines: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Raw delivery rows with exact repeats removed, clustered by order id.

    Repeats share their order id, so one shuffle by order id serves both their
    removal and the order-id joins and groupings that follow. Where order
    ``lines`` are joined next, their number decides into how many tasks, unless
    ``tasks`` gives it.
    """
    tasks = tasks or task_count(runner_orders if lines is None else lines)
    return runner_orders.repartition(tasks, "order_id").distinct()


def _is_parsed(deliveries: DataFrame) -> bool:
    return "delivered" in deliveries.columns


def parsed_deliveries(
    runner_orders: DataFrame, distinct: bool = True, lines: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Delivery rows with typed measures and a delivered flag.

    Rows that this function returned before are taken as they are. A job can thus
    parse the deliveries once and give them to several reports.
    Columns: order_id, runner_id, pickup_time timestamp_ntz, distance
    decimal(12,3), duration int, cancellation (raw), delivered boolean.
    """
    if _is_parsed(runner_orders):
        return runner_orders
    rows = distinct_by_order(runner_orders, lines, tasks) if distinct else runner_orders
    return rows.select(
        "order_id",
        "runner_id",
        parse_pickup("pickup_time").alias("pickup_time"),
        parse_distance("distance").alias("distance"),
        parse_duration("duration").alias("duration"),
        "cancellation",
        is_delivered("cancellation").alias("delivered"),
    )


def _km_thousandths(c: Column) -> Column:
    """Kilometres as whole metres (bigint), exact for ``decimal(12,3)``."""
    return (c * F.lit(1000)).cast("bigint")


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Registrations per 7-day block from 1 January, years merged (not ISO weeks).

    Columns: week int, signups bigint.
    """
    return (
        runners.distinct()
        .groupBy(week_block(F.col("registration_date")).alias("week"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def _wait(kind: str, start: Column, end: Column) -> Column:
    if kind == "field":
        return minute_field(start, end)
    if kind == "elapsed":
        return elapsed_minutes(start, end)
    raise ValueError(f"unknown wait kind {kind!r}; use 'field' or 'elapsed'")


def _picked_up(runner_orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        parsed_deliveries(runner_orders, lines=lines)
        .where(F.col("pickup_time").isNotNull())
        .select("order_id", "runner_id", "pickup_time")
    )


def _line_pairs(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """(order, time) line counts paired with each picked-up delivery row of the order."""
    timed = (
        lines.where(F.col("order_time").isNotNull())
        .groupBy("order_id", "order_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return timed.join(_picked_up(runner_orders, lines), "order_id")


def avg_pickup_minutes(lines: DataFrame, runner_orders: DataFrame, wait: str = "field") -> DataFrame:
    """Mean wait from order to pickup per courier, weighted by units.

    ``wait='field'`` uses the minute field of the difference (75 min gives
    15); ``wait='elapsed'`` uses whole elapsed minutes (75 min gives 75).
    Columns: runner_id bigint, avg_pickup_minutes int.
    """
    pairs = _line_pairs(lines, runner_orders).withColumn(
        "w", _wait(wait, F.col("order_time"), F.col("pickup_time"))
    )
    sums = pairs.groupBy("runner_id").agg(
        F.sum(F.col("w") * F.col("n")).alias("total"), F.sum("n").alias("n")
    )
    return sums.select(
        "runner_id",
        round_half_away(F.col("total"), F.col("n")).cast("int").alias("avg_pickup_minutes"),
    )


def avg_pickup_elapsed_minutes(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """``avg_pickup_minutes`` on elapsed minutes, so waits over an hour count in full."""
    return avg_pickup_minutes(lines, runner_orders, wait="elapsed")


def avg_pickup_minutes_by_order(lines: DataFrame, runner_orders: DataFrame, wait: str = "field") -> DataFrame:
    """Mean pickup wait per courier with each delivery row of an order weighted once.

    The order time is the earliest non-null time among its lines.
    Columns: runner_id bigint, avg_pickup_minutes int.
    """
    orders = order_facts(lines).where(F.col("order_time").isNotNull()).select("order_id", "order_time")
    pairs = orders.join(_picked_up(runner_orders, lines), "order_id").withColumn(
        "w", _wait(wait, F.col("order_time"), F.col("pickup_time"))
    )
    sums = pairs.groupBy("runner_id").agg(
        F.sum("w").alias("total"), F.count(F.lit(1)).alias("n")
    )
    return sums.select(
        "runner_id",
        round_half_away(F.col("total"), F.col("n")).cast("int").alias("avg_pickup_minutes"),
    )


def prep_time_by_order_size(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per picked-up order and wait: units, wait (minute field) and minutes per unit.

    Columns: order_id bigint, units bigint, wait_minutes int, minutes_per_unit int.
    """
    pairs = _line_pairs(lines, runner_orders).withColumn(
        "wait_minutes", minute_field(F.col("order_time"), F.col("pickup_time"))
    )
    grouped = pairs.groupBy("order_id", "wait_minutes").agg(F.sum("n").alias("units"))
    return grouped.select(
        "order_id",
        "units",
        "wait_minutes",
        round_half_away(F.col("wait_minutes"), F.col("units")).cast("int").alias("minutes_per_unit"),
    )


def prep_time_correlation(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Pearson correlation of units against wait over ``prep_time_by_order_size`` rows.

    NULL with fewer than two rows or a constant column.
    Columns: orders bigint, correlation double.
    """
    rows = prep_time_by_order_size(lines, runner_orders)
    stats = rows.agg(
        F.count(F.lit(1)).alias("orders"),
        F.corr(F.col("units").cast("double"), F.col("wait_minutes").cast("double")).alias("r"),
        F.stddev_pop("units").alias("su"),
        F.stddev_pop("wait_minutes").alias("sw"),
    )
    valid = (F.col("orders") >= 2) & (F.col("su") > 0) & (F.col("sw") > 0)
    return stats.select(
        "orders",
        F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))).alias("correlation"),
    )


def prep_time_model(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Least-squares line ``wait = intercept + slope * units`` over picked-up orders.

    Training rows are (order, elapsed wait) groups with units as in
    ``prep_time_by_order_size``; the wait is elapsed seconds / 60, not
    truncated, and negative waits are left out. NULL coefficients when fewer
    than two distinct unit values.
    Columns: rows bigint, intercept double, slope double, r2 double.
    """
    pairs = _line_pairs(lines, runner_orders).withColumn(
        "wait", seconds_between(F.col("order_time"), F.col("pickup_time")) / F.lit(60.0)
    )
    training = (
        pairs.where(F.col("wait") >= 0)
        .groupBy("order_id", "wait")
        .agg(F.sum("n").cast("double").alias("units"))
    )
    fit = training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_intercept("wait", "units").alias("intercept"),
        F.regr_slope("wait", "units").alias("slope"),
        F.regr_r2("wait", "units").alias("r2"),
        (F.min("units") < F.max("units")).alias("varies"),
    )
    ok = F.coalesce(F.col("varies"), F.lit(False))
    return fit.select(
        "rows",
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def order_deliveries(runner_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with delivery rows: delivered flag and distance sums.

    ``delivered`` is true when any row succeeded; ``dist_m`` sums the parsed
    distances (in metres) of the order's distinct rows that have one and
    ``dist_rows`` counts those rows. Grouping by order id reuses the order-id
    shuffle that removes repeated rows.
    """
    rows = parsed_deliveries(runner_orders, lines=lines)
    known = F.col("distance").isNotNull()
    return rows.groupBy("order_id").agg(
        F.max("delivered").alias("delivered"),
        F.sum(F.when(known, _km_thousandths(F.col("distance")))).alias("dist_m"),
        F.count(F.when(known, F.lit(1))).alias("dist_rows"),
    )


def average_km(total_m: Column, rows: Column) -> Column:
    """Mean kilometres from a sum of metres over ``rows``, 2 decimals; NULL without rows."""
    return F.when(rows > 0, rounded_ratio(total_m, rows * F.lit(1000), 2))


def avg_distance_by_customer(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, weighted by units, 2 decimals.

    Each line pairs with every distinct delivery row of its order that has a
    distance; the sums per order make that one join row per order.
    Columns: customer_id bigint, avg_distance_km decimal(12,2).
    """
    counted = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.join(order_deliveries(runner_orders, lines).where(F.col("dist_rows") > 0), "order_id")
    sums = pairs.groupBy("customer_id").agg(
        F.sum(F.col("dist_m") * F.col("n")).alias("total"),
        F.sum(F.col("dist_rows") * F.col("n")).alias("rows"),
    )
    return sums.select("customer_id", average_km(F.col("total"), F.col("rows")).alias("avg_distance_km"))


def avg_distance_by_customer_per_order(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer with each delivery row counted once.

    Columns: customer_id bigint, avg_distance_km decimal(12,2).
    """
    customer_orders = lines.select("order_id", "customer_id").distinct()
    pairs = customer_orders.join(order_deliveries(runner_orders, lines).where(F.col("dist_rows") > 0), "order_id")
    sums = pairs.groupBy("customer_id").agg(
        F.sum("dist_m").alias("total"), F.sum("dist_rows").alias("rows")
    )
    return sums.select("customer_id", average_km(F.col("total"), F.col("rows")).alias("avg_distance_km"))


def delivery_duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest parsed duration over all rows, and their difference.

    Columns: longest_minutes int, shortest_minutes int, range_minutes int.
    """
    durations = parsed_deliveries(runner_orders, distinct=False).select(F.col("duration").alias("d"))
    return durations.agg(F.max("d").alias("hi"), F.min("d").alias("lo")).select(
        F.col("hi").alias("longest_minutes"),
        F.col("lo").alias("shortest_minutes"),
        (F.col("hi").cast("bigint") - F.col("lo")).try_cast("int").alias("range_minutes"),
    )


def delivery_speed(runner_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """km/h of each delivered delivery row, hours rounded to 2 decimals first.

    20 km in 32 minutes gives 0.53 hours and 37.74 km/h. Speed is NULL when a
    measure is missing or the rounded hours are 0.
    Columns: runner_id, order_id, order_time, distance decimal(12,3),
    duration_hours decimal(10,2), speed_kmh decimal(12,2).
    """
    delivered = parsed_deliveries(runner_orders, lines=lines).where(F.col("delivered"))
    orders = order_facts(lines).select("order_id", "order_time")
    joined = delivered.join(orders, "order_id")
    # Hours in hundredths, rounded first; speed in hundredths of km/h is then
    # metres * 10 / hundredths-of-hours, rounded again.
    hundredths = round_half_away(F.col("duration").cast("bigint") * F.lit(100), F.lit(60))
    with_hours = joined.withColumn("hours_h", hundredths)
    speed = rounded_ratio(_km_thousandths(F.col("distance")), F.col("hours_h") * F.lit(10), 2)
    return with_hours.select(
        "runner_id", "order_id", "order_time", "distance",
        (F.col("hours_h").cast("decimal(10,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)").alias("duration_hours"),
        speed.alias("speed_kmh"),
    )


def courier_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Delivered share of each courier's distinct rows as a whole percentage.

    Columns: runner_id bigint, success_pct int.
    """
    rows = runner_orders if _is_parsed(runner_orders) else runner_orders.distinct()
    counts = rows.groupBy("runner_id").agg(
        F.count(F.when(is_delivered("cancellation"), F.lit(1))).alias("ok"),
        F.count(F.lit(1)).alias("n"),
    )
    return counts.select(
        "runner_id",
        round_half_away(F.col("ok") * F.lit(100), F.col("n")).cast("int").alias("success_pct"),
    )


def courier_scorecard(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per courier: registration, assignments, deliveries, rates and averages.

    Aggregates per (courier, order) first, then per courier, so distinct
    order counts need no expansion of the data.
    Columns: runner_id, registration_date, assigned, delivered, success_pct,
    avg_distance_km decimal(12,2), avg_duration_min decimal(12,2).
    """
    rows = parsed_deliveries(runner_orders).where(F.col("runner_id").isNotNull())
    ok = F.col("delivered")
    per_order = rows.groupBy("runner_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(ok, F.lit(1))).alias("ok"),
        F.sum(F.when(ok, _km_thousandths(F.col("distance")))).alias("dist"),
        F.count(F.when(ok, F.col("distance"))).alias("dist_n"),
        F.sum(F.when(ok, F.col("duration").cast("bigint"))).alias("dur"),
        F.count(F.when(ok, F.col("duration"))).alias("dur_n"),
    )
    per_runner = per_order.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count(F.when(F.col("ok") > 0, F.lit(1))).alias("delivered"),
        F.sum("ok").alias("ok"),
        F.sum("n").alias("n"),
        F.sum("dist").alias("dist"),
        F.sum("dist_n").alias("dist_n"),
        F.sum("dur").alias("dur"),
        F.sum("dur_n").alias("dur_n"),
    )
    registered = (
        runners.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.min("registration_date").alias("registration_date"))
    )
    joined = registered.join(per_runner, "runner_id", "full")
    return joined.select(
        "runner_id",
        "registration_date",
        F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        round_half_away(F.col("ok") * F.lit(100), F.col("n")).cast("int").alias("success_pct"),
        rounded_ratio(F.col("dist"), F.col("dist_n") * F.lit(1000), 2).alias("avg_distance_km"),
        rounded_ratio(F.col("dur"), F.col("dur_n"), 2).alias("avg_duration_min"),
    )


def courier_speed_trend(runner_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Least-squares slope of delivery speed against each courier's delivery number.

    Deliveries are the ``delivery_speed`` rows with a speed and a courier,
    numbered 1, 2, 3 per courier by order time (NULL last), order id, then
    speed. The slope uses exact sums: with x the delivery number and n rows,
    slope = 6 * (2 * sum(x*y) - (n+1) * sum(y)) / (n * (n^2 - 1)).

    The numbering never sorts a courier in one task: rows are ranked inside
    (courier, hour) blocks, and each block is offset by the running count of
    the courier's earlier blocks.
    Columns: runner_id bigint, deliveries bigint, slope_kmh_per_delivery
    double, mean_speed_kmh double.
    """
    # speed_kmh is non-null exactly when distance is known and the rounded hours are not 0.
    speeds = delivery_speed(runner_orders, lines).where(
        F.col("distance").isNotNull() & (F.col("duration_hours") != 0) & F.col("runner_id").isNotNull()
    )
    block = speeds.withColumn("block", F.date_trunc("hour", F.col("order_time")))
    in_block = Window.partitionBy("runner_id", "block").orderBy(
        F.col("order_time").asc_nulls_last(), F.col("order_id"), F.col("speed_kmh")
    )
    local = block.withColumn("pos", F.row_number().over(in_block))
    blocks = local.groupBy("runner_id", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("speed_kmh").alias("sy"),
        F.sum(F.col("speed_kmh") * F.col("pos")).alias("sxy_local"),
    )
    earlier = Window.partitionBy("runner_id").orderBy(F.col("block").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    totals = offset.groupBy("runner_id").agg(
        F.sum("n").alias("n"),
        F.sum("sy").alias("sy"),
        F.sum(F.col("sxy_local") + F.col("offset") * F.col("sy")).alias("sxy"),
    )
    n = F.col("n").cast("double")
    numerator = (F.col("sxy") * 2 - (F.col("n") + 1) * F.col("sy")).cast("double") * 6.0
    return totals.select(
        "runner_id",
        F.col("n").alias("deliveries"),
        F.when(F.col("n") >= 2, numerator / (n * (n * n - 1.0))).alias("slope_kmh_per_delivery"),
        (F.col("sy").cast("double") / n).alias("mean_speed_kmh"),
    )


def order_summary(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One wide row per distinct delivery row of an order with lines.

    Orders with lines but no delivery row get one 'unassigned' row.
    Columns: order_id, customer_id, units, order_time, runner_id, status,
    pickup_time, wait_minutes int, distance decimal(12,3), duration int.
    """
    orders = order_facts(lines)
    deliveries = parsed_deliveries(runner_orders)
    joined = orders.join(deliveries, "order_id", "left")
    status = (
        F.when(F.col("delivered").isNull(), F.lit("unassigned"))
        .when(F.col("delivered"), F.lit("delivered"))
        .otherwise(F.lit("cancelled"))
    )
    return joined.select(
        "order_id", "customer_id", "units", "order_time", "runner_id",
        status.alias("status"),
        "pickup_time",
        elapsed_minutes(F.col("order_time"), F.col("pickup_time")).alias("wait_minutes"),
        "distance", "duration",
    )


def customer_delivery_times(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer: delivered deliveries and the mean and longest time from order to door.

    A delivery counts when its row succeeded and has a pickup time and a
    duration, and its order has a known order time (the earliest among its
    lines). Time to door is the seconds from order time to pickup plus the
    duration; each distinct delivery row counts once for every customer with
    a line in the order. The mean is exact, in minutes rounded half away from
    zero to 2 decimals; the longest is in whole minutes, truncated. Order
    facts, delivery rows and the (customer, order) pairs all meet on order id.
    Columns: customer_id bigint, deliveries bigint, avg_minutes_to_door
    decimal(12,2), max_minutes_to_door int.
    """
    orders = order_facts(lines).where(F.col("order_time").isNotNull()).select("order_id", "order_time")
    delivered = parsed_deliveries(runner_orders).where(
        F.col("delivered") & F.col("pickup_time").isNotNull() & F.col("duration").isNotNull()
    )
    door = delivered.join(orders, "order_id").select(
        "order_id",
        (seconds_between(F.col("order_time"), F.col("pickup_time")) + F.col("duration").cast("bigint") * 60)
        .alias("secs"),
    )
    customers = lines.select("order_id", "customer_id").distinct()
    per_customer = customers.join(door, "order_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("secs").alias("total"),
        F.max("secs").alias("longest"),
    )
    return per_customer.select(
        "customer_id",
        "deliveries",
        rounded_ratio(F.col("total"), F.col("deliveries") * F.lit(60), 2).alias("avg_minutes_to_door"),
        F.call_function("div", F.col("longest"), F.lit(60)).try_cast("int").alias("max_minutes_to_door"),
    )


def peak_deliveries_under_way(runner_orders: DataFrame) -> DataFrame:
    """Per day, the most deliveries under way at one moment, and the first moment that reaches it.

    A delivery is under way from its pickup until its duration has passed, the
    end excluded. Pickups and ends are counted by moment and summed up within
    each day; deliveries still running at midnight come from a running total of
    the days' net changes.
    Columns: day date, peak bigint, peak_time timestamp_ntz.
    """
    under_way = parsed_deliveries(runner_orders).where(
        F.col("delivered") & F.col("pickup_time").isNotNull() & (F.col("duration") > 0)
    )
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    changes = under_way.select(
        F.inline(F.array(
            F.struct(F.col("pickup_time").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
            F.struct(end.alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
        ))
    )
    moments = changes.groupBy(F.to_date("moment").alias("day"), "moment").agg(
        F.sum("started").alias("started"), (F.sum("started") - F.sum("ended")).alias("change")
    )
    # One row per calendar day, so a single task can add them up.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried")
    )
    within_day = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    counted = moments.withColumn("running", within_day).where(F.col("started") > 0).join(carried, "day")
    busiest = F.min(F.struct((-F.col("running") - F.col("carried")).alias("negated"), F.col("moment")))
    return counted.groupBy("day").agg(busiest.alias("busiest")).select(
        "day", (-F.col("busiest.negated")).alias("peak"), F.col("busiest.moment").alias("peak_time")
    )


PERIODS = ("hour", "day", "week")
SKETCH_SIZE = 1000
"""Keeps the share of deliveries at or below a stated time within 0.01 of the asked one.

Up to about so many deliveries a sketch is exact; beyond, its error is about 0.003.
"""


def hourly_delivery_times(runner_orders: DataFrame) -> DataFrame:
    """A quantile sketch of the delivery minutes of each courier and hour of pickup.

    Sketches merge, so any longer period can be answered from these rows alone.
    Columns: runner_id bigint, hour timestamp_ntz, deliveries bigint, minutes binary.
    """
    delivered = parsed_deliveries(runner_orders).where(
        F.col("delivered") & F.col("pickup_time").isNotNull() & F.col("duration").isNotNull()
    )
    minutes = F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), SKETCH_SIZE)
    return (
        delivered.groupBy("runner_id", F.window("pickup_time", "1 hour")["start"].alias("hour"))
        .agg(F.count(F.lit(1)).alias("deliveries"), minutes.alias("minutes"))
    )


def delivery_time_percentiles(hourly: DataFrame) -> DataFrame:
    """Median and slow-end delivery minutes per courier for each hour, day and week.

    ``hourly`` holds the rows of ``hourly_delivery_times``. Weeks are seven-day blocks
    counted from 1 January, as in ``weekly_signups``.
    Columns: runner_id bigint, period string, period_start timestamp_ntz, deliveries
    bigint, median_minutes double, p90_minutes double.
    """
    day = F.to_date("hour")
    week = F.date_add(F.trunc(day, "year"), (week_block(day) - 1) * 7)
    starts = {"hour": F.col("hour"), "day": day.cast("timestamp_ntz"), "week": week.cast("timestamp_ntz")}
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), starts[p].alias("period_start")) for p in PERIODS]))
    merged = (
        hourly.select("runner_id", "deliveries", "minutes", periods.alias("p"))
        .groupBy("runner_id", "p.period", "p.period_start")
        .agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_bigint("minutes", SKETCH_SIZE).alias("minutes"))
    )
    share = lambda p: F.kll_sketch_get_quantile_bigint("minutes", F.lit(p)).cast("double")
    return merged.select(
        "runner_id", "period", "period_start", "deliveries", share(0.5).alias("median_minutes"), share(0.9).alias("p90_minutes")
    )
