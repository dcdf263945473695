"""Independent SQL statements of what the reports return, for checking them.

Each constant is DuckDB SQL over the raw tables registered as views under
their own names (``purchases``, ``menu``, ``members``, ``runners``,
``customer_orders``, ``runner_orders``, ``pizza_names``, ``pizza_recipes``,
``pizza_toppings``). They are written from the report definitions, not from
the Spark code, and use integer arithmetic for every rounding so both engines
agree to the last digit. The tests run each one next to its report.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Shared fragments
# ---------------------------------------------------------------------------

# A delivery row succeeded when its cancellation is NULL, 'null' or ''.
_DELIVERED = "(cancellation IS NULL OR cancellation = 'null' OR cancellation = '')"

# Measure parsing: 'null' is missing, unit suffixes are trimmed as character sets.
_PICKUP = "TRY_CAST(trim(NULLIF(pickup_time, 'null')) AS TIMESTAMP)"
_DISTANCE = (
    "TRY_CAST(trim(CASE WHEN NULLIF(distance, 'null') LIKE '%km' THEN trim(distance, 'km') "
    "ELSE NULLIF(distance, 'null') END) AS DECIMAL(12,3))"
)
_DURATION = (
    "TRY_CAST(trim(CASE "
    "WHEN NULLIF(duration, 'null') LIKE '%mins' THEN trim(duration, 'mins') "
    "WHEN NULLIF(duration, 'null') LIKE '%minute' THEN trim(duration, 'minute') "
    "WHEN NULLIF(duration, 'null') LIKE '%minutes' THEN trim(duration, 'minutes') "
    "ELSE NULLIF(duration, 'null') END) AS INTEGER)"
)

# Distinct raw delivery rows with parsed measures.
_PARSED = f"""
    SELECT order_id, runner_id, {_PICKUP} AS pickup, {_DISTANCE} AS distance,
           {_DURATION} AS duration, cancellation, {_DELIVERED} AS delivered
    FROM (SELECT DISTINCT * FROM runner_orders)
"""


def _empty(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {col} = 'null' THEN '' ELSE {col} END)"


def _ids(col: str) -> str:
    """Integer ids of a comma separated list, in order, non-integers skipped."""
    return (
        f"list_transform(list_filter(list_transform(string_split({_empty(col)}, ','), lambda x: trim(x)), "
        f"lambda x: regexp_full_match(x, '-?[0-9]+')), lambda x: CAST(x AS BIGINT))"
    )


def _round(num: str, den: str) -> str:
    """num / den rounded half away from zero, exactly, for den > 0."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _secs(start: str, end: str) -> str:
    diff = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(sign({diff}) * (abs({diff}) // 1000000))"


def _minute_field(start: str, end: str) -> str:
    s = _secs(start, end)
    return f"(sign({s}) * ((abs({s}) // 60) % 60))"


def _elapsed(start: str, end: str) -> str:
    s = _secs(start, end)
    return f"(sign({s}) * (abs({s}) // 60))"


def _hundredths(expr: str) -> str:
    return f"CAST(({expr}) * 0.01 AS DECIMAL(12,2))"


_JOIN_DATES = """
    SELECT customer_id, min(join_date) AS join_date FROM members
    WHERE join_date IS NOT NULL GROUP BY customer_id
"""

# ---------------------------------------------------------------------------
# Purchases and loyalty
# ---------------------------------------------------------------------------

CUSTOMER_SPEND = """
SELECT p.customer_id, '$' || CAST(CAST(sum(m.price) AS BIGINT) AS VARCHAR) AS total_spent
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

CUSTOMER_VISIT_DAYS = """
SELECT customer_id, count(DISTINCT order_date) AS visit_days FROM purchases GROUP BY customer_id
"""

FIRST_PURCHASE_ITEMS = """
WITH firsts AS (
    SELECT customer_id, min(order_date) AS d FROM purchases
    WHERE order_date IS NOT NULL GROUP BY customer_id
), pairs AS (
    SELECT f.customer_id, m.product_name, m.price, min(m.product_id) AS first_id
    FROM firsts f JOIN purchases p ON p.customer_id = f.customer_id AND p.order_date = f.d
    JOIN menu m ON m.product_id = p.product_id
    GROUP BY f.customer_id, m.product_name, m.price
), listed AS (
    SELECT customer_id, string_agg(product_name, ', ' ORDER BY first_id, product_name) AS first_order
    FROM pairs GROUP BY customer_id
)
SELECT f.customer_id, l.first_order FROM firsts f LEFT JOIN listed l USING (customer_id)
"""

TOP_PRODUCT = """
SELECT m.product_name, count(*) AS times_ordered
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
ORDER BY times_ordered DESC, m.product_name ASC
LIMIT 1
"""

CUSTOMER_FAVOURITES = """
WITH counts AS (
    SELECT p.customer_id, m.product_name, count(*) AS n, min(m.product_id) AS first_id
    FROM purchases p JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id, m.product_name
), best AS (
    SELECT customer_id, max(n) AS n FROM counts GROUP BY customer_id
)
SELECT c.customer_id, string_agg(c.product_name, ', ' ORDER BY c.first_id) AS product_names,
       b.n AS times_ordered
FROM counts c JOIN best b ON c.customer_id = b.customer_id AND c.n = b.n
GROUP BY c.customer_id, b.n
"""

PRODUCT_SALES_SUMMARY = """
WITH sold AS (
    SELECT m.product_name, count(*) AS units, sum(m.price) AS revenue,
           count(DISTINCT p.customer_id) AS customers
    FROM purchases p JOIN menu m ON p.product_id = m.product_id
    GROUP BY m.product_name
)
SELECT n.product_name, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
       CAST(coalesce(s.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(s.customers, 0) AS BIGINT) AS customers
FROM (SELECT DISTINCT product_name FROM menu) n LEFT JOIN sold s USING (product_name)
"""

_POINTS_RATE = "(CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END)"

LOYALTY_POINTS = f"""
SELECT p.customer_id, CAST(sum(m.price * {_POINTS_RATE}) AS BIGINT) AS points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

CUSTOMER_LOYALTY_SUMMARY = f"""
WITH j AS ({_JOIN_DATES}),
prof AS (
    SELECT p.customer_id, count(*) AS units, CAST(coalesce(sum(m.price), 0) AS BIGINT) AS spend,
           count(DISTINCT p.order_date) AS visit_days,
           CAST(coalesce(sum(m.price * {_POINTS_RATE}), 0) AS BIGINT) AS points
    FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
    GROUP BY p.customer_id
)
SELECT prof.*, j.join_date, j.join_date IS NOT NULL AS is_member
FROM prof LEFT JOIN j USING (customer_id)
"""


def _day_products(after: bool) -> str:
    cmp, pick = (">", "min") if after else ("<", "max")
    return f"""
WITH j AS ({_JOIN_DATES}),
day AS (
    SELECT j.customer_id, j.join_date, {pick}(p.order_date) AS order_date
    FROM j JOIN purchases p ON p.customer_id = j.customer_id AND p.order_date {cmp} j.join_date
    GROUP BY j.customer_id, j.join_date
)
SELECT d.customer_id, d.join_date, d.order_date,
       string_agg(m.product_name, ', ' ORDER BY m.product_id) AS product_names
FROM day d JOIN purchases p ON p.customer_id = d.customer_id AND p.order_date = d.order_date
JOIN menu m ON m.product_id = p.product_id
GROUP BY d.customer_id, d.join_date, d.order_date
"""


FIRST_PURCHASE_AFTER_JOIN = _day_products(after=True)
LAST_PURCHASE_BEFORE_JOIN = _day_products(after=False)

FIRST_PURCHASE_AFTER_JOIN_ROWS = f"""
WITH j AS ({_JOIN_DATES}),
day AS (
    SELECT j.customer_id, j.join_date, min(p.order_date) AS order_date
    FROM j JOIN purchases p ON p.customer_id = j.customer_id AND p.order_date > j.join_date
    GROUP BY j.customer_id, j.join_date
)
SELECT d.customer_id, d.join_date, d.order_date, m.product_name
FROM day d JOIN purchases p ON p.customer_id = d.customer_id AND p.order_date = d.order_date
JOIN menu m ON m.product_id = p.product_id
"""

MEMBER_JOIN_WINDOW = f"""
WITH j AS ({_JOIN_DATES}),
b AS ({LAST_PURCHASE_BEFORE_JOIN}),
a AS ({FIRST_PURCHASE_AFTER_JOIN})
SELECT j.customer_id, j.join_date, b.order_date AS before_date, b.product_names AS before_products,
       a.order_date AS after_date, a.product_names AS after_products
FROM j LEFT JOIN b ON b.customer_id = j.customer_id LEFT JOIN a ON a.customer_id = j.customer_id
"""

PRE_MEMBERSHIP_TOTALS = f"""
WITH j AS ({_JOIN_DATES})
SELECT p.customer_id, count(*) AS items, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN j ON p.customer_id = j.customer_id AND p.order_date < j.join_date
JOIN menu m ON m.product_id = p.product_id
GROUP BY p.customer_id
"""


def _promo(cutoff: str) -> str:
    return f"""
WITH j AS ({_JOIN_DATES})
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN m.product_name = 'sushi'
                                 OR p.order_date BETWEEN j.join_date AND j.join_date + INTERVAL 6 DAY
                               THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM purchases p JOIN j ON p.customer_id = j.customer_id
JOIN menu m ON m.product_id = p.product_id
WHERE p.order_date IS NOT NULL AND p.order_date <= {cutoff}
GROUP BY p.customer_id
"""


PROMO_WINDOW_POINTS = _promo("last_day(j.join_date)")
PROMO_POINTS_THROUGH_JANUARY = _promo("DATE '2021-01-31'")

MEMBERSHIP_STATUS = f"""
WITH j AS ({_JOIN_DATES})
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN j.join_date IS NULL OR p.order_date < j.join_date THEN 'N' ELSE 'Y' END AS member
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
LEFT JOIN j ON j.customer_id = p.customer_id
"""

MEMBER_PURCHASE_RANK = f"""
WITH s AS ({MEMBERSHIP_STATUS})
SELECT s.*, CASE WHEN member = 'Y' THEN CAST(dense_rank() OVER (
           PARTITION BY customer_id, member ORDER BY order_date ASC NULLS LAST) AS BIGINT) END AS ranking
FROM s
"""

MONTHLY_SALES_BY_MEMBERSHIP = f"""
WITH j AS ({_JOIN_DATES}),
s AS (
    SELECT date_trunc('month', p.order_date)::DATE AS month,
           CASE WHEN j.join_date IS NULL OR p.order_date < j.join_date THEN 'N' ELSE 'Y' END AS member,
           p.customer_id, m.price
    FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
    LEFT JOIN j ON j.customer_id = p.customer_id
)
SELECT month, member, count(*) AS units, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM s GROUP BY month, member
"""

CUSTOMER_VISIT_GAPS = f"""
WITH d AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL),
g AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM d
)
SELECT customer_id, count(*) AS visit_days,
       {_hundredths(_round('100 * (max(order_date) - min(order_date))', 'count(*) - 1'))} AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

# ---------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------

_DELIVERED_ORDERS = f"(SELECT DISTINCT order_id FROM runner_orders WHERE {_DELIVERED})"

UNITS_ORDERED = "SELECT count(pizza_id) AS units FROM customer_orders"

DISTINCT_ORDERS = "SELECT count(DISTINCT order_id) AS orders FROM customer_orders"

DELIVERIES_PER_COURIER = f"""
SELECT runner_id, count(DISTINCT order_id) AS delivered_orders
FROM runner_orders WHERE {_DELIVERED} GROUP BY runner_id
"""

DELIVERED_UNITS_BY_PRODUCT = f"""
SELECT n.pizza_name, count(*) AS units
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.order_id IN {_DELIVERED_ORDERS}
GROUP BY n.pizza_name
"""

CUSTOMER_PRODUCT_MIX = """
SELECT c.customer_id, n.pizza_name, count(*) AS units
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name
"""

LARGEST_DELIVERED_ORDER = f"""
SELECT max(units) AS max_units FROM (
    SELECT order_id, count(*) AS units FROM customer_orders
    WHERE order_id IN {_DELIVERED_ORDERS} GROUP BY order_id
)
"""

_CHANGED = f"({_empty('exclusions')} <> '' OR {_empty('extras')} <> '')"

MODIFIED_UNITS_BY_CUSTOMER = f"""
SELECT customer_id, count(*) FILTER (WHERE {_CHANGED}) AS changed_units,
       count(*) FILTER (WHERE NOT {_CHANGED}) AS unchanged_units
FROM customer_orders WHERE order_id IN {_DELIVERED_ORDERS}
GROUP BY customer_id
"""

UNITS_WITH_BOTH_MODIFIERS = f"""
SELECT CAST(sum(CASE WHEN {_empty('exclusions')} <> '' AND {_empty('extras')} <> '' THEN 1 ELSE 0 END)
            AS BIGINT) AS units
FROM customer_orders WHERE order_id IN {_DELIVERED_ORDERS}
"""

UNITS_BY_HOUR = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS units
FROM customer_orders GROUP BY 1
"""

UNITS_BY_WEEKDAY = """
SELECT rpad(upper(dayname(order_time)), 9, ' ') AS weekday, count(*) AS units
FROM customer_orders GROUP BY 1
"""

WEEKDAY_HOUR_VOLUME = """
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS units
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

DAILY_ORDER_VOLUME = f"""
WITH o AS (
    SELECT order_id, count(*) AS units, min(order_time) AS t FROM customer_orders GROUP BY order_id
), s AS (
    SELECT order_id, bool_or({_DELIVERED}) AS delivered FROM runner_orders GROUP BY order_id
)
SELECT CAST(o.t AS DATE) AS day, CAST(sum(o.units) AS BIGINT) AS units, count(*) AS orders,
       count(*) FILTER (WHERE s.delivered) AS delivered_orders,
       count(*) FILTER (WHERE NOT s.delivered) AS cancelled_orders
FROM o LEFT JOIN s USING (order_id)
GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Couriers and deliveries
# ---------------------------------------------------------------------------

WEEKLY_SIGNUPS = """
SELECT CAST((dayofyear(registration_date) - 1) // 7 + 1 AS INTEGER) AS week, count(*) AS signups
FROM (SELECT DISTINCT * FROM runners) GROUP BY 1
"""


def _pickup_avg(wait: str, grain_by_order: bool) -> str:
    if grain_by_order:
        pairs = f"""
        SELECT d.runner_id, {wait.format(start='o.t', end='d.pickup')} AS w
        FROM ({_PARSED}) d
        JOIN (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id) o
          ON o.order_id = d.order_id
        WHERE d.pickup IS NOT NULL AND o.t IS NOT NULL"""
    else:
        pairs = f"""
        SELECT d.runner_id, {wait.format(start='c.order_time', end='d.pickup')} AS w
        FROM customer_orders c JOIN ({_PARSED}) d ON c.order_id = d.order_id
        WHERE d.pickup IS NOT NULL AND c.order_time IS NOT NULL"""
    return f"""
SELECT runner_id, CAST({_round('sum(w)', 'count(*)')} AS INTEGER) AS avg_pickup_minutes
FROM ({pairs}) GROUP BY runner_id
"""


_FIELD = _minute_field("{start}", "{end}")
_ELAPSED = _elapsed("{start}", "{end}")
AVG_PICKUP_MINUTES = _pickup_avg(_FIELD, grain_by_order=False)
AVG_PICKUP_MINUTES_BY_ORDER = _pickup_avg(_FIELD, grain_by_order=True)
AVG_PICKUP_ELAPSED_MINUTES = _pickup_avg(_ELAPSED, grain_by_order=False)

_PREP_PAIRS = f"""
    SELECT c.order_id, {_minute_field('c.order_time', 'd.pickup')} AS wait_minutes
    FROM customer_orders c JOIN ({_PARSED}) d ON c.order_id = d.order_id
    WHERE d.pickup IS NOT NULL AND c.order_time IS NOT NULL
"""

PREP_TIME_BY_ORDER_SIZE = f"""
SELECT order_id, count(*) AS units, CAST(wait_minutes AS INTEGER) AS wait_minutes,
       CAST({_round('wait_minutes', 'count(*)')} AS INTEGER) AS minutes_per_unit
FROM ({_PREP_PAIRS}) GROUP BY order_id, wait_minutes
"""

PREP_TIME_CORRELATION = f"""
WITH r AS (SELECT order_id, count(*) AS units, wait_minutes FROM ({_PREP_PAIRS}) GROUP BY order_id, wait_minutes)
SELECT count(*) AS orders,
       CASE WHEN count(*) >= 2 AND stddev_pop(units) > 0 AND stddev_pop(wait_minutes) > 0
            THEN corr(units, wait_minutes) END AS correlation
FROM r
"""

PREP_TIME_MODEL = f"""
WITH r AS (
    SELECT c.order_id, {_secs('c.order_time', 'd.pickup')} / 60.0 AS wait
    FROM customer_orders c JOIN ({_PARSED}) d ON c.order_id = d.order_id
    WHERE d.pickup IS NOT NULL AND c.order_time IS NOT NULL
), t AS (
    SELECT order_id, wait, CAST(count(*) AS DOUBLE) AS units FROM r WHERE wait >= 0 GROUP BY order_id, wait
)
SELECT count(*) AS rows,
       CASE WHEN min(units) < max(units) THEN regr_intercept(wait, units) END AS intercept,
       CASE WHEN min(units) < max(units) THEN regr_slope(wait, units) END AS slope,
       CASE WHEN min(units) < max(units) THEN regr_r2(wait, units) END AS r2
FROM t
"""

_KM_THOUSANDTHS = "CAST(distance * 1000 AS BIGINT)"

AVG_DISTANCE_BY_CUSTOMER = f"""
SELECT c.customer_id,
       {_hundredths(_round(f'sum({_KM_THOUSANDTHS})', '10 * count(*)'))} AS avg_distance_km
FROM customer_orders c JOIN ({_PARSED}) d ON c.order_id = d.order_id
WHERE d.distance IS NOT NULL
GROUP BY c.customer_id
"""

AVG_DISTANCE_BY_CUSTOMER_PER_ORDER = f"""
SELECT c.customer_id,
       {_hundredths(_round(f'sum({_KM_THOUSANDTHS})', '10 * count(*)'))} AS avg_distance_km
FROM (SELECT DISTINCT customer_id, order_id FROM customer_orders) c
JOIN ({_PARSED}) d ON c.order_id = d.order_id
WHERE d.distance IS NOT NULL
GROUP BY c.customer_id
"""

DELIVERY_DURATION_RANGE = f"""
SELECT max(d) AS longest_minutes, min(d) AS shortest_minutes,
       CAST(max(d) - min(d) AS INTEGER) AS range_minutes
FROM (SELECT {_DURATION} AS d FROM runner_orders)
"""

_SPEED_ROWS = f"""
    SELECT d.runner_id, d.order_id, o.t AS order_time, d.distance,
           {_round('d.duration * 100', '60')} AS hours_h
    FROM ({_PARSED}) d
    JOIN (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id) o
      ON o.order_id = d.order_id
    WHERE d.delivered
"""

DELIVERY_SPEED = f"""
SELECT runner_id, order_id, order_time, distance,
       CAST(hours_h * 0.01 AS DECIMAL(10,2)) AS duration_hours,
       CASE WHEN hours_h <> 0 THEN {_hundredths(_round(f'10 * {_KM_THOUSANDTHS}', 'hours_h'))} END AS speed_kmh
FROM ({_SPEED_ROWS})
"""

COURIER_SUCCESS_RATE = f"""
SELECT runner_id,
       CAST({_round('100 * count(*) FILTER (WHERE ' + _DELIVERED + ')', 'count(*)')} AS INTEGER) AS success_pct
FROM (SELECT DISTINCT * FROM runner_orders) GROUP BY runner_id
"""

COURIER_SCORECARD = f"""
WITH ids AS (
    SELECT runner_id FROM runners WHERE runner_id IS NOT NULL
    UNION SELECT runner_id FROM runner_orders WHERE runner_id IS NOT NULL
), reg AS (
    SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id
), d AS ({_PARSED}),
agg AS (
    SELECT runner_id, count(DISTINCT order_id) AS assigned,
           count(DISTINCT order_id) FILTER (WHERE delivered) AS delivered,
           count(*) FILTER (WHERE delivered) AS ok, count(*) AS n,
           sum({_KM_THOUSANDTHS}) FILTER (WHERE delivered) AS dist,
           count(distance) FILTER (WHERE delivered) AS dist_n,
           sum(duration) FILTER (WHERE delivered) AS dur,
           count(duration) FILTER (WHERE delivered) AS dur_n
    FROM d WHERE runner_id IS NOT NULL GROUP BY runner_id
)
SELECT ids.runner_id, reg.registration_date,
       CAST(coalesce(agg.assigned, 0) AS BIGINT) AS assigned,
       CAST(coalesce(agg.delivered, 0) AS BIGINT) AS delivered,
       CAST(CASE WHEN agg.n > 0 THEN {_round('100 * agg.ok', 'agg.n')} END AS INTEGER) AS success_pct,
       CASE WHEN agg.dist_n > 0 THEN {_hundredths(_round('agg.dist', '10 * agg.dist_n'))} END AS avg_distance_km,
       CASE WHEN agg.dur_n > 0 THEN {_hundredths(_round('100 * agg.dur', 'agg.dur_n'))} END AS avg_duration_min
FROM ids LEFT JOIN reg USING (runner_id) LEFT JOIN agg USING (runner_id)
"""

COURIER_SPEED_TREND = f"""
WITH s AS (
    SELECT runner_id, order_id, order_time,
           {_round(f'10 * {_KM_THOUSANDTHS}', 'hours_h')} * 0.01 AS speed
    FROM ({_SPEED_ROWS}) WHERE hours_h <> 0 AND distance IS NOT NULL AND runner_id IS NOT NULL
), n AS (
    SELECT runner_id, speed, row_number() OVER (
        PARTITION BY runner_id ORDER BY order_time ASC NULLS LAST, order_id, speed) AS x
    FROM s
)
SELECT runner_id, count(*) AS deliveries,
       CASE WHEN count(*) >= 2 THEN regr_slope(CAST(speed AS DOUBLE), CAST(x AS DOUBLE)) END
           AS slope_kmh_per_delivery,
       avg(CAST(speed AS DOUBLE)) AS mean_speed_kmh
FROM n GROUP BY runner_id
"""

ORDER_SUMMARY = f"""
WITH o AS (
    SELECT order_id, min(customer_id) AS customer_id, count(*) AS units, min(order_time) AS order_time
    FROM customer_orders GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.units, o.order_time, d.runner_id,
       CASE WHEN d.order_id IS NULL THEN 'unassigned' WHEN d.delivered THEN 'delivered' ELSE 'cancelled' END
           AS status,
       d.pickup AS pickup_time,
       CAST({_elapsed('o.order_time', 'd.pickup')} AS INTEGER) AS wait_minutes,
       d.distance, d.duration
FROM o LEFT JOIN ({_PARSED}) d ON d.order_id = o.order_id
"""

CUSTOMER_DELIVERY_SUMMARY = f"""
WITH s AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS units,
           count(*) FILTER (WHERE order_id IN {_DELIVERED_ORDERS}) AS delivered_units,
           count(*) FILTER (WHERE order_id IN {_DELIVERED_ORDERS} AND {_CHANGED}) AS changed_units
    FROM customer_orders GROUP BY customer_id
)
SELECT s.*, a.avg_distance_km FROM s LEFT JOIN ({AVG_DISTANCE_BY_CUSTOMER}) a USING (customer_id)
"""

CUSTOMER_DELIVERY_TIMES = f"""
WITH o AS (
    SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY order_id
), door AS (
    SELECT d.order_id, {_secs('o.t', 'd.pickup')} + 60 * CAST(d.duration AS BIGINT) AS secs
    FROM ({_PARSED}) d JOIN o ON o.order_id = d.order_id
    WHERE d.delivered AND d.pickup IS NOT NULL AND d.duration IS NOT NULL AND o.t IS NOT NULL
)
SELECT c.customer_id, count(*) AS deliveries,
       {_hundredths(_round('100 * sum(door.secs)', '60 * count(*)'))} AS avg_minutes_to_door,
       CAST(sign(max(door.secs)) * (abs(max(door.secs)) // 60) AS INTEGER) AS max_minutes_to_door
FROM (SELECT DISTINCT customer_id, order_id FROM customer_orders) c JOIN door USING (order_id)
GROUP BY c.customer_id
"""

# ---------------------------------------------------------------------------
# Recipes and modifiers
# ---------------------------------------------------------------------------

STANDARD_COMPONENTS = f"""
WITH ids AS (SELECT pizza_id, unnest({_ids('toppings')}) AS topping_id FROM pizza_recipes)
SELECT n.pizza_name, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS components
FROM ids JOIN pizza_toppings t USING (topping_id) JOIN pizza_names n USING (pizza_id)
GROUP BY n.pizza_name
"""


def _modifier(col: str) -> str:
    return f"""
    SELECT topping_id, count(*) AS times FROM (
        SELECT unnest({_ids(col)}) AS topping_id FROM customer_orders
    ) GROUP BY topping_id
"""


def _top(col: str, label: str) -> str:
    return f"""
SELECT t.topping_id, t.topping_name, c.times AS {label}
FROM ({_modifier(col)}) c JOIN pizza_toppings t USING (topping_id)
ORDER BY c.times DESC, t.topping_id ASC LIMIT 1
"""


TOP_EXTRA = _top("extras", "times_added")
TOP_EXCLUSION = _top("exclusions", "times_removed")

COMPONENT_MODIFIER_COUNTS = f"""
SELECT t.topping_id, t.topping_name, coalesce(a.times, 0) AS times_added,
       coalesce(r.times, 0) AS times_removed
FROM pizza_toppings t LEFT JOIN ({_modifier('extras')}) a USING (topping_id)
LEFT JOIN ({_modifier('exclusions')}) r USING (topping_id)
"""

ORDER_LINE_LABELS = f"""
WITH l AS (
    SELECT row_number() OVER () AS line, c.order_id, n.pizza_name,
           list_distinct({_ids('c.exclusions')}) AS exc, list_distinct({_ids('c.extras')}) AS ext
    FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
), e AS (
    SELECT line, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS names
    FROM (SELECT line, unnest(exc) AS topping_id FROM l) JOIN pizza_toppings t USING (topping_id)
    GROUP BY line
), x AS (
    SELECT line, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS names
    FROM (SELECT line, unnest(ext) AS topping_id FROM l) JOIN pizza_toppings t USING (topping_id)
    GROUP BY line
)
SELECT l.order_id,
       l.pizza_name || coalesce(' - Exclude ' || e.names, '') || coalesce(' - Extras ' || x.names, '')
           AS order_item
FROM l LEFT JOIN e USING (line) LEFT JOIN x USING (line)
"""

LINE_COMPONENTS = f"""
WITH l AS (
    SELECT row_number() OVER () AS line, c.order_id, n.pizza_name,
           list_concat(list_filter({_ids('r.toppings')}, lambda x: NOT list_contains({_ids('c.exclusions')}, x)),
                       {_ids('c.extras')}) AS ids
    FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
    JOIN pizza_recipes r ON r.pizza_id = c.pizza_id
), counted AS (
    SELECT line, t.topping_name, count(*) AS k
    FROM (SELECT line, unnest(ids) AS topping_id FROM l) JOIN pizza_toppings t USING (topping_id)
    GROUP BY line, t.topping_name
), items AS (
    SELECT line, string_agg(CASE WHEN k > 1 THEN CAST(k AS VARCHAR) || 'x' || topping_name ELSE topping_name END,
                            ', ' ORDER BY lower(topping_name), topping_name) AS items
    FROM counted GROUP BY line
)
SELECT l.order_id, l.pizza_name || ': ' || coalesce(i.items, '') AS ingredients
FROM l LEFT JOIN items i USING (line)
"""

DELIVERED_COMPONENT_USAGE = f"""
WITH l AS (
    SELECT list_concat(list_filter({_ids('r.toppings')}, lambda x: NOT list_contains({_ids('c.exclusions')}, x)),
                       {_ids('c.extras')}) AS ids
    FROM customer_orders c JOIN pizza_recipes r ON r.pizza_id = c.pizza_id
    WHERE c.order_id IN {_DELIVERED_ORDERS}
)
SELECT t.topping_id, t.topping_name, count(*) AS times_used
FROM (SELECT unnest(ids) AS topping_id FROM l) JOIN pizza_toppings t USING (topping_id)
GROUP BY t.topping_id, t.topping_name
"""

# ---------------------------------------------------------------------------
# Cleaning, validation, loading
# ---------------------------------------------------------------------------

CLEAN_ORDER_LINES = f"""
SELECT order_id, customer_id, pizza_id, {_empty('exclusions')} AS exclusions,
       {_empty('extras')} AS extras, order_time
FROM customer_orders
"""

CLEAN_DELIVERIES = f"""
SELECT order_id, runner_id, {_PICKUP} AS pickup_time, {_DISTANCE} AS distance,
       {_DURATION} AS duration, {_empty('cancellation')} AS cancellation
FROM runner_orders
"""

_LIST_TEXT_OK = "({t} = '' OR regexp_full_match({t}, ' *-?[0-9]+ *(, *-?[0-9]+ *)*'))"

VALIDATE_ORDER_LINES = f"""
WITH l AS (
    SELECT c.*, n.pizza_id IS NOT NULL AS known,
           EXISTS (SELECT 1 FROM (SELECT unnest(list_concat({_ids('c.exclusions')}, {_ids('c.extras')})) AS id) u
                   WHERE u.id NOT IN (SELECT topping_id FROM pizza_toppings)) AS unknown_component,
           NOT ({_LIST_TEXT_OK.format(t=_empty('c.exclusions'))} AND {_LIST_TEXT_OK.format(t=_empty('c.extras'))})
               AS bad_list
    FROM customer_orders c LEFT JOIN (SELECT DISTINCT pizza_id FROM pizza_names) n ON n.pizza_id = c.pizza_id
)
SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time, reason FROM (
    SELECT *, 'null_pizza_id' AS reason FROM l WHERE pizza_id IS NULL
    UNION ALL SELECT *, 'unknown_pizza_id' FROM l WHERE pizza_id IS NOT NULL AND NOT known
    UNION ALL SELECT *, 'null_order_time' FROM l WHERE order_time IS NULL
    UNION ALL SELECT *, 'bad_list' FROM l WHERE bad_list
    UNION ALL SELECT *, 'unknown_component' FROM l WHERE unknown_component
)
"""

_RAW_MEASURE_BAD = (
    "((pickup_time IS NOT NULL AND pickup_time <> 'null' AND {p} IS NULL) OR "
    "(distance IS NOT NULL AND distance <> 'null' AND {d} IS NULL) OR "
    "(duration IS NOT NULL AND duration <> 'null' AND {u} IS NULL))"
).format(p=_PICKUP, d=_DISTANCE, u=_DURATION)

VALIDATE_DELIVERIES = f"""
WITH r AS (
    SELECT ro.*, count(*) OVER (PARTITION BY ro.order_id) AS rows_for_order,
           ro.runner_id IN (SELECT runner_id FROM runners WHERE runner_id IS NOT NULL) AS known_runner,
           ro.order_id IN (SELECT order_id FROM customer_orders) AS known_order,
           (SELECT min(order_time) FROM customer_orders c WHERE c.order_id = ro.order_id) AS first_time,
           {_PICKUP} AS pickup, {_DURATION} AS dur, {_RAW_MEASURE_BAD} AS bad,
           {_empty('cancellation')} <> '' AS cancelled
    FROM runner_orders ro
)
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation, reason FROM (
    SELECT *, 'null_runner_id' AS reason FROM r WHERE runner_id IS NULL
    UNION ALL SELECT *, 'unknown_runner' FROM r WHERE runner_id IS NOT NULL AND NOT known_runner
    UNION ALL SELECT *, 'unknown_order' FROM r WHERE NOT known_order
    UNION ALL SELECT *, 'repeated_order' FROM r WHERE rows_for_order > 1
    UNION ALL SELECT *, 'bad_measure' FROM r WHERE bad
    UNION ALL SELECT *, 'zero_duration' FROM r WHERE dur = 0
    UNION ALL SELECT *, 'pickup_before_order' FROM r WHERE pickup < first_time
    UNION ALL SELECT *, 'status_conflict' FROM r
        WHERE (cancelled AND pickup IS NOT NULL) OR (NOT cancelled AND pickup IS NULL)
)
"""

LOAD_RAW_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("purchases", "menu", "members", "runners", "customer_orders", "runner_orders",
              "pizza_names", "pizza_recipes", "pizza_toppings")
)

# Continuously updated counts end equal to their batch reports.
STREAMING_HOURLY_ORDER_WINDOWS = """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS units, count(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""


CUSTOMER_RETENTION = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM purchases WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_customers, {_hundredths(_round('10000 * count(*)', 'cohort_size'))} AS retention_pct
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

_MEMBER_CODE = "translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

VALIDATE_PURCHASES = f"""
SELECT customer_id, order_date, product_id, 'null_order_date' AS reason FROM purchases WHERE order_date IS NULL
UNION ALL SELECT *, 'null_product_id' FROM purchases WHERE product_id IS NULL
UNION ALL SELECT *, 'unknown_product' FROM purchases
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu)
UNION ALL SELECT *, 'unpriced_product' FROM purchases
    WHERE product_id IN (SELECT product_id FROM menu WHERE price IS NULL)
UNION ALL SELECT *, 'misspelt_member' FROM purchases
    WHERE customer_id NOT IN (SELECT customer_id FROM members)
      AND {_MEMBER_CODE} IN (SELECT {_MEMBER_CODE} FROM members)
"""

PEAK_DELIVERIES_UNDER_WAY = f"""
WITH d AS (SELECT pickup, pickup + to_minutes(duration) AS until FROM ({_PARSED})
           WHERE delivered AND pickup IS NOT NULL AND duration > 0),
m AS (SELECT p.pickup, count(*) AS under_way FROM (SELECT DISTINCT pickup FROM d) p
      JOIN d ON d.pickup <= p.pickup AND d.until > p.pickup GROUP BY p.pickup)
SELECT CAST(pickup AS DATE) AS day, under_way AS peak, pickup AS peak_time
FROM m QUALIFY row_number() OVER (PARTITION BY CAST(pickup AS DATE) ORDER BY under_way DESC, pickup) = 1
"""

PRODUCTS_ORDERED_TOGETHER = """
WITH o AS (SELECT DISTINCT order_id, pizza_name FROM customer_orders JOIN pizza_names USING (pizza_id)),
t AS (SELECT pizza_name, count(*) AS orders FROM o GROUP BY pizza_name)
SELECT a.pizza_name AS product_a, b.pizza_name AS product_b, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT order_id) FROM o)::DOUBLE / (ta.orders::DOUBLE * tb.orders) AS lift
FROM o a JOIN o b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name
JOIN t ta ON ta.pizza_name = a.pizza_name JOIN t tb ON tb.pizza_name = b.pizza_name
GROUP BY a.pizza_name, b.pizza_name, ta.orders, tb.orders
"""

ORDER_LINE_IDS = f"""
SELECT row_number() OVER (ORDER BY order_id, customer_id NULLS LAST, pizza_id NULLS LAST, exclusions, extras,
                          order_time NULLS LAST) AS line_id, *
FROM ({CLEAN_ORDER_LINES})
"""

TIME_TO_SECOND_VISIT = """
WITH visits AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL),
waits AS (
    SELECT count(*) > 1 AS back,
           CASE WHEN count(*) > 1 THEN (list(order_date ORDER BY order_date))[2]
                ELSE (SELECT max(order_date) FROM purchases) END - min(order_date) AS days
    FROM visits GROUP BY customer_id
),
counts AS (
    SELECT w.days, (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS at_risk, count(*) AS returned
    FROM waits w WHERE back GROUP BY w.days
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM counts e WHERE e.days <= c.days) AS not_returned_share
FROM counts c
"""

NEXT_VISIT_PRODUCTS = """
WITH bought AS (
    SELECT DISTINCT customer_id, order_date, product_name FROM purchases JOIN menu USING (product_id)
    WHERE order_date IS NOT NULL AND customer_id <> 'GUEST'
),
followed AS (
    SELECT customer_id, order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
    FROM (SELECT DISTINCT customer_id, order_date FROM bought)
    QUALIFY next_date IS NOT NULL
),
before AS (SELECT * FROM followed JOIN bought USING (customer_id, order_date)),
after AS (
    SELECT f.customer_id, f.order_date, b.product_name AS next_product
    FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND b.order_date = f.next_date
),
visited AS (SELECT product_name, count(*) AS visits FROM before GROUP BY ALL),
came AS (SELECT next_product, count(*) / (SELECT count(*) FROM followed) AS usual FROM after GROUP BY ALL)
SELECT product_name, next_product, visits, count(*) AS followed, count(*) / visits AS share,
       count(*) / visits / usual AS lift
FROM before JOIN after USING (customer_id, order_date) JOIN visited USING (product_name) JOIN came USING (next_product)
GROUP BY product_name, next_product, visits, usual
"""

CUSTOMER_ORDER_SPREES = """
WITH timed AS (
    SELECT *, coalesce(order_time - lag(order_time) OVER w >= INTERVAL 168 HOURS, true) AS starts
    FROM customer_orders WHERE order_time IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)
),
sprees AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY order_time) AS spree FROM timed
)
SELECT customer_id, min(order_time) AS spree_start, max(order_time) AS spree_end,
       count(DISTINCT order_id) AS orders, count(*) AS units
FROM sprees GROUP BY customer_id, spree
"""

# The columns of a delivery record that a correction can change, in order.
_DELIVERY_VALUES = ("runner_id", "pickup_time", "distance", "duration", "cancellation")

DELIVERY_HISTORY = f"""
WITH feed AS (SELECT NULL::BIGINT AS change_id, * FROM runner_orders UNION ALL SELECT * FROM delivery_changes),
versions AS (
    SELECT DISTINCT order_id, change_id, runner_id, {_PICKUP} AS pickup_time, {_DISTANCE} AS distance,
           {_DURATION} AS duration, {_empty('cancellation')} AS cancellation
    FROM feed
),
numbered AS (
    SELECT *, row_number() OVER w AS version, lead(order_id) OVER w IS NULL AS is_current,
           {', '.join(f'lag({c}) OVER w AS old_{c}' for c in _DELIVERY_VALUES)}
    FROM versions WINDOW w AS (PARTITION BY order_id
        ORDER BY change_id NULLS FIRST, {', '.join(f'{c} NULLS FIRST' for c in _DELIVERY_VALUES)})
)
SELECT order_id, version, change_id, runner_id, pickup_time, distance, duration, cancellation,
       list_filter([{', '.join(f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _DELIVERY_VALUES)}],
                   lambda x: x IS NOT NULL) AS changed,
       is_current
FROM numbered
"""

_ORDER_PROGRESS = f"""
    SELECT * FROM (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id)
    LEFT JOIN (SELECT order_id, min({_PICKUP}) AS pickup, bool_or(NOT {_DELIVERED}) AS cancelled
               FROM runner_orders GROUP BY order_id) USING (order_id)
    WHERE order_time IS NOT NULL
"""

STREAMING_PICKUP_WAITS = f"""
SELECT date_trunc('hour', order_time) AS window_start, count(*) AS orders, count(pickup) AS picked_up,
       avg({_secs('order_time', 'pickup')} / 60) AS avg_wait_minutes,
       max({_secs('order_time', 'pickup')} / 60) AS longest_wait_minutes
FROM ({_ORDER_PROGRESS}) GROUP BY 1
"""

STREAMING_OVERDUE_PICKUPS = f"""
SELECT order_id, order_time, order_time + INTERVAL 60 MINUTES AS due_time, pickup AS pickup_time
FROM ({_ORDER_PROGRESS})
WHERE due_time < (SELECT max(order_time) FROM customer_orders)
  AND (pickup IS NULL OR pickup > due_time) AND NOT coalesce(cancelled, false)
"""
