"""DuckDB SQL equivalents of the delivery reports."""

from orderloom.plans.sql_terms import (
    ORDERS_WITH_DELIVERY_DATE,
    DELIVERED,
    INVALID_ORDER_CONDITION,
    REPAIRED_ORDERS_SUBQUERY,
    count_where,
    label,
    mean,
    percent,
    spellings,
    union_all,
)

_STATES = f"""(SELECT customer_id, spelled AS customer_state
               FROM {spellings("raw_customers", "customer_state")})"""

_LATE_METRICS = f"""
    count(*) AS delivered_orders, {count_where("late_flag = 1")} AS late_orders,
    {percent("late_orders", "delivered_orders")} AS late_rate_pct"""

_ALERTS = """
    coalesce(late_orders * 10 > delivered_orders AND lag(week_start) OVER weeks = week_start - 7
        AND lag(late_orders * 10 > delivered_orders) OVER weeks, false) AS alert,
    late_orders * 100 > delivered_orders * 15 AS critical"""


def _policy_kpis_sql(policy: str, delivery_col: str, predicate: str = "true") -> str:
    return f"""
        SELECT '{policy}' AS policy, {_LATE_METRICS}, sum(days)::BIGINT AS total_lead_days,
            {mean("days")} AS avg_lead_time_days
        FROM (SELECT {delivery_col}::DATE - order_purchase_timestamp::DATE AS days,
                  ({delivery_col} > order_estimated_delivery_date + INTERVAL 1 DAY)::INT AS late_flag
              FROM {REPAIRED_ORDERS_SUBQUERY} WHERE {label("order_status")} = 'delivered' AND {predicate})"""


LEAD_TIME_DISTRIBUTION = f"""
    SELECT lead_time_days AS bucket_start, count(*) AS order_count FROM {ORDERS_WITH_DELIVERY_DATE} GROUP BY 1"""

LEAD_TIME_PERCENTILES = f"""
    SELECT {mean("lead_time_days")} AS avg_lead_time_days,
        round(quantile_cont(lead_time_days, 0.5), 6) AS p50,
        round(quantile_cont(lead_time_days, 0.75), 6) AS p75,
        round(quantile_cont(lead_time_days, 0.9), 6) AS p90
    FROM {ORDERS_WITH_DELIVERY_DATE}"""

LEAD_TIME_BY_DISTANCE = f"""
    WITH positions AS (
        SELECT geolocation_zip_code_prefix AS prefix, radians(avg(geolocation_lat)) AS lat,
            radians(avg(geolocation_lng)) AS lng
        FROM raw_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
        GROUP BY 1),
    shipments AS (
        SELECT lead_time_days,
            sin((b.lat - a.lat) / 2) ** 2
                + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2 AS h
        FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items)
        JOIN {ORDERS_WITH_DELIVERY_DATE} USING (order_id)
        LEFT JOIN raw_customers USING (customer_id) LEFT JOIN raw_sellers USING (seller_id)
        LEFT JOIN positions a ON a.prefix = seller_zip_code_prefix
        LEFT JOIN positions b ON b.prefix = customer_zip_code_prefix)
    SELECT (floor(2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) / 250) * 250)::INT AS band_start_km,
        count(*) AS shipments, {mean("lead_time_days")} AS avg_lead_time_days
    FROM shipments GROUP BY 1"""

REPAIRED_KPI_IMPACT = union_all(
    _policy_kpis_sql("as_recorded", "order_delivered_customer_date"),
    _policy_kpis_sql(
        "exclude", "order_delivered_customer_date", f"NOT {INVALID_ORDER_CONDITION}"
    ),
    _policy_kpis_sql("repair", "customer_fixed"),
)

MONTHLY_LATE_RATE = f"SELECT month_start, {_LATE_METRICS} FROM {DELIVERED} GROUP BY 1"

WEEKLY_LATE_ALERTS = f"""
    SELECT *, {_ALERTS} FROM (SELECT week_start, {_LATE_METRICS} FROM {DELIVERED} GROUP BY 1)
    WINDOW weeks AS (ORDER BY week_start)"""

STATE_WEEKLY_LATE_ALERTS = f"""
    SELECT *, {_ALERTS}
    FROM (SELECT customer_state, week_start, {_LATE_METRICS}
          FROM {DELIVERED} LEFT JOIN {_STATES} USING (customer_id) GROUP BY 1, 2)
    WINDOW weeks AS (PARTITION BY customer_state ORDER BY week_start)"""

EXTREME_LATE_ORDERS = f"""
    SELECT week_start, order_id, lead_time_days,
        round(quantile_cont(lead_time_days, 0.95) OVER (PARTITION BY week_start), 6) AS threshold
    FROM {ORDERS_WITH_DELIVERY_DATE} QUALIFY late_flag = 1 AND lead_time_days >= threshold"""

REVIEW_SCORE_BY_LATENESS = f"""
    SELECT CASE WHEN delivery IS NULL THEN 'no_date' WHEN late_flag = 0 THEN 'on_time'
                WHEN days >= 15 THEN 'late_15_plus' WHEN days >= 8 THEN 'late_8_14'
                WHEN days >= 4 THEN 'late_4_7' ELSE 'late_1_3' END AS lateness,
        count(*) AS reviews, count(DISTINCT order_id) AS reviewed_orders,
        {mean("review_score", 6)} AS avg_score,
        {percent(count_where("review_score <= 2"), "count(*)")} AS low_score_pct
    FROM (SELECT *, delivery::DATE - order_estimated_delivery_date AS days FROM {DELIVERED})
    JOIN raw_reviews USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1"""

LATE_ORDER_ROOT_CAUSE = f"""
    WITH durations AS (
        SELECT *, date_diff('second', purchase, order_approved_at) AS paying,
            date_diff('second', order_approved_at, order_delivered_carrier_date) AS packing,
            date_diff('second', order_delivered_carrier_date, delivery) AS carrying
        FROM {DELIVERED}),
    excess AS (
        SELECT *, paying - median(paying) OVER () AS payment,
            packing - median(packing) OVER () AS seller,
            carrying - median(carrying) OVER () AS carrier
        FROM durations)
    SELECT order_id,
        CASE WHEN packing IS NULL THEN 'System' WHEN prefix IS NULL THEN 'Address'
             WHEN payment >= seller AND payment >= carrier THEN 'Payment'
             WHEN seller >= carrier THEN 'Seller' ELSE 'Carrier' END AS root_cause,
        CASE WHEN root_cause NOT IN ('System', 'Address') THEN greatest(payment, seller, carrier)
             END AS excess_seconds
    FROM excess LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN (SELECT DISTINCT geolocation_zip_code_prefix AS prefix FROM raw_geolocation)
        ON prefix = customer_zip_code_prefix
    WHERE late_flag = 1"""

EXTREME_LATE_REVIEW_QUEUE = f"""
    SELECT order_id, lead_time_days, threshold, root_cause,
        (SELECT seller_id FROM raw_order_items i
         WHERE i.order_id = raw_orders.order_id AND root_cause = 'Seller'
         ORDER BY shipping_limit_date NULLS LAST, seller_id LIMIT 1) AS seller_id,
        order_delivered_customer_date::DATE + (8 - isodow(order_delivered_customer_date))::INT
            AS review_date,
        review_date + 7 AS due_date
    FROM ({EXTREME_LATE_ORDERS}) JOIN ({LATE_ORDER_ROOT_CAUSE}) USING (order_id)
    JOIN raw_orders USING (order_id)"""

SELLER_DELIVERY_SCORECARD = f"""
    SELECT seller_id, sum(items)::BIGINT AS item_count, sum(gross) AS gross_sales,
        count(*) AS delivered_orders, {count_where("late_flag = 1")} AS late_orders,
        {count_where("missed")} AS missed_limit_orders,
        round(quantile_cont(lead_time_days, 0.9), 6) AS p90_lead_time_days
    FROM (SELECT seller_id, order_id, late_flag, lead_time_days, count(*) AS items,
              sum(price + freight_value) AS gross,
              bool_or(order_delivered_carrier_date > shipping_limit_date) AS missed
          FROM {DELIVERED} JOIN raw_order_items USING (order_id) GROUP BY 1, 2, 3, 4)
    GROUP BY 1"""

STATE_PROMISE_BACKTEST = f"""
    WITH kept AS (SELECT * FROM {ORDERS_WITH_DELIVERY_DATE} LEFT JOIN {_STATES} USING (customer_id)),
    promises AS (
        SELECT m.customer_state, m.month_start, count(h.order_id) AS history_orders,
            list(h.lead_time_days ORDER BY h.lead_time_days)[(9 * count(h.order_id) + 9) // 10]
                AS promise_days
        FROM (SELECT DISTINCT customer_state, month_start FROM kept) m
        LEFT JOIN kept h ON h.customer_state IS NOT DISTINCT FROM m.customer_state
            AND h.delivery::DATE BETWEEN m.month_start - 90 AND m.month_start - 1
        GROUP BY 1, 2)
    SELECT p.customer_state, p.month_start, count(*) AS delivered_orders, history_orders,
        promise_days, sum((lead_time_days > promise_days)::INT)::BIGINT AS missed_orders
    FROM promises p JOIN kept k ON k.customer_state IS NOT DISTINCT FROM p.customer_state
        AND k.month_start = p.month_start
    GROUP BY ALL"""
