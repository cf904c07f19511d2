"""DuckDB SQL for the dashboard views and marts."""

from orderloom.plans.raw.sql import ORDERS_INSERT_MISSING
from orderloom.plans.sql_terms import (
    ORDERS_WITH_DELIVERY_DATE,
    DELIVERED_ORDERS_WITH_CUSTOMER,
    DELIVERED,
    INVALID_ORDER_CONDITION,
    SALES_AGGREGATES,
    VALID_ORDERS_SUBQUERY,
    count_where,
    delivered,
    label,
    mean,
    percent,
    rounded_division_sql,
    spellings,
    union_all,
)


def kpis(raw_orders: str, clean_orders: str) -> str:
    return f"""
        SELECT total_orders_raw, total_orders_clean, invalid_orders,
            {rounded_division_sql("invalid_orders", "greatest(total_orders_raw, 1)", 6, 4)}
                AS invalid_ratio_vs_raw,
            delivery.*
        FROM (SELECT count(*) AS total_orders_raw FROM {raw_orders}),
            (SELECT count(*) AS total_orders_clean, {count_where(INVALID_ORDER_CONDITION)} AS invalid_orders
             FROM {clean_orders}),
            (SELECT count(*) AS delivered_orders_valid,
                 {count_where("late_flag = 0")} AS on_time_orders,
                 {mean("lead_time_days")} AS avg_lead_time_days,
                 {percent("sum(late_flag)", "count(*)")} AS late_rate_pct
             FROM {delivered(clean_orders)}) delivery"""


def _section_sql(
    name: str, query: str, label_col: str, measure_col: str, order: str
) -> str:
    return f"""
        SELECT '{name}' AS section, (row_number() OVER (ORDER BY {order}, {label_col}))::INT AS place,
            {label_col}::VARCHAR AS label, {measure_col}::DECIMAL(38,2) AS measure
        FROM ({query})"""


ORDERS_CORE = f"""
    SELECT order_id, customer_id, customer_city, customer_state, order_status,
        purchase AS purchase_ts, order_approved_at AS approved_fixed,
        order_delivered_carrier_date AS carrier_fixed, delivery AS customer_fixed,
        order_estimated_delivery_date AS estimated_delivery_date,
        delivery AS actual_delivery_date, is_delivered, lead_time_days, late_flag
    FROM {VALID_ORDERS_SUBQUERY} LEFT JOIN raw_customers USING (customer_id)"""

ORDER_ITEMS_ENRICHED = f"""
    SELECT order_id, order_item_id, product_id,
        coalesce(product_category_name, 'unknown') AS product_category,
        price, freight_value, seller_id, seller_city, seller_state
    FROM raw_order_items JOIN {VALID_ORDERS_SUBQUERY} USING (order_id)
    LEFT JOIN raw_products USING (product_id) LEFT JOIN raw_sellers USING (seller_id)"""

PAYMENTS_PER_ORDER = f"""
    SELECT order_id, sum(payment_value) AS order_payment_total
    FROM raw_payments JOIN {VALID_ORDERS_SUBQUERY} USING (order_id) GROUP BY 1"""

DAILY_SALES = f"""
    SELECT purchase_date, {SALES_AGGREGATES}
    FROM {DELIVERED} JOIN raw_order_items USING (order_id) GROUP BY 1"""

DELIVERY_LEAD_TIME = (
    f"SELECT order_id, purchase_date, lead_time_days FROM {ORDERS_WITH_DELIVERY_DATE}"
)

LATE_ORDERS = f"""
    SELECT order_id, purchase AS purchase_ts, delivery AS actual_delivery_date,
        order_estimated_delivery_date AS estimated_delivery_date, lead_time_days, late_flag
    FROM {DELIVERED} WHERE late_flag = 1"""

PAYMENT_MIX = f"""
    SELECT *, {percent("txn_count", "sum(txn_count) OVER ()")} AS pct_txn,
        {percent("amount", "sum(amount) OVER ()")} AS pct_amount
    FROM (SELECT min(payment_type) AS payment_type, count(*) AS txn_count,
              sum(payment_value) AS amount
          FROM raw_payments p JOIN {VALID_ORDERS_SUBQUERY} USING (order_id) GROUP BY {label("p.payment_type")})"""

KPI_SUMMARY = kpis("raw_orders", "raw_orders")

# The row with a null product_id supplies the fallback category for unmatched products.
_PRODUCT_CATEGORIES = """(
    SELECT product_id, coalesce(product_category_name, 'unknown') AS category FROM raw_products
    UNION ALL SELECT NULL, 'unknown')"""

CATEGORY_SALES_MONTHLY = f"""
    WITH named AS {spellings(_PRODUCT_CATEGORIES, "category")}
    SELECT month_start, product_category, {SALES_AGGREGATES}
    FROM (SELECT *, coalesce(spelled, (SELECT spelled FROM named WHERE product_id IS NULL))
              AS product_category
          FROM {DELIVERED} JOIN raw_order_items USING (order_id) LEFT JOIN named USING (product_id))
    GROUP BY 1, 2"""

STATE_LEAD_TIME = f"""
    SELECT min(customer_state) AS customer_state, count(*) AS delivered_orders,
        {mean("lead_time_days")} AS avg_lead_time_days,
        round(quantile_cont(lead_time_days, 0.5), 6) AS p50_lead_time_days,
        round(quantile_cont(lead_time_days, 0.9), 6) AS p90_lead_time_days
    FROM {ORDERS_WITH_DELIVERY_DATE} LEFT JOIN raw_customers c USING (customer_id)
    GROUP BY {label("c.customer_state")}"""

REPEAT_CUSTOMERS = f"""
    SELECT customer_unique_id, count(DISTINCT order_id) AS orders_count,
        (orders_count >= 2)::INT AS is_repeater,
        coalesce(sum(price + freight_value), 0) AS gross_sales
    FROM {DELIVERED_ORDERS_WITH_CUSTOMER} LEFT JOIN raw_order_items USING (order_id) GROUP BY 1"""

PAYMENT_TYPE_FRICTION = f"""
    WITH main AS (
        SELECT order_id, spelled FROM {spellings("raw_payments", "payment_type")}
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential) = 1)
    SELECT month_start, spelled AS payment_type, count(*) AS delivered_orders,
        {percent("count(*)", "sum(count(*)) OVER (PARTITION BY month_start)")} AS share_pct,
        {percent("sum(late_flag)", "count(*)")} AS late_rate_pct,
        median(date_diff('second', purchase, order_approved_at)) / 60 AS p50_approval_minutes
    FROM {DELIVERED} JOIN main USING (order_id) GROUP BY 1, 2"""

PEAK_WEEK_INSTANT_PAYMENTS = f"""
    WITH paid AS (
        SELECT *, (SELECT {label("payment_type")} FROM raw_payments p WHERE p.order_id = o.order_id
                   ORDER BY payment_value DESC, payment_sequential LIMIT 1) AS paid_by
        FROM {DELIVERED} o),
    weekly AS (SELECT week_start, count(*) AS orders FROM paid GROUP BY 1),
    periods AS (
        SELECT own.week_start,
            if(10 * own.orders > 12 * median(other.orders), 'peak', 'other') AS period
        FROM weekly own JOIN weekly other ON abs(own.week_start - other.week_start) <= 91
        GROUP BY own.week_start, own.orders),
    grouped AS (
        SELECT *, count(*) OVER whole AS orders, count(DISTINCT week_start) OVER whole AS weeks,
            unnest(['all', if(paid_by IN ('credit_card', 'debit_card', 'pix', 'bnpl'),
                              'instant', 'not_instant')]) AS payment_group
        FROM paid JOIN periods USING (week_start) WINDOW whole AS (PARTITION BY period))
    SELECT period, payment_group, weeks, count(*) AS delivered_orders,
        {percent("count(*)", "max(orders)")} AS share_pct,
        {count_where("late_flag = 1")} AS late_orders,
        {percent("sum(late_flag)", "count(*)")} AS late_rate_pct,
        median(date_diff('second', purchase, order_approved_at)) / 60 AS p50_approval_minutes
    FROM grouped GROUP BY 1, 2, 3"""

BI_VIEWS_PUBLISH = union_all(
    *[
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({view_sql})"
        for name, view_sql in {
            "orders_core": ORDERS_CORE,
            "order_items_enriched": ORDER_ITEMS_ENRICHED,
            "payments_per_order": PAYMENTS_PER_ORDER,
            "daily_sales": DAILY_SALES,
            "delivery_lead_time": DELIVERY_LEAD_TIME,
            "late_orders": LATE_ORDERS,
            "payment_mix": PAYMENT_MIX,
            "kpi_summary": KPI_SUMMARY,
            "category_sales_monthly": CATEGORY_SALES_MONTHLY,
            "state_lead_time": STATE_LEAD_TIME,
            "repeat_customers": REPEAT_CUSTOMERS,
        }.items()
    ]
)

BI_KEY_COUNTS = f"""
    SELECT (SELECT count(*) FROM ({ORDERS_CORE})) AS orders_core,
        (SELECT count(*) FROM ({DAILY_SALES})) AS daily_sales_days,
        (SELECT count(*) FROM ({LATE_ORDERS})) AS late_orders,
        (SELECT count(*) FROM ({PAYMENT_MIX})) AS payment_types"""

NULL_CATEGORY_PROBE = f"""
    SELECT count(*) AS items, count(*) - count(product_category) AS null_category,
        count(*) FILTER (product_category = 'unknown') AS unknown_category,
        count(*) FILTER (trim(product_category, ' ') = '') AS blank_category
    FROM ({ORDER_ITEMS_ENRICHED})"""

FIRST_SALES_DAYS = f"{DAILY_SALES} ORDER BY purchase_date LIMIT 10"

SLOWEST_DELIVERIES = (
    f"{DELIVERY_LEAD_TIME} ORDER BY lead_time_days DESC, order_id LIMIT 10"
)

SLOWEST_STATES = f"""
    SELECT * FROM ({STATE_LEAD_TIME}) WHERE customer_state IS NOT NULL
    ORDER BY avg_lead_time_days DESC, customer_state LIMIT 3"""

PAYMENT_MIX_RANKED = f"{PAYMENT_MIX} ORDER BY pct_amount DESC, payment_type"

BI_SHOWCASE_REPORT = union_all(
    _section_sql(
        "first_sales_days",
        FIRST_SALES_DAYS,
        "purchase_date",
        "gross_sales",
        "purchase_date",
    ),
    _section_sql(
        "slowest_deliveries",
        SLOWEST_DELIVERIES,
        "order_id",
        "lead_time_days",
        "-lead_time_days",
    ),
    _section_sql(
        "slowest_states",
        SLOWEST_STATES,
        "customer_state",
        "avg_lead_time_days",
        "-avg_lead_time_days",
    ),
    _section_sql(
        "payment_mix", PAYMENT_MIX, "payment_type", "pct_amount", "-pct_amount"
    ),
)

ORDER_FACT_MART = f"""
    SELECT order_id, month_start AS purchase_month, customer_unique_id, customer_state,
        is_delivered, late_flag, lead_time_days, items.*, payments.*, reviews.*
    FROM {VALID_ORDERS_SUBQUERY} o LEFT JOIN raw_customers USING (customer_id),
        LATERAL (SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
                     coalesce(sum(price + freight_value), 0) AS gross_sales
                 FROM raw_order_items WHERE order_id = o.order_id) items,
        LATERAL (SELECT count(*) AS payment_count, coalesce(sum(payment_value), 0) AS payment_total
                 FROM raw_payments WHERE order_id = o.order_id) payments,
        LATERAL (SELECT count(*) AS review_count, min(review_score) AS lowest_score FROM raw_reviews
                 WHERE order_id = o.order_id AND review_score BETWEEN 1 AND 5) reviews"""

DAILY_SALES_INCREMENTAL_REFRESH = f"""
    WITH loaded AS ({ORDERS_INSERT_MISSING})
    SELECT purchase_date, {SALES_AGGREGATES},
        purchase_date IN (
            SELECT order_purchase_timestamp::DATE FROM loaded WHERE source_row_id IS NOT NULL
        ) AS refreshed
    FROM {delivered("loaded")} JOIN raw_order_items USING (order_id) GROUP BY 1"""
