"""DuckDB SQL for the buyer reports."""

from orderloom.plans.sql_terms import (
    DELIVERED_ORDERS_WITH_CUSTOMER,
    VALID_ORDERS_SUBQUERY,
    count_where,
    mean,
    percent,
    rounded_division_sql,
    spellings,
)

CATEGORY_PURCHASES = f"""
    SELECT DISTINCT customer_unique_id, purchase, spelled AS category
    FROM {DELIVERED_ORDERS_WITH_CUSTOMER} JOIN raw_order_items USING (order_id)
    JOIN {spellings("raw_products", "product_category_name")} USING (product_id)
    WHERE spelled IS NOT NULL"""

REPEAT_RATE = f"""
    SELECT count(*) AS customers, {count_where("bought >= 2")} AS repeaters,
        {percent("repeaters", "customers")} AS repeat_rate_pct,
        {mean("bought")} AS avg_orders_per_customer
    FROM (SELECT count(*) AS bought FROM {DELIVERED_ORDERS_WITH_CUSTOMER} GROUP BY customer_unique_id)"""

COHORT_RETENTION_REVENUE = f"""
    WITH dated AS (
        SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
        FROM {DELIVERED_ORDERS_WITH_CUSTOMER}),
    months AS (
        SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
            (SELECT count(DISTINCT customer_unique_id) FROM dated c
             WHERE c.cohort_month = d.cohort_month) AS cohort_buyers,
            count(DISTINCT customer_unique_id) AS active_buyers,
            coalesce(sum(price + freight_value), 0) AS gross_sales
        FROM dated d LEFT JOIN raw_order_items USING (order_id) GROUP BY 1, 2)
    SELECT *, {rounded_division_sql("sum(gross_sales) OVER so_far", "cohort_buyers", 38, 2)}
        AS cumulative_sales_per_buyer
    FROM months WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since)"""

RETENTION_NUDGE_SCHEDULE = f"""
    WITH purchases AS (SELECT * FROM {VALID_ORDERS_SUBQUERY} JOIN raw_customers USING (customer_id)),
    kept AS (
        SELECT *, (SELECT min(n.purchase)::DATE FROM purchases n
                   WHERE n.customer_unique_id = o.customer_unique_id AND n.purchase > o.purchase
                  ) AS next_date,
            unnest([7, 14, 30]) AS offset_days
        FROM {DELIVERED_ORDERS_WITH_CUSTOMER} o WHERE delivery IS NOT NULL)
    SELECT order_id, offset_days, customer_unique_id, delivery::DATE + offset_days AS send_date,
        coalesce(next_date <= send_date + 6, false) AS converted
    FROM kept WHERE next_date IS NULL OR next_date >= send_date"""

NUDGE_CONVERSION_RATES = f"""
    SELECT date_trunc('month', send_date)::DATE AS send_month, offset_days, count(*) AS messages,
        {count_where("converted")} AS conversions,
        {percent("conversions", "messages")} AS conversion_rate_pct
    FROM ({RETENTION_NUDGE_SCHEDULE}) GROUP BY 1, 2"""

CATEGORY_CROSS_SELL = f"""
    WITH purchases AS ({CATEGORY_PURCHASES}),
    moves AS (
        SELECT a.category AS from_category, b.category AS to_category,
            count(DISTINCT customer_unique_id) AS buyers,
            (SELECT count(DISTINCT customer_unique_id) FROM purchases WHERE category = a.category)
                AS from_buyers
        FROM purchases a JOIN purchases b USING (customer_unique_id)
        WHERE b.purchase > a.purchase GROUP BY 1, 2)
    SELECT *, {percent("buyers", "from_buyers")} AS confidence_pct,
        (row_number() OVER (PARTITION BY from_category ORDER BY buyers DESC, to_category))::INT
            AS place
    FROM moves"""
