"""Quality and dashboard views defined in Spark SQL, since catalogs store views only as SQL.

The views return the same rows as the DataFrames in `plans.quality.views` and `plans.bi.dashboards`.
Each function takes the namespaces its views read from and returns the views in dependency order.
The views rely on the primary and foreign key constraints of every published clean layer.
"""

from collections.abc import Sequence

from orderloom.functions.decimals import TOTAL_TYPE, ratio_sql
from orderloom.functions.labels import UNKNOWN, label_key_sql
from orderloom.operators.key_filters import (
    build_bloom_filter_sql,
    apply_bloom_filter_sql,
)
from orderloom.plans.quality.time_rules import (
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    REPAIRED,
    TIME_RULES,
    TimeRule,
)
from orderloom.sources.views import to_sql_literal

_AMOUNT_AGGREGATES = """sum(price) AS revenue_without_freight, sum(freight_value) AS freight_total,
    sum(price + freight_value) AS gross_sales"""

_SALES_AGGREGATES = f"""count(*) AS delivered_orders,
    sum(revenue_without_freight)::{TOTAL_TYPE} AS revenue_without_freight,
    sum(freight_total)::{TOTAL_TYPE} AS freight_total, sum(gross_sales)::{TOTAL_TYPE} AS gross_sales"""


def build_quality_view_sql(
    clean: str, quality: str, rules: Sequence[TimeRule]
) -> dict[str, str]:
    violation_conditions = {
        rule: f"{rule.event} < {rule.prerequisite}" for rule in rules
    }
    is_invalid = f"coalesce({' OR '.join(violation_conditions.values())}, false)"
    rule_structs = ", ".join(
        f"struct({to_sql_literal(rule.code)}, {to_sql_literal(rule.description)}, {condition})"
        for rule, condition in violation_conditions.items()
    )

    def repair_timestamp_sql(event: str) -> str:
        prerequisites = (
            REPAIRED.get(r.prerequisite, PURCHASE)
            for r in TIME_RULES
            if r.event == event
        )
        return f"nvl2({event}, greatest({event}, {', '.join(prerequisites)}), NULL) AS {REPAIRED[event]}"

    def filter_by_valid_orders_sql(table: str) -> str:
        """Build a query for the rows of `table` that belong to valid orders.

        A Bloom filter limits the semi join to rows whose order ID may be invalid or null.
        """
        source_table = f"{clean}.{table}"
        join_keys = ["order_id"]
        invalid_or_null_ids = (
            f"(SELECT order_id FROM {quality}.invalid_orders_ids UNION ALL SELECT NULL)"
        )
        return f"""
            WITH doubtful AS ({build_bloom_filter_sql(invalid_or_null_ids, join_keys)})
            {apply_bloom_filter_sql(source_table, "doubtful", join_keys, "anti")}
            UNION ALL
            SELECT * FROM ({apply_bloom_filter_sql(source_table, "doubtful", join_keys)}) own
            LEFT SEMI JOIN ({apply_bloom_filter_sql(f"{quality}.valid_orders", "doubtful", join_keys)}) valid
                ON own.order_id <=> valid.order_id"""

    return {
        "invalid_orders_time_logic": f"""
            SELECT order_id, violation_code, violation_desc FROM {clean}.orders
            LATERAL VIEW inline(array({rule_structs})) rules AS violation_code, violation_desc, broken
            WHERE {is_invalid} AND broken""",
        "invalid_orders_ids": f"SELECT order_id FROM {clean}.orders WHERE {is_invalid}",
        "invalid_orders_summary": f"""
            SELECT violation_code, violation_desc, count(*) AS violation_count
            FROM {quality}.invalid_orders_time_logic
            GROUP BY ALL ORDER BY violation_count DESC, violation_code""",
        "valid_orders": f"SELECT * FROM {clean}.orders WHERE NOT {is_invalid}",
        "orders_repaired": f"SELECT *, {', '.join(map(repair_timestamp_sql, REPAIRED))} FROM {clean}.orders",
        "orders_quality_snapshot": f"""
            SELECT *, total_orders - invalid_orders AS valid_orders,
                {ratio_sql("invalid_orders", "total_orders", 6, 4)} AS invalid_ratio
            FROM (SELECT count(*) AS total_orders, count_if({is_invalid}) AS invalid_orders
                  FROM {clean}.orders)""",
        "order_items_valid": filter_by_valid_orders_sql("order_items"),
        "payments_valid": filter_by_valid_orders_sql("payments"),
    }


def build_dashboard_view_sql(
    raw: str, clean: str, quality: str, bi: str, blank_as_unknown: bool
) -> dict[str, str]:
    def fill_unknown_sql(column: str) -> str:
        is_known = (
            f"trim({column}) != ''" if blank_as_unknown else f"{column} IS NOT NULL"
        )
        return f"if({is_known}, {column}, '{UNKNOWN}')"

    def percent_sql(numerator: str, denominator: str) -> str:
        return ratio_sql(f"100 * ({numerator})", denominator, 6, 2)

    is_delivered = (
        f"order_status = 'delivered' OR {label_key_sql('order_status')} = 'delivered'"
    )
    order_timeline = f"""(
        SELECT order_id, customer_id, order_status, {PURCHASE} AS purchase_ts,
            {", ".join(f"{event} AS {alias}" for event, alias in REPAIRED.items())},
            {ESTIMATE} AS estimated_delivery_date, {DELIVERY} AS actual_delivery_date,
            if({is_delivered}, 1, 0) AS is_delivered, delivered_delay_days AS lead_time_days,
            if(delivered_on_time = 0, 1, 0) AS late_flag
        FROM {quality}.valid_orders)"""
    delivered_orders = f"(SELECT * FROM {order_timeline} WHERE is_delivered = 1)"
    order_sales = f"(SELECT order_id, {_AMOUNT_AGGREGATES} FROM {clean}.order_items GROUP BY order_id)"
    # GROUP BY tells Spark the join key is unique, so it can eliminate the join when a query reads
    # no location columns. The REBALANCE hint still lets the join split a skewed seller partition.
    sellers = f"""(
        SELECT /*+ REBALANCE */ seller_id, first(seller_city) AS seller_city,
            first(seller_state) AS seller_state
        FROM {clean}.sellers GROUP BY seller_id)"""
    return {
        "orders_core": f"""
            SELECT order_id, customer_id, customer_city, customer_state,
                timeline.* EXCEPT (order_id, customer_id)
            FROM {order_timeline} timeline LEFT JOIN {clean}.customers USING (customer_id)""",
        "order_items_enriched": f"""
            SELECT order_id, order_item_id, product_id,
                {fill_unknown_sql("product_category_name")} AS product_category,
                price, freight_value, seller_id, seller_city, seller_state
            FROM {quality}.order_items_valid
            LEFT JOIN {clean}.products USING (product_id)
            LEFT JOIN {sellers} USING (seller_id)""",
        "payments_per_order": f"""
            SELECT order_id, sum(payment_value)::{TOTAL_TYPE} AS order_payment_total
            FROM {quality}.payments_valid WHERE order_id IS NOT NULL GROUP BY order_id""",
        "daily_sales": f"""
            SELECT date(purchase_ts) AS purchase_date, {_SALES_AGGREGATES}
            FROM {order_sales} JOIN {delivered_orders} USING (order_id) GROUP BY 1""",
        "delivery_lead_time": f"""
            SELECT order_id, date(purchase_ts) AS purchase_date, lead_time_days
            FROM {delivered_orders} WHERE actual_delivery_date IS NOT NULL""",
        "late_orders": f"""
            SELECT order_id, purchase_ts, actual_delivery_date, estimated_delivery_date,
                lead_time_days, late_flag
            FROM {delivered_orders} WHERE late_flag = 1""",
        "payment_mix": f"""
            WITH spelled AS (
                SELECT {fill_unknown_sql("payment_type")} AS spelling, count(*) AS payments,
                    sum(payment_value) AS paid
                FROM {quality}.payments_valid GROUP BY 1),
            typed AS (
                SELECT min(spelling) AS payment_type, sum(payments) AS txn_count,
                    sum(paid)::{TOTAL_TYPE} AS amount
                FROM spelled GROUP BY {label_key_sql("spelling")})
            SELECT *, {percent_sql("txn_count", "sum(txn_count) OVER ()")} AS pct_txn,
                {percent_sql("amount", "sum(amount) OVER ()")} AS pct_amount
            FROM typed""",
        "kpi_summary": f"""
            SELECT total_orders_raw, total_orders_clean, invalid_orders,
                {ratio_sql("invalid_orders", "greatest(total_orders_raw, 1)", 6, 4)}
                    AS invalid_ratio_vs_raw,
                orders AS delivered_orders_valid, orders - late AS on_time_orders,
                {ratio_sql("days", "timed", 10, 2)} AS avg_lead_time_days,
                {percent_sql("late", "orders")} AS late_rate_pct
            FROM (SELECT *, (SELECT count(*) FROM {raw}.orders) AS total_orders_raw,
                      (SELECT count(*) FROM {clean}.orders) AS total_orders_clean,
                      (SELECT count(*) FROM {quality}.invalid_orders_ids) AS invalid_orders
                  FROM (SELECT count(*) AS orders, count_if(late_flag = 1) AS late,
                            sum(lead_time_days) AS days, count(lead_time_days) AS timed
                        FROM {delivered_orders}))""",
        "category_sales_monthly": f"""
            WITH named AS (
                SELECT *, {label_key_sql("spelling")} AS category
                FROM (SELECT product_id, {fill_unknown_sql("product_category_name")} AS spelling
                      FROM {clean}.products)),
            sold AS (
                SELECT order_id, product_id, price, freight_value, price + freight_value AS gross
                FROM {clean}.order_items),
            months AS (
                SELECT order_id, trunc(date(purchase_ts), 'month') AS month_start FROM {delivered_orders}),
            monthly AS (
                SELECT month_start, coalesce(category, '{UNKNOWN}') AS category,
                    count(DISTINCT order_id) AS delivered_orders,
                    sum(price)::{TOTAL_TYPE} AS revenue_without_freight,
                    sum(freight_value)::{TOTAL_TYPE} AS freight_total, sum(gross)::{TOTAL_TYPE} AS gross_sales
                FROM sold JOIN months USING (order_id) LEFT JOIN named USING (product_id)
                GROUP BY 1, 2)
            SELECT month_start, coalesce(spelling, category) AS product_category,
                monthly.* EXCEPT (month_start, category)
            FROM monthly
            LEFT JOIN (SELECT category, min(spelling) AS spelling FROM named GROUP BY category)
                USING (category)""",
        "state_lead_time": f"""
            SELECT min(spelling) AS customer_state, sum(orders) AS delivered_orders,
                {ratio_sql("sum(orders * days)", "sum(orders)", 10, 2)} AS avg_lead_time_days,
                round(percentile(days, 0.5, orders), 2) AS p50_lead_time_days,
                round(percentile(days, 0.9, orders), 2) AS p90_lead_time_days
            FROM (SELECT customer_state AS spelling, lead_time_days AS days, count(*) AS orders
                  FROM {bi}.orders_core
                  WHERE is_delivered = 1 AND actual_delivery_date IS NOT NULL GROUP BY ALL)
            GROUP BY {label_key_sql("spelling")}""",
        "repeat_customers": f"""
            SELECT customer_unique_id, count(*) AS orders_count,
                if(count(*) >= 2, 1, 0) AS is_repeater,
                coalesce(sum(gross_sales), 0)::{TOTAL_TYPE} AS gross_sales
            FROM {delivered_orders} JOIN {clean}.customers USING (customer_id)
            LEFT JOIN {order_sales} USING (order_id)
            WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id""",
    }
