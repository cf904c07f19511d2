"""DuckDB SQL equivalents of the quality views and audits."""

from orderloom.model.clean import ENTITIES
from orderloom.model.raw import RAW
from orderloom.plans.clean import sql as clean_sql
from orderloom.plans.clean.sql import (
    CLEAN_ORDERS,
    FOREIGN_KEYS,
    ROW_KEYS,
    WITH_ACCEPTED,
)
from orderloom.plans.quality import time_rules
from orderloom.plans.quality.audits import ORDER_STATUSES
from orderloom.plans.sql_terms import (
    INVALID_ORDER_CONDITION,
    REPAIRED_ORDERS_SUBQUERY,
    TIME_RULES,
    VALID_ORDERS_SUBQUERY,
    count_where,
    label,
    rounded_division_sql,
    union_all,
)


def _orphans(layer: str, table: str) -> str:
    orphan_conditions = [
        f"{column} NOT IN (SELECT {column} FROM {layer}_{parent})"
        for child, column, parent in FOREIGN_KEYS.values()
        if child == table
    ]
    return f"(SELECT count(*) FROM {layer}_{table} WHERE {' OR '.join(orphan_conditions) or False})"


def _key_columns(table: str) -> set[str]:
    return {
        *RAW[table].key,
        *(key for child, key, _ in FOREIGN_KEYS.values() if child == table),
    }


INVALID_ORDERS_TIME_LOGIC = union_all(
    *[
        f"""SELECT order_id, '{rule.code}' AS violation_code, '{rule.description}' AS violation_desc
            FROM raw_orders WHERE {TIME_RULES[rule.code]}"""
        for rule in time_rules.TIME_RULES
    ]
)

INVALID_ORDERS_IDS = f"SELECT DISTINCT order_id FROM ({INVALID_ORDERS_TIME_LOGIC})"

INVALID_ORDER_COUNT = f"SELECT count(*) AS invalid_orders FROM ({INVALID_ORDERS_IDS})"

INVALID_ORDERS_SUMMARY = f"""
    SELECT violation_code, violation_desc, count(*) AS violation_count
    FROM ({INVALID_ORDERS_TIME_LOGIC}) GROUP BY ALL"""

VALID_ORDERS = (
    f"SELECT * FROM ({CLEAN_ORDERS}) WHERE order_id NOT IN ({INVALID_ORDERS_IDS})"
)

ORDER_ITEMS_VALID = (
    f"SELECT * FROM raw_order_items SEMI JOIN {VALID_ORDERS_SUBQUERY} USING (order_id)"
)

PAYMENTS_VALID = (
    f"SELECT * FROM raw_payments SEMI JOIN {VALID_ORDERS_SUBQUERY} USING (order_id)"
)

ORDERS_REPAIRED = f"SELECT * FROM {REPAIRED_ORDERS_SUBQUERY}"

ORDERS_QUALITY_SNAPSHOT = f"""
    SELECT count(*) AS total_orders, {count_where(INVALID_ORDER_CONDITION)} AS invalid_orders,
        {count_where(f"NOT {INVALID_ORDER_CONDITION}")} AS valid_orders,
        {rounded_division_sql("invalid_orders", "total_orders", 6, 4)} AS invalid_ratio
    FROM raw_orders"""

QUALITY_VIEWS_PUBLISH = union_all(
    *[
        f"""SELECT '{name}' AS view_name, count(*) AS row_count,
                count(DISTINCT order_id) AS distinct_orders FROM ({view})"""
        for name, view in {
            "invalid_orders_time_logic": INVALID_ORDERS_TIME_LOGIC,
            "invalid_orders_ids": INVALID_ORDERS_IDS,
            "valid_orders": VALID_ORDERS,
            "order_items_valid": ORDER_ITEMS_VALID,
            "payments_valid": PAYMENTS_VALID,
            "orders_repaired": ORDERS_REPAIRED,
        }.items()
    ],
    f"SELECT 'invalid_orders_summary', count(*), NULL FROM ({INVALID_ORDERS_SUMMARY})",
    "SELECT 'orders_quality_snapshot', 1, NULL",
)

VALIDITY_RECONCILIATION = f"""
    SELECT total_orders, invalid_orders, valid_orders,
        total_orders - invalid_orders - valid_orders AS diff_should_be_zero
    FROM ({ORDERS_QUALITY_SNAPSHOT})"""

REPAIR_RESIDUALS = f"""
    SELECT count(*) FILTER (approved_fixed <> order_approved_at
            OR carrier_fixed <> order_delivered_carrier_date
            OR customer_fixed <> order_delivered_customer_date) AS changed_by_repair,
        count(*) FILTER (approved_fixed < order_purchase_timestamp
            OR carrier_fixed < approved_fixed OR customer_fixed < carrier_fixed
            OR customer_fixed < order_purchase_timestamp) AS still_bad_after_fix
    FROM {REPAIRED_ORDERS_SUBQUERY}"""

QUALITY_VIEWS_VERIFY = f"""
    SELECT * FROM ({VALIDITY_RECONCILIATION}),
        (SELECT invalid_ratio FROM ({ORDERS_QUALITY_SNAPSHOT})), ({REPAIR_RESIDUALS})"""

ROW_COUNTS = union_all(
    *[f"SELECT '{t}' AS tbl, count(*) AS row_count FROM raw_{t}" for t in RAW]
)

QUALITY_SANITY_AUDIT = WITH_ACCEPTED + union_all(
    *[
        f"""SELECT '{table}' AS tbl, raw_rows, clean_rows, raw_rows - clean_rows AS diff,
                {_orphans("raw", table)} AS raw_orphans,
                {_orphans("admitted", table)} AS clean_orphans
            FROM (SELECT count(*) AS raw_rows FROM raw_{table}),
                (SELECT count(*) AS clean_rows FROM admitted_{table})"""
        for table in ENTITIES
    ]
)

LAYER_RECONCILIATION = (
    f"SELECT tbl, raw_rows, clean_rows, diff FROM ({QUALITY_SANITY_AUDIT})"
)

ORPHAN_COUNTS = clean_sql.ORPHAN_COUNTS

FOREIGN_KEY_STATUS = f"""
    SELECT relation AS fk_name, orphans, (orphans > 0)::INT AS is_not_trusted
    FROM ({ORPHAN_COUNTS})"""

DUPLICATE_KEY_COUNTS = union_all(
    *[
        f"""SELECT '{table}' AS tbl, count(*) AS duplicate_keys
            FROM (SELECT 1 FROM raw_{table} GROUP BY {ROW_KEYS[table]} HAVING count(*) > 1)"""
        for table in ENTITIES
    ]
)

NULL_KEY_COUNTS = union_all(
    *[
        f"""SELECT '{table}' AS tbl, '{column}' AS column_name, count(*) AS "nulls"
            FROM raw_{table} WHERE {column} IS NULL"""
        for table in ENTITIES
        for column in sorted(_key_columns(table))
    ]
)

DOMAIN_VIOLATION_COUNTS = union_all(
    f"""SELECT 'order_status' AS rule_name, count(*) AS violations
        FROM raw_orders WHERE {label("order_status")} NOT IN {ORDER_STATUSES}""",
    "SELECT 'review_score', count(*) FROM raw_reviews WHERE review_score NOT BETWEEN 1 AND 5",
    "SELECT 'payment_value', count(*) FROM raw_payments WHERE payment_value < 0",
)

EARLIER_THAN_PURCHASE = f"""
    SELECT count(*) FILTER (approval OR handover OR delivery) AS flagged_orders,
        count(*) FILTER (approval) AS early_approvals,
        count(*) FILTER (handover) AS early_handovers,
        count(*) FILTER (delivery) AS early_deliveries,
        count(*) FILTER ((approval OR handover OR delivery) AND NOT {INVALID_ORDER_CONDITION}) AS flagged_but_valid
    FROM (SELECT *, order_approved_at < order_purchase_timestamp AS approval,
              order_delivered_carrier_date < order_purchase_timestamp AS handover,
              order_delivered_customer_date < order_purchase_timestamp AS delivery
          FROM raw_orders)"""

ORDER_BALANCES = """
    SELECT order_id, coalesce(charged, 0) AS items_total, coalesce(paid, 0) AS payments_total,
        payments_total - items_total AS diff,
        CASE WHEN charged IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
             WHEN diff = 0 THEN 'matched' WHEN diff > 0 THEN 'overpaid' ELSE 'underpaid'
             END AS balance
    FROM (SELECT order_id, sum(price + freight_value) AS charged FROM raw_order_items GROUP BY 1)
    FULL JOIN (SELECT order_id, sum(payment_value) AS paid FROM raw_payments GROUP BY 1)
        USING (order_id)"""

ECONOMIC_CONSISTENCY = (
    f"SELECT * EXCLUDE (balance) FROM ({ORDER_BALANCES}) WHERE diff <> 0"
)

_FINDINGS = union_all(
    f"""SELECT 'duplicate_keys' AS check_name, tbl AS subject, duplicate_keys AS findings
        FROM ({DUPLICATE_KEY_COUNTS})""",
    *[
        f"SELECT 'null_keys', '{table}', count(*) FROM raw_{table} WHERE {ROW_KEYS[table]} IS NULL"
        for table in ENTITIES
    ],
    f"SELECT 'domain', * FROM ({DOMAIN_VIOLATION_COUNTS})",
    f"SELECT 'time_logic', 'orders', flagged_orders FROM ({EARLIER_THAN_PURCHASE})",
    f"SELECT 'economic', 'orders', count(*) FROM ({ECONOMIC_CONSISTENCY})",
    f"SELECT 'foreign_key', * FROM ({ORPHAN_COUNTS})",
)

QUALITY_DEEP_AUDIT = f"SELECT *, findings = 0 AS passed FROM ({_FINDINGS})"

WEEKLY_INVALID_GUARDRAIL = f"""
    SELECT date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
        count(*) AS total_orders, {count_where(INVALID_ORDER_CONDITION)} AS invalid_orders,
        {rounded_division_sql("invalid_orders", "total_orders", 6, 4)} AS invalid_ratio,
        {", ".join(f"{count_where(rule)} AS {code.lower()}" for code, rule in TIME_RULES.items())},
        invalid_orders * 50 > total_orders AS alert
    FROM raw_orders GROUP BY 1"""
