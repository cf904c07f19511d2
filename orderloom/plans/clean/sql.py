"""DuckDB SQL equivalents of the clean-layer queries."""

from collections.abc import Callable

from orderloom.plans.sql_terms import label, union_all, width

# Each foreign key's child table, column and parent table.
FOREIGN_KEYS = {
    "FK_orders_customer": ("orders", "customer_id", "customers"),
    "FK_items_order": ("order_items", "order_id", "orders"),
    "FK_items_product": ("order_items", "product_id", "products"),
    "FK_items_seller": ("order_items", "seller_id", "sellers"),
    "FK_payments_order": ("payments", "order_id", "orders"),
    "FK_reviews_order": ("reviews", "order_id", "orders"),
}

ROW_KEYS = {
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "geolocation": "geolocation_zip_code_prefix::VARCHAR",
    "orders": "order_id",
    "order_items": "order_id || '|' || order_item_id",
    "payments": "order_id || '|' || payment_sequential",
    "reviews": "review_id",
}

_ROW_RULES = {
    "CK_items_nonneg": ("order_items", "price < 0 OR freight_value < 0"),
    "CK_pay_nonneg": ("payments", "payment_value < 0 OR payment_installments < 0"),
    "CK_review_score": ("reviews", "review_score NOT BETWEEN 1 AND 5"),
    "NN_geolocation": (
        "geolocation",
        "geolocation_city IS NULL OR geolocation_state IS NULL",
    ),
    "LEN_customers": ("customers", f"{width('customer_state')} > 2"),
    "LEN_sellers": ("sellers", f"{width('seller_state')} > 2"),
    "LEN_geolocation": ("geolocation", f"{width('geolocation_state')} > 2"),
}

_WIDTHS = {
    "orders": {"order_id": 50, "customer_id": 50, "order_status": 50},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "payments": {"order_id": 50, "payment_type": 50},
    "reviews": {"review_id": 50, "order_id": 50, "review_comment_title": 200},
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_city": 100,
        "customer_state": 2,
    },
    "sellers": {"seller_id": 50, "seller_city": 100, "seller_state": 2},
    "products": {"product_id": 50, "product_category_name": 100},
    "geolocation": {"geolocation_city": 100, "geolocation_state": 2},
}


def accepted_tables_sql(layer: str) -> str:
    """Build the `admitted_<table>` CTEs that select the valid rows of each `<layer>_<table>`."""

    def build_cte(table: str) -> str:
        filters = [
            f"({violation}) IS NOT TRUE"
            for tbl, violation in _ROW_RULES.values()
            if tbl == table
        ]
        filters += [
            f"{column} IN (SELECT {column} FROM admitted_{parent})"
            for child, column, parent in FOREIGN_KEYS.values()
            if child == table
        ]
        return f"admitted_{table} AS (FROM {layer}_{table} WHERE {' AND '.join(filters) or True})"

    return ", ".join(map(build_cte, ROW_KEYS))


WITH_ACCEPTED = f"WITH {accepted_tables_sql('raw')} "

FOREIGN_KEY_VIOLATIONS = union_all(
    *[
        f"""SELECT '{name}' AS fk_name, {ROW_KEYS[child]} AS row_key, {column} AS missing_id
            FROM raw_{child} ANTI JOIN raw_{parent} USING ({column})"""
        for name, (child, column, parent) in FOREIGN_KEYS.items()
    ]
)

ORPHAN_COUNTS = union_all(
    *[
        f"""SELECT '{name}' AS relation, count(*) AS orphans
            FROM raw_{child} ANTI JOIN raw_{parent} USING ({column})"""
        for name, (child, column, parent) in FOREIGN_KEYS.items()
    ]
)

_ROW_RULE_COUNTS = union_all(
    *[
        f"SELECT '{name}' AS rule_name, count(*) AS violations FROM raw_{table} WHERE {violation}"
        for name, (table, violation) in _ROW_RULES.items()
    ]
)


def _count_across_tables_sql(rule_name: str, build_filter: Callable[[str], str]) -> str:
    subquery = union_all(
        *[f"SELECT 1 FROM raw_{table} {build_filter(table)}" for table in ROW_KEYS]
    )
    return f"SELECT '{rule_name}', count(*) FROM ({subquery})"


def _overlong_filter_sql(table: str) -> str:
    filters = [
        f"{width(name)} > {max_len}"
        for name, max_len in _WIDTHS[table].items()
        if max_len != 2
    ]
    return f"WHERE {' OR '.join(filters)}"


def _null_key_filter_sql(table: str) -> str:
    fk_cols = [column for child, column, _ in FOREIGN_KEYS.values() if child == table]
    return f"WHERE ({' || '.join([ROW_KEYS[table], *fk_cols])}) IS NULL"


def _duplicate_key_filter_sql(table: str) -> str:
    has_primary_key = table != "geolocation"
    return f"WHERE {has_primary_key} QUALIFY count(*) OVER (PARTITION BY {ROW_KEYS[table]}) > 1"


_RAW_CONSTRAINT_COUNTS = union_all(
    _count_across_tables_sql("LEN_other", _overlong_filter_sql),
    _count_across_tables_sql("NN_other", _null_key_filter_sql),
    _count_across_tables_sql("PK_all", _duplicate_key_filter_sql),
)

CLEAN_LAYER_REBUILD = f"""
    SELECT *, sum(violations) OVER () = 0 AS published
    FROM ({union_all(_ROW_RULE_COUNTS, ORPHAN_COUNTS, _RAW_CONSTRAINT_COUNTS)})"""

CLEAN_GEOLOCATION = f"""{WITH_ACCEPTED}
    SELECT geolocation_zip_code_prefix, min(geolocation_city) AS geolocation_city,
        min(geolocation_state) AS geolocation_state,
        avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
    FROM admitted_geolocation g
    GROUP BY 1, {label("g.geolocation_city")}, {label("g.geolocation_state")}"""

CLEAN_LAYER_QUARANTINE_REBUILD = WITH_ACCEPTED + union_all(
    *[f"""SELECT '{table}' AS tbl, count(*) AS raw_rows,
                count(*) - (SELECT count(*) FROM admitted_{table}) AS quarantined_rows,
                (SELECT count(*) FROM
                    {f"({CLEAN_GEOLOCATION})" if table == "geolocation" else f"admitted_{table}"}
                ) AS clean_rows
            FROM raw_{table}""" for table in ROW_KEYS]
)

CLEAN_CUSTOMERS = WITH_ACCEPTED + "SELECT * FROM admitted_customers"

CLEAN_SELLERS = WITH_ACCEPTED + "SELECT * FROM admitted_sellers"

CLEAN_ORDER_ITEMS = WITH_ACCEPTED + "SELECT * FROM admitted_order_items"

CLEAN_PAYMENTS = WITH_ACCEPTED + "SELECT * FROM admitted_payments"

CLEAN_REVIEWS = WITH_ACCEPTED + "SELECT * FROM admitted_reviews"

CLEAN_ORDERS = """
    SELECT *,
        date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INT
            AS delivered_delay_days,
        date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date)::INT
            AS estimated_delay_days,
        (order_delivered_customer_date <= order_estimated_delivery_date + INTERVAL 1 DAY)::INT
            AS delivered_on_time
    FROM raw_orders"""

CLEAN_PRODUCTS = f"""
    SELECT product_id, product_category_name,
        (SELECT min(product_category_name_english) FROM raw_category_translation t
         WHERE {label("t.product_category_name")} = {label("p.product_category_name")}
        ) AS product_category_name_english,
        try_cast(product_name_lenght AS SMALLINT) AS product_name_lenght,
        try_cast(product_description_lenght AS SMALLINT) AS product_description_lenght,
        try_cast(product_photos_qty AS UTINYINT)::SMALLINT AS product_photos_qty,
        product_weight_g,
        try_cast(product_length_cm AS SMALLINT) AS product_length_cm,
        try_cast(product_height_cm AS SMALLINT) AS product_height_cm,
        try_cast(product_width_cm AS SMALLINT) AS product_width_cm
    FROM raw_products p"""

LENGTH_VIOLATIONS = union_all(
    *[
        f"""SELECT '{table}' AS tbl, {ROW_KEYS[table]} AS row_key, '{column}' AS column_name,
                {width(column)}::INT AS value_length, {max_len} AS allowed_length
            FROM raw_{table} WHERE {width(column)} > {max_len}"""
        for table, widths in _WIDTHS.items()
        for column, max_len in widths.items()
    ]
)

CHECK_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT 'CK_items_nonneg' AS rule_name, {ROW_KEYS["order_items"]} AS row_key, order_id,
            concat_ws(',', CASE WHEN price < 0 THEN 'price' END,
                CASE WHEN freight_value < 0 THEN 'freight_value' END) AS bad_columns
        FROM raw_order_items
        UNION ALL
        SELECT 'CK_pay_nonneg', {ROW_KEYS["payments"]}, order_id,
            concat_ws(',', CASE WHEN payment_value < 0 THEN 'payment_value' END,
                CASE WHEN payment_installments < 0 THEN 'payment_installments' END)
        FROM raw_payments
        UNION ALL
        SELECT 'CK_review_score', review_id, order_id, 'review_score'
        FROM raw_reviews WHERE review_score NOT BETWEEN 1 AND 5)
    WHERE bad_columns <> ''"""
