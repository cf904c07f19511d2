"""DuckDB reference queries for the raw-layer loads."""

from orderloom.model.raw import GEOLOCATION, ORDERS, PAYMENTS, RAW, REVIEWS
from orderloom.model.spec import TableSpec
from orderloom.plans.sql_terms import (
    accepted,
    data_records_sql,
    staged_exports_sql,
    label,
    records,
    union_all,
)

_ORDER_COLUMNS = ", ".join(ORDERS.columns)

WITH_ACCEPTED_CTES = "WITH " + ", ".join(
    f"accepted_{name} AS {accepted(data_records_sql(spec), spec)}"
    for name, spec in RAW.items()
)


def identity(spec: TableSpec, alias: str) -> list[str]:
    key_fields = map(spec.field, spec.key or spec.columns)
    return [
        label(f"{alias}.{f.name}") if f.label else f"{alias}.{f.name}"
        for f in key_fields
    ]


def missing_rows_sql(batch: str, spec: TableSpec, reset: bool = False) -> str:
    """Build a FROM clause that anti-joins a batch (aliased `b`) against the raw table."""
    key_pairs = zip(identity(spec, "b"), identity(spec, "s"), strict=True)
    join_condition = " AND ".join(
        f"{source_key} IS NOT DISTINCT FROM {target_key}"
        for source_key, target_key in key_pairs
    )
    return f"{batch} b WHERE {reset} OR NOT EXISTS (SELECT 1 FROM raw_{spec.name} s WHERE {join_condition})"


def inserted(batch: str, spec: TableSpec, reset: bool = False) -> str:
    order_by = ", ".join(
        [*(f"{name} DESC NULLS LAST" for name in spec.recency), "arrival"]
    )
    dedup_condition = f"row_number() OVER (PARTITION BY {', '.join(identity(spec, 'b'))} ORDER BY {order_by}) = 1"
    return f"(SELECT * FROM {missing_rows_sql(batch, spec, reset)} {f'QUALIFY {dedup_condition}' if spec.key else ''})"


def _load_counts_sql(spec: TableSpec) -> str:
    return f"""
        SELECT '{spec.name}' AS dataset, (SELECT count(*) FROM raw_{spec.name}) AS rows_before,
            (SELECT count(*) FROM {records(spec)} WHERE kind <> 'header') - offered AS rejected,
            added AS inserted, offered - added AS skipped,
            (SELECT count(*) FROM raw_{spec.name}) + added AS rows_after
        FROM (SELECT count(*) AS offered FROM accepted_{spec.name}),
            (SELECT count(*) AS added FROM {inserted(f"accepted_{spec.name}", spec)})"""


def _reload_counts_sql(mode: str, spec: TableSpec, reset: bool) -> str:
    return f"""
        SELECT '{mode}' AS reset_mode, '{spec.name}' AS dataset, rows_before,
            rows_before * {int(reset)} AS deleted, added AS inserted,
            rows_before - deleted + added AS rows_after
        FROM (SELECT count(*) AS rows_before FROM raw_{spec.name}),
            (SELECT count(*) AS added FROM {inserted(f"accepted_{spec.name}", spec, reset)})"""


def _inserted_records_sql(spec: TableSpec) -> str:
    batch = accepted(data_records_sql(spec), spec)
    return f"SELECT {', '.join(spec.columns)} FROM {inserted(batch, spec)}"


RAW_LAYER_LOAD = WITH_ACCEPTED_CTES + union_all(*map(_load_counts_sql, RAW.values()))

RAW_LAYER_RESET_RELOAD = WITH_ACCEPTED_CTES + union_all(
    *[
        _reload_counts_sql("reset_reviews", spec, spec is REVIEWS)
        for spec in RAW.values()
    ],
    *[_reload_counts_sql("reset_all", spec, True) for spec in RAW.values()],
)

ORDERS_INSERT_MISSING = f"""
    SELECT {_ORDER_COLUMNS}, NULL::BIGINT AS source_row_id FROM raw_orders
    UNION ALL
    SELECT {_ORDER_COLUMNS}, row_id FROM {inserted(accepted(staged_exports_sql(ORDERS), ORDERS), ORDERS)}"""

PAYMENTS_INSERT_MISSING = _inserted_records_sql(PAYMENTS)

GEOLOCATION_INSERT_MISSING = _inserted_records_sql(GEOLOCATION)

ORDERS_UPSERT_LATEST = f"""
    WITH winners AS (
        SELECT * FROM (
            SELECT {_ORDER_COLUMNS}, NULL AS row_id FROM raw_orders
            UNION ALL
            SELECT {_ORDER_COLUMNS}, row_id FROM {accepted(staged_exports_sql(ORDERS), ORDERS)})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
            CASE WHEN order_delivered_customer_date IS NOT NULL THEN 1
                 WHEN order_delivered_carrier_date IS NOT NULL THEN 2
                 WHEN order_approved_at IS NOT NULL THEN 3 ELSE 4 END,
            row_id DESC NULLS LAST) = 1)
    SELECT w.* EXCLUDE (row_id),
        CASE WHEN s.order_id IS NULL THEN 'inserted'
             WHEN {" OR ".join(f"w.{name} IS DISTINCT FROM s.{name}" for name in ORDERS.columns)}
             THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM winners w LEFT JOIN raw_orders s ON s.order_id = w.order_id"""
