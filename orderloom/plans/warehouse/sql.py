"""DuckDB SQL equivalents of the warehouse queries."""

import re

from orderloom.model.clean import CLEAN
from orderloom.model.raw import RAW
from orderloom.plans.bi.sql import (
    BI_VIEWS_PUBLISH,
    CATEGORY_SALES_MONTHLY,
    ORDER_ITEMS_ENRICHED,
    PAYMENT_MIX,
    kpis,
)
from orderloom.plans.clean.sql import accepted_tables_sql
from orderloom.plans.quality.sql import QUALITY_VIEWS_PUBLISH
from orderloom.plans.raw.sql import WITH_ACCEPTED_CTES, inserted
from orderloom.plans.sql_terms import delivered, label, union_all

_LOADED_CTES = ", ".join(
    f"""loaded_{name} AS (
        SELECT * FROM raw_{name} UNION ALL
        SELECT {", ".join(spec.columns)} FROM {inserted(f"accepted_{name}", spec)})"""
    for name, spec in RAW.items()
)

WAREHOUSE_FULL_RUN = f"""{WITH_ACCEPTED_CTES}, {_LOADED_CTES}, {accepted_tables_sql("loaded")}
    SELECT *,
        (SELECT sum(price + freight_value)
         FROM {delivered("admitted_orders")} JOIN admitted_order_items USING (order_id)
        ) AS gross_sales
    FROM ({kpis("loaded_orders", "admitted_orders")})"""

_LABEL_AND_AMOUNT_BY_VIEW = {
    "order_items_enriched": (
        ORDER_ITEMS_ENRICHED,
        "product_category",
        "price + freight_value",
    ),
    "category_sales_monthly": (
        CATEGORY_SALES_MONTHLY,
        "product_category",
        "gross_sales",
    ),
    "payment_mix": (PAYMENT_MIX, "payment_type", "amount"),
}


def _blank_as_unknown_sql(table: str) -> str:
    """Build the dashboard input CTE for a clean table, replacing blank labels with 'unknown'."""
    columns = "*"
    if name := {"products": "product_category_name", "payments": "payment_type"}.get(
        table
    ):
        columns = (
            f"* REPLACE (if(trim({name}, ' ') <> '', {name}, 'unknown') AS {name})"
        )
    elif table == "geolocation":
        labels = f"{label('geolocation_city')}, {label('geolocation_state')}"
        columns = f"DISTINCT geolocation_zip_code_prefix, {labels}"
    return f"shown_{table} AS (SELECT {columns} FROM admitted_{table})"


def _catalog_metrics_sql(prefix: str) -> str:
    """Build SQL for each view's row count and 'unknown' amount from raw tables `<prefix>_<table>`."""
    counts_sql = union_all(
        *[f"SELECT 'clean', '{name}', count(*) FROM raw_{name}" for name in CLEAN],
        f"SELECT 'quality', view_name, row_count FROM ({QUALITY_VIEWS_PUBLISH})",
        f"SELECT 'bi', view_name, row_count FROM ({BI_VIEWS_PUBLISH})",
    )
    amounts_sql = union_all(
        *[
            f"""SELECT '{name}' AS object_name, coalesce(sum({amount}), 0) AS money
                FROM ({view}) WHERE {label(column)} = 'unknown'"""
            for name, (view, column, amount) in _LABEL_AND_AMOUNT_BY_VIEW.items()
        ]
    )
    counts_sql, amounts_sql = (
        re.sub(r"\braw_", "shown_", statement)
        for statement in (counts_sql, amounts_sql)
    )
    raw_count_queries = [
        f"SELECT 'raw', '{name}', count(*) FROM {prefix}_{name}" for name in RAW
    ]
    return f"""(
        WITH {accepted_tables_sql(prefix)}, {", ".join(map(_blank_as_unknown_sql, CLEAN))}
        FROM ({union_all(*raw_count_queries, counts_sql)}) objects(layer, object_name, row_count)
        LEFT JOIN ({amounts_sql}) USING (object_name))"""


WAREHOUSE_LIVE_CATALOG = f"""{WITH_ACCEPTED_CTES}, {_LOADED_CTES}
    SELECT layer, object_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
        earlier.money AS unknown_before, later.money AS unknown_after
    FROM {_catalog_metrics_sql("raw")} earlier JOIN {_catalog_metrics_sql("loaded")} later USING (layer, object_name)"""
