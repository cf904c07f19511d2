"""DuckDB reference queries for the expected streaming results once all input is processed."""

from orderloom.model.raw import ORDERS, RAW, REVIEWS
from orderloom.model.spec import TableSpec
from orderloom.plans.bi.sql import DAILY_SALES
from orderloom.plans.delivery.sql import WEEKLY_LATE_ALERTS
from orderloom.plans.quality.sql import ORDER_BALANCES
from orderloom.plans.raw.sql import WITH_ACCEPTED_CTES, missing_rows_sql, identity
from orderloom.plans.sql_terms import (
    INVALID_ORDER_CONDITION,
    TIME_RULES,
    accepted,
    staged_exports_sql,
    records,
    typed_rows_sql,
    union_all,
)

_REVIEW_COLUMNS = ", ".join(REVIEWS.columns)
_VIOLATION_CODE_EXPRS = ", ".join(
    f"CASE WHEN {rule} THEN '{code}' END" for code, rule in TIME_RULES.items()
)


def _delivery_load_report_sql(spec: TableSpec) -> str:
    first_arrivals_sql = f"""
        SELECT min(arrived_at) AS first_at FROM {missing_rows_sql(f"accepted_{spec.name}", spec)}
        GROUP BY {", ".join(identity(spec, "b"))}"""
    return f"""
        SELECT arrived_at, '{spec.name}' AS dataset, records, records - offered AS rejected,
            added AS inserted, offered - added AS skipped
        FROM (SELECT arrived_at, count(*) AS records FROM {records(spec)}
              WHERE kind <> 'header' GROUP BY 1) r,
            LATERAL (SELECT count(*) AS offered FROM accepted_{spec.name}
                     WHERE arrived_at = r.arrived_at),
            LATERAL (SELECT count(*) AS added FROM ({first_arrivals_sql})
                     WHERE first_at = r.arrived_at)"""


STREAM_RAW_LOAD = WITH_ACCEPTED_CTES + union_all(
    *[_delivery_load_report_sql(spec) for spec in RAW.values() if spec.key]
)

STREAM_LATEST_REVIEWS = f"""
    SELECT * FROM (
        SELECT {_REVIEW_COLUMNS}, NULL::BIGINT AS source_row_id FROM raw_reviews
        UNION ALL
        SELECT {_REVIEW_COLUMNS}, row_id FROM {accepted(staged_exports_sql(REVIEWS), REVIEWS)})
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
        review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
        source_row_id DESC NULLS LAST) = 1"""

STREAM_TIME_LOGIC_QUARANTINE = f"""
    SELECT row_id, order_id,
        CASE WHEN NOT loadable THEN 'rejected' WHEN {INVALID_ORDER_CONDITION} THEN 'quarantined' ELSE 'valid'
             END AS route,
        CASE WHEN route = 'quarantined' THEN concat_ws(',', {_VIOLATION_CODE_EXPRS}) END AS violation_codes
    FROM {typed_rows_sql("staging_orders", ORDERS)}"""

STREAM_DAILY_SALES = DAILY_SALES

STREAM_WEEKLY_LATE_ALERTS = WEEKLY_LATE_ALERTS

STREAM_PAYMENT_RECONCILIATION = ORDER_BALANCES
